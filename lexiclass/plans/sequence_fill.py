"""How full training sequences get when documents are packed into them, without packing a single text."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.operators.tokens import tokenize
from lexiclass.sources.tables import read_table

#: Sequences written out by one row of the last step; bounds its memory.
_BLOCK = 10_000


def best_fit(pieces: dict[int, int], room: int) -> Counter:
    """``{(tokens, documents): sequences}`` after best-fit packing of ``{length: number of pieces}``, longest first.

    A piece goes into the fullest sequence with room for it, among equally full ones into one with
    the fewest documents. Pieces of one length are placed together: the sequence that takes the
    first of them is then the fullest and takes more until it has no room for another.
    """
    packed = [Counter() for _ in range(room + 1)]  # by tokens: number of sequences by documents
    for length in sorted(pieces, reverse=True):
        left, tokens = pieces[length], room - length
        while left:
            while tokens and not packed[tokens]:
                tokens -= 1
            held = min(packed[tokens]) if tokens else 0
            alike = packed[tokens].pop(held) if tokens else left
            each = (room - tokens) // length
            filled = min(alike, left // each)
            if filled:
                packed[tokens + each * length][held + each] += filled
            left -= filled * each
            if filled < alike and left:  # too few pieces are left to fill the next one
                packed[tokens + left * length][held + left] += 1
                filled, left = filled + 1, 0
            if tokens and filled < alike:
                packed[tokens][held] = alike - filled
    return Counter({(t, d): n for t, by_documents in enumerate(packed) for d, n in by_documents.items()})


def sequence_fill(documents: DataFrame, room: int = 2048, text_col: str = "text") -> DataFrame:
    """``tokens, documents, fill``: one row per sequence of at most ``room`` tokens.

    Longer documents are cut into full sequences and a rest. Null texts and texts without tokens
    take no part. Only the lengths of pieces matter, so Spark counts documents by length, and what
    reaches the driver has at most ``room`` rows, however large the table.
    """
    sized = tokenize(documents.select(text_col), text_col).select(F.size("tokens").alias("n")).where("n > 0")
    counts = sized.groupBy((F.col("n") % room).alias("rest")).agg(
        F.count("*").alias("documents"), F.sum(F.floor(F.col("n") / room)).alias("whole")
    )
    counted = counts.collect()
    pieces = {r["rest"]: r["documents"] for r in counted if r["rest"]}
    pieces[room] = sum(r["whole"] for r in counted)
    rows = [(tokens, held, n) for (tokens, held), n in best_fit(pieces, room).items()]
    alike = documents.sparkSession.createDataFrame(rows, "tokens int, documents long, n long")
    blocks = alike.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(_BLOCK))).alias("start"))
    blocks = blocks.repartition("tokens", "documents", "start")
    each = F.explode(F.sequence(F.lit(1), F.least(F.lit(_BLOCK), F.col("n") - F.col("start"))))
    return blocks.select("tokens", "documents", (F.col("tokens") / room).alias("fill"), each.alias("_")).drop("_")


def packed_sequence_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The fill of sequences of 2048 tokens packed from ``documents``."""
    return sequence_fill(read_table(spark, folder, "documents"))
