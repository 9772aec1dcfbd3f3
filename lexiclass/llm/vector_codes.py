"""Compresses vectors to one byte per part: k-means codebooks, with bounds that spare most rescans.

A part keeps its entry as long as that entry is provably the nearest. The proof is the distance to the
second nearest entry when all were last compared, less what any other entry has moved since then. As all
codebooks are remembered, that is the net distance between two places and not the sum of the steps between.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.tokens import small_batches
from lexiclass.llm.vectors import matrix
from lexiclass.session import job_dir
from lexiclass.sources.tables import read_table

#: Steps into which a component's unit is cut.
SCALE = 256
#: Largest whole component; squared distances stay exact in double precision up to here.
LARGEST = 2**24

_STATE = "codes binary, seconds binary, stamps binary"


def whole_parts(vectors: pd.Series, parts: int) -> np.ndarray:
    """Vectors as whole numbers, rounded down, by row, part and position in the part."""
    x = np.floor(matrix(vectors) * SCALE)
    if np.abs(x).max(initial=0) > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of 0")
    return x.reshape(len(x), parts, -1)


def nearest_entries(
    x: np.ndarray, history: np.ndarray, code: np.ndarray, second: np.ndarray, stamp: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The nearest entry of each row of ``x`` (ties to the lower one), with renewed bounds.

    ``history`` holds the codebook after each round, the present one last. ``second`` is the distance to
    the second nearest entry in round ``stamp``, when the row was last compared with all. Also returns
    how many rows had to be compared with all entries now.
    """
    now, last = history[-1], len(history) - 1
    moved = np.sqrt(((now - history) ** 2).sum(2))  # round, entry
    most = np.argmax(moved, axis=1)
    others = np.where(np.arange(len(now)) == most[:, None], -1.0, moved).max(1, initial=0.0)
    other_moved = np.where(code == most[stamp], others[stamp], moved[stamp, most[stamp]])
    own = np.sqrt(((x - now[code]) ** 2).sum(1))
    again = np.flatnonzero(~(own < (second - other_moved) * (1 - 1e-9) - 1e-9))
    code, second, stamp = code.copy(), second.copy(), stamp.copy()
    if len(again):
        squares = (x[again] ** 2).sum(1)[:, None] - 2 * x[again] @ now.T + (now**2).sum(1)
        code[again] = squares.argmin(1)
        squares[np.arange(len(again)), code[again]] = np.inf
        second[again] = np.sqrt(squares.min(1))
        stamp[again] = last
    return code, second, stamp, len(again)


def _assigned(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """``rows`` with codes, bounds and squared error renewed for the last codebooks of ``history`` (part, round, entry)."""
    parts, last = len(history), history.shape[1] - 1

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches, 4_000):
            if not len(batch):
                continue
            x = whole_parts(batch["embedding"], parts)
            if last:
                codes = np.frombuffer(b"".join(batch["codes"]), np.uint8).reshape(-1, parts).astype(np.int64)
                seconds = np.frombuffer(b"".join(batch["seconds"])).reshape(-1, parts).copy()
                stamps = np.frombuffer(b"".join(batch["stamps"]), np.uint8).reshape(-1, parts).astype(np.int64)
            else:  # no bound yet, so all entries are compared
                codes, stamps = np.zeros((2, len(x), parts), np.int64)
                seconds = np.full((len(x), parts), -np.inf)
            error = np.zeros(len(x))
            for p in range(parts):
                part = np.ascontiguousarray(x[:, p])
                codes[:, p], seconds[:, p], stamps[:, p], _ = nearest_entries(
                    part, history[p], codes[:, p], seconds[:, p], stamps[:, p]
                )
                error += ((part - history[p, -1, codes[:, p]]) ** 2).sum(1)
            yield batch.assign(
                codes=[c.tobytes() for c in codes.astype(np.uint8)],
                seconds=[s.tobytes() for s in seconds],
                stamps=[s.tobytes() for s in stamps.astype(np.uint8)],
                error=error.astype(np.int64),
            )

    schema = f"vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}"
    return rows.mapInPandas(assign, f"{schema}, {_STATE}, error long")


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; unused entries stay.

    Tasks add up their own rows, so Spark sums one row per entry and task, whatever the table's size.
    """
    parts, entries, width = books.shape
    sums = [f"s{i}" for i in range(width)]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in small_batches(batches, 4_000):
            if len(batch):
                x = whole_parts(batch["embedding"], parts).reshape(-1, width)
                codes = np.frombuffer(b"".join(batch["codes"]), np.uint8).reshape(-1, parts)
                at = (codes + np.arange(parts) * entries).ravel()
                for i in range(width):
                    total[:, i] += np.bincount(at, x[:, i], parts * entries).astype(np.int64)
                total[:, width] += np.bincount(at, minlength=parts * entries)
        used = np.flatnonzero(total[:, width])
        yield pd.DataFrame(total[used], columns=[*sums, "n"]).assign(entry=used)

    schema = ", ".join(f"{c} long" for c in [*sums, "n", "entry"])
    found = rows.select("embedding", "codes").mapInPandas(add_up, schema).groupBy("entry")
    table = found.agg(*[F.sum(c).alias(c) for c in [*sums, "n"]]).toPandas()
    out = books.reshape(-1, width).copy()
    out[table["entry"]] = table[sums].to_numpy(np.int64) // table[["n"]].to_numpy(np.int64)
    return out.reshape(books.shape)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (``vec_id, embedding, label``), and the codebooks by part, entry and position.

    Returns ``vec_id, label, codes, error``: one byte per part, and the squared distance to the entries named.
    Components count in whole steps of 1/256, rounded down. A codebook starts as that part of the vectors
    with the smallest ids and is moved ``rounds`` times to the means of the parts nearest to its entries.

    Vectors that are null or hold null or non-finite components are left out, as are those of another
    length than most (the shorter, in a tie). That length must be divisible by ``parts``. Rows that repeat a
    ``vec_id`` each count. With fewer vectors than ``entries`` a codebook is as long as the table.
    """
    spark = vectors.sparkSession
    if not 0 < entries <= 256:
        raise ValueError("an entry's number must fit a byte")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    kept = kept.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    lengths = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not lengths:
        return kept.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    if lengths["n"] % parts:
        raise ValueError(f"vectors of length {lengths['n']} can't be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == lengths["n"])
    first = kept.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toPandas()
    books = whole_parts(first["embedding"], parts).transpose(1, 0, 2).astype(np.int64)
    history = books[:, None]
    rows = kept
    for step in range(rounds + 1):
        at = job_dir(spark, "vector_codes", unique=True)
        _assigned(rows, history).write.parquet(at)
        rows = spark.read.parquet(at)
        if step < rounds:
            books = _means(rows, books)
            history = np.concatenate([history, books[:, None]], axis=1)
    return rows.select("vec_id", "label", "codes", "error"), books


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings: 16 parts, 64 entries each, two rounds.

    Returns ``vec_id, code`` (two hexadecimal digits per part), ``error``, ``label_error`` (the errors of all
    vectors with the same label, those without one together) and ``codebooks_sha256``, a checksum of all entries.
    """
    coded, books = compress(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
