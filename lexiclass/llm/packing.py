"""Best-two-fit packing of tokenised documents into training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.tokens import WordEncoder, small_batches, tokenizer_json
from lexiclass.session import job_dir
from lexiclass.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: Pieces packed together by one task. Each such group leaves at most a few sequences part full.
GROUP_PIECES = 50_000
#: Tokens packed together by one task where the ids come along.
GROUP_TOKENS = 1_000_000


def token_pieces(
    docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT, with_ids: bool = False
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id, text``) and cut what is longer than ``capacity``.

    A document is its ids and then ``end_id``; a null text counts as empty, so every document has
    at least one id. Returns ``doc_id, piece, start, length, ids_crc32`` and with ``with_ids``
    also ``ids``, little-endian unsigned 32-bit integers. Only the last piece of a document may be
    shorter than ``capacity`` when there are several.
    """
    width = 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder.shared(definition)
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text or "") + end_id.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[: 5 + with_ids])
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pd.DataFrame(rows, columns=names[: 5 + with_ids])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def best_two_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length (1 to ``capacity``).

    A bin is filled greedily with the longest piece that still fits. If a gap is left, its smallest
    piece gives way to the two unpacked pieces that together fill the widened gap best, if any
    do so better. Lengths still unpacked are a bit set, so each search is a few word operations.
    """
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    ends = np.cumsum(left)
    left, ends = left.tolist(), ends.tolist()
    unpacked = sum(1 << n for n in range(1, capacity + 1) if left[n])
    mirrored = sum(1 << (capacity - n) for n in range(1, capacity + 1) if left[n])
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(n: int) -> None:
        nonlocal unpacked, mirrored
        left[n] -= 1
        if not left[n]:
            unpacked ^= 1 << n
            mirrored ^= 1 << (capacity - n)

    def put_back(n: int) -> None:
        nonlocal unpacked, mirrored
        left[n] += 1
        unpacked |= 1 << n
        mirrored |= 1 << (capacity - n)

    def tightest_pair(room: int, above: int) -> tuple[int, int] | None:
        for total in range(room, above, -1):
            firsts = unpacked & (mirrored >> (capacity - total))
            if total % 2 == 0 and firsts >> (total // 2) & 1 and left[total // 2] < 2:
                firsts ^= 1 << (total // 2)
            if firsts:
                first = firsts.bit_length() - 1
                return first, total - first
        return None

    number = 0
    while unpacked:
        gap, chosen = capacity, []
        while gap and (fitting := unpacked & ((2 << gap) - 1)):
            n = fitting.bit_length() - 1
            take(n)
            chosen.append(n)
            gap -= n
        if gap and unpacked and (pair := tightest_pair(gap + chosen[-1], chosen[-1])):
            for n in pair:
                take(n)
            put_back(chosen.pop())
            chosen += pair
        at = 0
        for n in chosen:
            ends[n] -= 1
            bins[order[ends[n]]], offsets[order[ends[n]]] = number, at
            at += n
        number += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (``doc_id, piece, length`` and more) with their ``sequence_id`` and ``offset``.

    Pieces are dealt by hash into groups of about ``group_pieces``, as many as the table needs,
    and each group is packed by itself. ``pieces`` is read twice: hand over a stored table. An
    empty table gives no rows.
    """
    groups = max(1, round(pieces.count() / group_pieces))

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        bins, offsets = best_two_fit(group["length"].to_numpy(np.int64), capacity)
        sequence_id = group.pop("pack_group").to_numpy(np.int64) * 2**32 + bins
        return group.assign(sequence_id=sequence_id, offset=offsets)

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("pack_group").applyInPandas(pack_group, f"{fields}, sequence_id long, offset long")


def sequences(pieces: DataFrame, capacity: int = CAPACITY, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Training sequences from ``pieces`` with their ``ids``: ``sequence_id, ids, doc_ids, pieces, offsets``.

    ``ids`` are the token ids of the pieces that share a sequence, one after the other; the other arrays tell for each
    piece its document, its place in that document and where in ``ids`` it begins. Pieces are dealt by
    hash into groups of about ``group_tokens``, and each group is packed by itself, so ids are shuffled once.
    ``pieces`` is read twice: hand over a stored table. An empty table gives no rows.
    """
    groups = max(1, round((pieces.agg(F.sum("length")).first()[0] or 0) / group_tokens))

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        group["bin"], group["offset"] = best_two_fit(group["length"].to_numpy(np.int64), capacity)
        base = int(group["pack_group"].iloc[0]) * 2**32
        out = [
            (base + number, np.frombuffer(b"".join(g["ids"]), "<i4"), *(g[c].to_numpy() for c in ("doc_id", "piece", "offset")))
            for number, g in group.sort_values(["bin", "offset"]).groupby("bin")
        ]
        return pd.DataFrame(out, columns=["sequence_id", "ids", "doc_ids", "pieces", "offsets"])

    dealt = pieces.select("doc_id", "piece", "length", "ids")
    dealt = dealt.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(
        pack_group, "sequence_id long, ids array<int>, doc_ids array<long>, pieces array<int>, offsets array<int>"
    )


def packed_pieces(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Where each piece of ``docs`` goes; tokenised once, into the cluster's shared folder."""
    at = job_dir(spark, "token_pieces", unique=True)
    token_pieces(docs, tokenizer_json()).write.parquet(at)
    return pack(spark.read.parquet(at))


def packed_sequences(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The training sequences that ``docs`` fill, with their token ids; see :func:`sequences`."""
    at = job_dir(spark, "token_pieces", unique=True)
    token_pieces(docs, tokenizer_json(), with_ids=True).write.parquet(at)
    return sequences(spark.read.parquet(at))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, one row per piece.
    """
    return packed_pieces(spark, read_table(spark, folder, "documents"))
