"""Removes passages that documents with smaller ids already hold, byte for byte.

Two equal strings of ``LENGTH`` bytes are found by a sample of suffixes: each string is filed under
the least name among the shorter strings inside it, so equal strings are always filed together.
Names are built from triples, then from triples of names. Only files that several texts share
are looked at again, and there the remaining suffixes are sorted and neighbours compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lexiclass.llm.tokens import BATCH_CHARS, small_batches
from lexiclass.sources.tables import read_table

#: Bytes of text for each part into which names are dealt; a part is one task's work.
PART_BYTES = 12_000_000
#: Bytes of text whose strings are named or sorted at a time; bounds a task's work arrays.
SLICE_BYTES = 1_000_000

_GOLDEN, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def string_names(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name for every string of ``size`` bytes in ``data``; equal strings have equal names.

    Bytes are joined to triples, triples to nines and so on. The last step joins overlapping names.
    """

    def joined(x: np.ndarray, places: tuple[int, int, int], count: int) -> np.ndarray:
        out = x[places[0] : places[0] + count] * _GOLDEN
        out ^= out >> np.uint64(29)
        for place in places[1:]:
            out += x[place : place + count]
            out *= _MIX
            out ^= out >> np.uint64(32)
        return out

    if len(data) < size:
        return np.zeros(0, np.uint64)
    names, reach = data.astype(np.uint64) + np.uint64(1), 1
    while reach * 3 <= size:
        names = joined(names, (0, reach, 2 * reach), len(names) - 2 * reach)
        reach *= 3
    if reach < size:
        names = joined(names, (0, (size - reach) // 2, size - reach), len(data) - size + 1)
    return names


def files(data: bytes, length: int) -> np.ndarray:
    """The file of every string of ``length`` bytes: the least name of the strings of a third of it inside."""
    inner = length // 3 + 1
    least = string_names(np.frombuffer(data, np.uint8), inner)
    width, reach = length - inner + 1, 1
    if len(least) < width:
        return np.zeros(0, np.uint64)
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    return (least * _GOLDEN) >> np.uint64(8)


def _runs(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and ends of the stretches of equal values."""
    edges = np.flatnonzero(x[1:] != x[:-1]) + 1
    return np.concatenate([[0], edges]), np.concatenate([edges, [len(x)]])


def _parcels(part: np.ndarray, known: bool, **columns: np.ndarray) -> Iterator[pd.DataFrame]:
    """One row for each part, with that part's share of every column as bytes."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    columns = {name: values[order] for name, values in columns.items()}
    for low, high in zip(*_runs(part), strict=True) if len(part) else ():
        shares = {name: [values[low:high].tobytes()] for name, values in columns.items()}
        yield pd.DataFrame({"part": [int(part[low])], "known": [known], **shares})


def _shared_files(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """``doc_id, files``: those files of each text (``doc_id, text``) that another text has too.

    A file is kept as its part and 32 bits more. Two files that fall together so cost a needless
    look, no more.
    """
    n = np.uint64(parts)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches, 2_000, BATCH_CHARS):
            own = [np.unique(_short(files(_bytes(t), length), parts)) for t in batch["text"]]
            keys = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(o) for o in own])
            names = np.concatenate([*own, np.zeros(0, np.uint64)])
            order = np.argsort(names, kind="stable")
            names, keys = names[order], keys[order]
            again = np.zeros(len(names) + 1, bool)
            again[1:-1] = names[1:] == names[:-1]
            # Sharing seen here is settled, and one text stands for them all elsewhere: a file
            # that very many texts share so reaches its part a few times only.
            settled, sent = again[:-1] | again[1:], ~again[:-1]
            yield from _parcels(keys[settled].astype(np.uint64) % n, True, keys=keys[settled], names=names[settled])
            low = (names[sent] // n).astype(np.uint32)
            yield from _parcels(names[sent] % n, False, keys=keys[sent], names=low)

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        known = bool(group["known"].iloc[0])
        keys = np.frombuffer(b"".join(group["keys"]), np.int64)
        names = np.frombuffer(b"".join(group["names"]), np.uint64 if known else np.uint32)
        if not known:
            order = np.lexsort((keys, names))
            names, keys = names[order], keys[order]
            fresh = np.ones(len(names), bool)
            fresh[1:] = (names[1:] != names[:-1]) | (keys[1:] != keys[:-1])
            names, keys = names[fresh], keys[fresh]
            low, high = _runs(names)
            shared = np.repeat(high - low > 1, high - low)
            names, keys = names[shared].astype(np.uint64) * n + np.uint64(group["part"].iloc[0]), keys[shared]
        return pd.DataFrame({"doc_id": keys, "file": names.astype(np.int64)})

    sent = texts.select("doc_id", "text").mapInPandas(send, "part int, known boolean, keys binary, names binary")
    found = sent.groupBy("part", "known").applyInPandas(settle, "doc_id long, file long")
    return found.groupBy("doc_id").agg(F.collect_set("file").alias("files"))


def _short(names: np.ndarray, parts: int) -> np.ndarray:
    n = np.uint64(parts)
    return (names // n & np.uint64(0xFFFFFFFF)) * n + names % n


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _named_strings(data: bytes, sizes: np.ndarray, length: int) -> np.ndarray:
    """The names of all strings inside the pieces of ``sizes`` bytes that make up ``data``, slice by slice."""
    ends = np.cumsum(sizes)
    names, at = np.empty(int((sizes - length + 1).sum()), np.uint64), 0
    cuts = np.unique([0, *np.searchsorted(ends, np.arange(SLICE_BYTES, len(data), SLICE_BYTES)), len(sizes)])
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        begin = ends[low] - sizes[low]
        found = string_names(np.frombuffer(data, np.uint8, ends[high - 1] - begin, begin), length)
        inside = np.ones(len(found) + length - 1, bool)  # not the strings that reach into the next piece
        for back in range(1, length):
            inside[ends[low:high] - begin - back] = False
        found = found[inside[: len(found)]]
        names[at : at + len(found)] = found
        at += len(found)
    return names


def _same_bytes(data: bytes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the strings of ``length`` bytes at ``a`` and at ``b`` are equal, compared eight bytes at a time."""
    width = 8 if length >= 8 else 1
    words = np.ndarray((len(data) - width + 1,), f"<u{width}", data, strides=(1,))
    same = np.ones(len(a), bool)
    for offset in [*range(0, length - width, width), length - width]:
        same &= words[a + offset] == words[b + offset]
    return same


def _repeated_spans(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """``doc_id, spans``: where a text (``doc_id, text, files``) repeats strings of one with a smaller id.

    A stretch of strings in one shared file is sent to the file's part together with its bytes. There all their
    strings are sorted by name, a slice of names at a time, and strings with equal names compared byte for byte.
    """
    n = np.uint64(parts)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches, 2_000, BATCH_CHARS):
            seen: dict[bytes, int] = {}
            rows, settled, pieces = [], [], []
            for key, text, shared in batch.sort_values("doc_id")[["doc_id", "text", "files"]].itertuples(index=False):
                data = _bytes(text)
                own = _short(files(data, length), parts)
                if not len(own):
                    continue
                low, high = _runs(own)
                chosen = np.isin(own[low], np.asarray(shared, np.int64).astype(np.uint64))
                for start, end in zip(low[chosen].tolist(), (high[chosen] + length - 1).tolist(), strict=True):
                    piece = data[start:end]
                    if seen.setdefault(piece, key) < key:  # an earlier document here holds it whole
                        settled.append((key, start, end))
                    else:
                        rows.append((own[start] % n, key, start, end - start))
                        pieces.append(piece)
            if settled:
                keys, start, end = np.array(settled, np.int64).T
                for row in _parcels(keys.astype(np.uint64) % n, True, keys=keys, starts=start, sizes=end - start):
                    yield row.assign(data=b"")
            if rows:
                part = np.array([r[0] for r in rows], np.uint64)
                keys, starts, sizes = (np.array([r[c] for r in rows], np.int64) for c in range(1, 4))
                order = np.argsort(part, kind="stable")
                held = [b"".join(pieces[i] for i in order[a:b]) for a, b in zip(*_runs(part[order]), strict=True)]
                parcels = _parcels(part, False, keys=keys, starts=starts, sizes=sizes)
                for row, data in zip(parcels, held, strict=True):
                    yield row.assign(data=data)

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        keys, starts, sizes = (np.frombuffer(b"".join(group[c]), np.int64) for c in ("keys", "starts", "sizes"))
        if group["known"].iloc[0]:
            return pd.DataFrame({"doc_id": keys, "start": starts, "end": starts + sizes})
        data = b"".join(group["data"])
        names = _named_strings(data, sizes, length)
        piece = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes - length + 1)
        skipped = np.arange(len(sizes)) * (length - 1)  # bytes of data that start no string, before each piece
        repeated = np.zeros(len(names), bool)
        slices = math.ceil(len(names) / SLICE_BYTES)
        for now in range(slices):
            at = np.flatnonzero(names % np.uint64(slices) == now)
            if not len(at):
                continue
            owner = keys[piece[at]]
            order = np.lexsort((owner, names[at]))
            at, owner = at[order], owner[order]
            low, high = _runs(names[at])
            first = np.repeat(low, high - low)
            later = np.flatnonzero(owner > owner[first])
            here, there = at[later], at[first[later]]
            repeated[here] = _same_bytes(data, here + skipped[piece[here]], there + skipped[piece[there]], length)
        at = np.flatnonzero(repeated)
        if not len(at):
            return pd.DataFrame({"doc_id": [], "start": [], "end": []})
        low, high = _runs(at - np.arange(len(at)) + piece[at].astype(np.int64) * len(names))  # stretches inside one piece
        begin, last = at[low], at[high - 1]
        offset = starts[piece[begin]] - (np.cumsum(sizes) - sizes - skipped)[piece[begin]]
        return pd.DataFrame({"doc_id": keys[piece[begin]], "start": offset + begin, "end": offset + last + length})

    sent = texts.select("doc_id", "text", "files").mapInPandas(
        send, "part int, known boolean, keys binary, starts binary, sizes binary, data binary"
    )
    found = sent.groupBy("part", "known").applyInPandas(settle, "doc_id long, start long, end long")
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 50, carry: tuple[Column, ...] = ()) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id, text``).

    The columns ``carry`` of ``docs`` come along as the struct ``carried``.

    A byte goes if a string of ``length`` bytes that covers it also starts in a document with a
    smaller ``doc_id``; ``kept`` are the other bytes of the UTF-8 text in order, and ``n_spans``
    counts the stretches taken out. Strings are judged on the texts as given and never cross
    documents. Null texts count as empty. Of equal texts only that with the smallest id is compared with others:
    the rest are removed whole, if they are as long as one string. Rows that repeat a ``doc_id`` (and its text)
    take nothing from each other, and rows without one stay as they are. An empty table gives no rows.
    """
    carried, carries = [F.struct(*carry).alias("carried")] if carry else [], bool(carry)
    # An alias would make a new column of it, and Spark then shuffles the texts once more than needed.
    key = F.col("doc_id") if docs.schema["doc_id"].dataType == LongType() else F.col("doc_id").cast("long").alias("doc_id")
    docs = docs.select(key, "text", *carried)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, math.ceil(size / PART_BYTES))
    named = docs.where(F.col("doc_id").isNotNull())
    texts = named.select("doc_id", "text")
    firsts = named.groupBy(F.md5(F.col("text").cast("binary"))).agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    shared = _shared_files(texts.join(firsts, "doc_id"), length, parts)
    spans = _repeated_spans(texts.join(shared, "doc_id"), length, parts)
    spans = firsts.join(spans, "doc_id", "left").withColumn("first", F.lit(True))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            out = []
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            for doc_id, text, first, spans in zip(batch["doc_id"], batch["text"], batch["first"], batch["spans"], strict=True):
                data, kept, at, count = _bytes(text), [], 0, 0
                found = [(s["start"], s["end"]) for s in spans] if spans is not None else []
                if first is None:
                    found = [(0, len(data))] if len(data) >= length else []
                for start, end in found:
                    if start > at or not count:
                        kept.append(data[at:start])
                        count += 1
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                out.append((doc_id, len(data), len(data) - len(kept), count, kept))
            found = pd.DataFrame(out, columns=names, index=batch.index).astype({"doc_id": "Int64"})
            yield found.assign(carried=batch["carried"]) if carries else found

    known = named.join(spans, "doc_id", "left")
    known = known.unionByName(docs.where(F.col("doc_id").isNull()).withColumn("first", F.lit(True)), allowMissingColumns=True)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    kind = f", carried {docs.schema['carried'].dataType.simpleString()}" if carries else ""
    return known.mapInPandas(cut, schema + kind)


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 50-byte strings from all documents; returns ``kept_sha256`` in place of the bytes."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
