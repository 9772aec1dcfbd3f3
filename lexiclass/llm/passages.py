"""Removes word passages that an earlier document already holds, found by anchors at fixed places.

Every text is cut into blocks of half a window that do not overlap: its anchors. Whatever window two texts
share, it holds a whole anchor of each of them, and the other text holds the same words at some place. So
each anchor is looked up among the rolling windows of all texts, and only around anchors found in two texts
are matches extended: all full windows there are compared, and neighbouring ones joined to whole repeats.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.shingles import WordHashes
from lexiclass.llm.tokens import small_batches
from lexiclass.sources.tables import read_table

#: Bytes of text for each part into which names are dealt; a part is one task's work.
PART_BYTES = 16_000_000
#: Words that a task names at a time.
CHUNK_WORDS = 500_000

_HASHES = WordHashes()
_ALL = 2**64
#: Odd multipliers of the two names of a run of words.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class RunNames:
    """Names of the runs of words inside a stretch of word hashes, from one pass over it."""

    def __init__(self, hashes: np.ndarray, base: int):
        powers = np.full(len(hashes) + 1, base, np.uint64)
        inverse = np.full(len(hashes) + 1, pow(base, -1, _ALL), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * np.multiply.accumulate(powers)[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, size: int) -> np.ndarray:
        """One 64-bit name for the ``size`` words from each of ``starts``; equal runs have equal names."""
        x = (self.sums[starts + size] - self.sums[starts]) * self.inverse[starts]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def _chunks(batches: Iterator[pd.DataFrame], most: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows in groups of about ``most`` words, their numbers of words, and the hashes of all their words."""
    rows, hashes, size = [], [], 0
    for batch in small_batches(batches):
        for text in batch["text"]:
            words = _words(text)
            hashes.append(np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words)))
            size += len(words)
        rows.append(batch.drop(columns="text"))
        if size >= most:
            yield pd.concat(rows), np.array([len(h) for h in hashes]), np.concatenate(hashes)
            rows, hashes, size = [], [], 0
    if size:
        yield pd.concat(rows), np.array([len(h) for h in hashes]), np.concatenate(hashes)


def _edges(*columns: np.ndarray) -> np.ndarray:
    """First places of the stretches in which all ``columns`` stay equal."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _joined(column: pd.Series, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def shared_anchors(texts: DataFrame, block: int, parts: int) -> DataFrame:
    """``doc_id, anchors``: the numbers of those blocks of each text whose words also run in another text.

    ``texts`` has ``doc_id, text``. Each task names all runs of ``block`` words and sends a name once, however many of its
    texts hold it. An anchor seen in two texts there is settled at once. Names keep 32 bits besides
    their part; two that fall together cost a needless comparison later, no more.
    """
    n = np.uint64(parts)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, sizes, hashes in _chunks(batches, CHUNK_WORDS):
            doc = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            whole = np.flatnonzero(place + block <= sizes[doc])
            if not len(whole):
                continue
            names = RunNames(hashes, _BASES[0]).of(whole, block)
            order = np.argsort(names)
            names, whole = names[order], whole[order]
            first, owner = _edges(names), doc[whole]
            here = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
            here = np.repeat(here, np.diff(first, append=len(names)))
            anchor = place[whole] % block == 0
            ids, number = rows["doc_id"].to_numpy(np.int64)[owner], (place[whole] // block).astype(np.uint32)
            settled = np.flatnonzero(anchor & here)
            if len(settled):
                yield pd.DataFrame(
                    {
                        "part": [int(ids[settled[0]] % parts)],
                        "known": [True],
                        "names": [b""],
                        "anchors": [b""],
                        "ids": [ids[settled].tobytes()],
                        "numbers": [number[settled].tobytes()],
                    }
                )
            out = []
            asked = np.flatnonzero(anchor & ~here)
            names, sent = names[first], names[asked]
            by_part, by_part_asked = np.argsort(names % n, kind="stable"), np.argsort(sent % n, kind="stable")
            names, sent, asked = names[by_part], sent[by_part_asked], asked[by_part_asked]
            part, low = names % n, _edges(names % n)
            bounds = np.searchsorted(sent % n, np.append(part[low], n))
            names, sent = (names // n).astype(np.uint32), (sent // n).astype(np.uint32)
            for i, (start, end) in enumerate(zip(low, np.append(low[1:], len(names)), strict=True)):
                mine = slice(bounds[i], bounds[i + 1])
                at = asked[mine]
                out.append((int(part[start]), False, names[start:end].tobytes(), sent[mine].tobytes(), ids[at].tobytes(), number[at].tobytes()))
            yield pd.DataFrame(out, columns=["part", "known", "names", "anchors", "ids", "numbers"])

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        ids, numbers = _joined(group["ids"], np.int64), _joined(group["numbers"], np.uint32)
        if not group["known"].iloc[0]:
            names, anchors = np.sort(_joined(group["names"], np.uint32)), _joined(group["anchors"], np.uint32)
            found = np.searchsorted(names, anchors, "right") - np.searchsorted(names, anchors) > 1
            ids, numbers = ids[found], numbers[found]
        return pd.DataFrame({"doc_id": ids, "anchor": numbers.astype(np.int64)})

    sent = texts.select("doc_id", "text").mapInPandas(
        send, "part int, known boolean, names binary, anchors binary, ids binary, numbers binary"
    )
    found = sent.groupBy("part", "known").applyInPandas(settle, "doc_id long, anchor int")
    return found.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))


def repeated_spans(texts: DataFrame, window: int, block: int, parts: int) -> DataFrame:
    """``doc_id, spans``: the words of each text (``doc_id, text, anchors``) that a text with a smaller id repeats.

    All windows that hold a shared anchor are named. They go to the part of the least block name inside them, so
    equal windows meet, and neighbouring windows mostly travel together. A window that a smaller id
    holds in the same task is settled there, so a passage common to very many texts reaches its part a few times only.
    """
    n = np.uint64(parts)
    columns = ["part", "known", "ids", "starts", "counts", "names", "more"]

    def parcels(part: np.ndarray, known: bool, ids, starts, counts, names=(), more=()) -> pd.DataFrame:
        out, first = [], _edges(part) if len(part) else []
        window_at = np.append(0, np.cumsum(counts))
        for low, high in zip(first, np.append(first[1:], len(part)), strict=True) if len(part) else ():
            own = slice(window_at[low], window_at[high])
            held = [x[low:high].tobytes() for x in (ids, starts, counts)]
            out.append((int(part[low]), known, *held, *([b"", b""] if known else [names[own].tobytes(), more[own].tobytes()])))
        return pd.DataFrame(out, columns=columns)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, sizes, hashes in _chunks(batches, CHUNK_WORDS):
            begins = np.cumsum(sizes) - sizes
            edges = np.zeros(len(hashes) + 1, np.int64)
            for begin, size, anchors in zip(begins, sizes, rows["anchors"], strict=True):
                at = np.asarray(anchors, np.int64) * block
                low, high = np.maximum(at + block - window, 0), np.minimum(at, size - window)
                near = high >= low
                np.add.at(edges, begin + low[near], 1)
                np.add.at(edges, begin + high[near] + 1, -1)
            whole = np.flatnonzero(np.cumsum(edges)[:-1])
            if not len(whole):
                continue
            runs = RunNames(hashes, _BASES[0])
            names, more = runs.of(whole, window), RunNames(hashes, _BASES[1]).of(whole, window)
            least, reach, width = runs.of(np.arange(len(hashes) - block + 1), block), 1, window - block + 1
            while reach * 2 <= width:
                least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
            part = np.minimum(least[whole], least[whole + width - reach]) % n
            doc = np.searchsorted(begins, whole, "right") - 1
            ids, start = rows["doc_id"].to_numpy(np.int64)[doc], whole - begins[doc]

            order = np.argsort(names)
            first = _edges(names[order], more[order])
            smallest = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(first, append=len(order)))
            settled = np.zeros(len(order), bool)
            settled[order] = ids[order] > smallest
            for known in (True, False):
                at = np.flatnonzero(settled == known)
                if len(at):
                    to = np.zeros(len(at), np.uint64) + np.uint64(ids[at[0]] % parts) if known else part[at]
                    low = _edges(to, whole[at] - np.arange(len(at)), doc[at])
                    counts = np.diff(low, append=len(at))
                    order = np.argsort(to[low], kind="stable")
                    low, counts = low[order], counts[order]
                    windows = at[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(at))]
                    yield parcels(
                        to[low], known, ids[at[low]], start[at[low]], counts, names[windows], more[windows].astype(np.uint16)
                    )

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        ids, starts, counts = (_joined(group[c], np.int64) for c in ("ids", "starts", "counts"))
        if group["known"].iloc[0]:
            return pd.DataFrame({"doc_id": ids, "start": starts, "end": starts + counts + window - 1})
        names, more = _joined(group["names"], np.uint64), _joined(group["more"], np.uint16)
        run = np.repeat(np.arange(len(ids)), counts)
        order = np.lexsort((more, names))
        first = _edges(names[order], more[order])
        smallest = np.repeat(np.minimum.reduceat(ids[run[order]], first), np.diff(first, append=len(order)))
        repeated = np.zeros(len(order), bool)
        repeated[order] = ids[run[order]] > smallest
        at = np.flatnonzero(repeated)
        if not len(at):
            return pd.DataFrame({"doc_id": [], "start": [], "end": []})
        low = _edges(run[at], at - np.arange(len(at)))
        begin = starts[run[at[low]]] + at[low] - (np.cumsum(counts) - counts)[run[at[low]]]
        return pd.DataFrame({"doc_id": ids[run[at[low]]], "start": begin, "end": begin + np.diff(low, append=len(at)) + window - 1})

    sent = texts.select("doc_id", "text", "anchors").mapInPandas(
        send, "part int, known boolean, ids binary, starts binary, counts binary, names binary, more binary"
    )
    found = sent.groupBy("part", "known").applyInPandas(settle, "doc_id long, start int, end int")
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def remove_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id, text``).

    Words lie between ASCII white space and count as they are. A word goes if a run of ``window`` words that covers it
    also starts in a document with a smaller ``doc_id``. Runs are judged on the texts as given and never
    cross documents. ``kept`` are the other words, joined by single spaces. Null and empty texts have no
    words. Of equal texts only that with the smallest id is compared with others; the rest go whole, if
    they are as long as a window. Rows that repeat a ``doc_id`` (and its text) don't take words from each other, and
    rows without one stay as they are. An empty table gives no rows.
    """
    block = (window + 1) // 2
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, math.ceil(size / PART_BYTES))
    # All joins below deal the texts by doc_id alone, so Spark shuffles them once and reads them three times.
    named = docs.where(F.col("doc_id").isNotNull())
    firsts = named.groupBy(F.md5(F.col("text").cast("binary"))).agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    anchors = shared_anchors(named.join(firsts, "doc_id"), block, parts)
    spans = repeated_spans(named.join(anchors, "doc_id"), window, block, parts)
    spans = firsts.join(spans, "doc_id", "left").withColumn("first", F.lit(True))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            out = []
            for doc_id, text, first, spans in zip(batch["doc_id"], batch["text"], batch["first"], batch["spans"], strict=True):
                words = _words(text)
                kept, at = [], 0
                found = [(s["start"], s["end"]) for s in spans] if spans is not None else []
                if first is None and len(words) >= window:
                    found = [(0, len(words))]
                for start, end in found:
                    kept += words[at:start]
                    at = max(at, end)
                kept += words[at:]
                out.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept)))
            found = pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"])
            yield found.astype({"doc_id": "Int64"})

    known = named.join(spans, "doc_id", "left")
    known = known.unionByName(docs.where(F.col("doc_id").isNull()).withColumn("first", F.lit(True)), allowMissingColumns=True)
    cleaned = known.select("doc_id", "text", "first", "spans").mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept binary")
    return cleaned.withColumn("kept", F.col("kept").cast("string"))


def deduplicate_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated runs of 50 words from all documents; returns ``kept_sha256`` in place of the words."""
    found = remove_passages(read_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2(F.col("kept").cast("binary"), 256)).drop("kept")
