"""Near-duplicate texts: SuperMinHash signatures, banding, exact verification and grouping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.components import connected_components, local_components
from lexiclass.llm.tiles import TILE, with_tiles
from lexiclass.llm.tokens import small_batches
from lexiclass.session import checkpointed, job_dir
from lexiclass.sources.tables import read_table

#: Bands of a signature and places in a band. Texts of similarity 0.8 share no band once in 14,000 times.
BANDS, BAND_PLACES = 24, 5
#: Texts, and shingles, in one block of a comparison tile on average.
TILE_TEXTS, TILE_SHINGLES = 1_500, 1_000_000

#: Word hashes a Python worker remembers before it starts afresh; bounds its memory only.
HASHES_KEPT = 100_000

_GOLDEN, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed one-to-one image of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered between texts."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > HASHES_KEPT:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


_WORD_HASHES = WordHashes()


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words in a text.

    Words lie between ASCII white space; A to Z count as a to z. A text with fewer words is one
    shingle as a whole, one without words has none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(_WORD_HASHES.__getitem__, found), np.uint64, len(found))
    run = min(words, len(hashes))
    if not run:
        return hashes
    mixed = hashes[: len(hashes) - run + 1] + np.uint64(run)
    for n in range(1, run):
        mixed = _mixed(mixed * _GOLDEN + hashes[n : len(hashes) - run + 1 + n])
    return np.unique(mixed)


def super_min_hash(sets: list[np.ndarray], places: int = BANDS * BAND_PLACES) -> np.ndarray:
    """One signature row per set; the share of equal places estimates the sets' similarity.

    Each element visits the places in its own random order, and its ``j``-th visit offers the
    value ``j`` plus a random fraction; a place keeps the least. Once every place of a set is below
    ``j + 1``, later visits can't change it and its elements stop. All sets advance together.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    best = np.full(len(sets) * places, np.iinfo(np.uint64).max, np.uint64)
    order = None
    for j in range(places):
        drawn = _mixed(elements + np.uint64((j + 1) * int(_GOLDEN) % 2**64))
        swap = j + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(places - j) >> np.uint64(32)).astype(np.int64)
        if order is None:
            place = swap
        else:
            rows = np.arange(len(order))
            place = order[rows, swap].astype(np.int64)
            order[rows, swap] = order[rows, j]
        np.minimum.at(best, owner * places + place, np.uint64(j << 32) | drawn >> np.uint64(32))
        open_sets = best.reshape(-1, places).max(1) >= np.uint64((j + 1) << 32)
        going_on = open_sets[owner]
        if not going_on.any():
            break
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint16), (int(going_on.sum()), 1))
            order[np.arange(len(order)), swap[going_on]] = 0
        else:
            order = order[going_on]
        elements, owner = elements[going_on], owner[going_on]
    return best.reshape(-1, places)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, digest, bands`` of each text: its set's size, checksum and band keys."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            sets = [shingle_set(t, words) for t in batch["text"]]
            bands = super_min_hash(sets).reshape(len(sets), BANDS, BAND_PLACES)
            keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(sets), 0)
            for place in range(BAND_PLACES):
                keys = _mixed(keys * _GOLDEN + bands[:, :, place])
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].to_numpy(),
                    "n_shingles": [len(s) for s in sets],
                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "bands": list(keys.astype(np.int64)),
                }
            )

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of sets whose intersection is at least ``percent`` of their union.

    Counts common elements as a product of incidence matrices, a slice of elements at a time.
    """
    sizes_l, sizes_r = (np.array([len(s) for s in side]) for side in (left, right))
    names, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row_l, row_r = np.repeat(np.arange(len(left)), sizes_l), np.repeat(np.arange(len(right)), sizes_r)
    in_l, in_r = column[: len(row_l)], column[len(row_l) :]
    seen = np.bincount(in_l, minlength=len(names)) * np.bincount(in_r, minlength=len(names))
    useful = np.cumsum(seen > same) - 1  # an element of one set alone is common to no pair
    keep_l, keep_r = seen[in_l] > same, seen[in_r] > same
    row_l, in_l, row_r, in_r = row_l[keep_l], useful[in_l[keep_l]], row_r[keep_r], useful[in_r[keep_r]]
    order_l, order_r = np.argsort(in_l, kind="stable"), np.argsort(in_r, kind="stable")
    row_l, in_l, row_r, in_r = row_l[order_l], in_l[order_l], row_r[order_r], in_r[order_r]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 2048
    for start in range(0, int((seen > same).sum()), width):
        a, b = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        for side, rows, columns in ((a, row_l, in_l), (b, row_r, in_r)):
            low, high = np.searchsorted(columns, [start, start + width])
            side[rows[low:high], columns[low:high] - start] = 1
        common += a @ b.T
    linked = (100 + percent) * common.astype(np.int64) >= percent * (sizes_l[:, None] + sizes_r)
    return np.nonzero(np.triu(linked, 1) if same else linked)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Two texts are linked when the sets of their ``words``-word shingles overlap in at least
    ``percent`` of their union. ``component_id`` is the smallest ``doc_id`` reachable by links; that
    row is the one kept. Null texts and those without words are linked with nothing.

    Texts with equal sets count as one. Those that share a band of their signatures form a
    family, and a family's full sets are compared with each other in tiles, except for sets
    too different in size. A tile returns which texts it links, not its pairs.
    """
    spark = docs.sparkSession
    at = job_dir(spark, "shingle_sketches", unique=True)
    sketches(docs, words).write.parquet(at)
    sketched = spark.read.parquet(at)
    distinct = sketched.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.min("n_shingles").alias("n_shingles"), F.min("bands").alias("bands")
    )
    distinct = checkpointed(distinct)
    banded = distinct.select("first", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first").alias("least"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(
        banded.join(shared, "band").where("first != least").select(F.col("first").alias("a"), F.col("least").alias("b"))
    )
    step = -np.log(percent / 100) if percent < 100 else 1.0
    members = distinct.join(families, F.col("first") == F.col("id")).select(
        F.col("first").alias("doc_id"),
        "n_shingles",
        F.col("component_id").alias("group"),
        F.floor(F.log("n_shingles") / float(step * 1.000001)).cast("long").alias("strip"),
    )
    blocks = F.greatest(F.ceil(F.count("*") / TILE_TEXTS), F.ceil(F.sum("n_shingles") / TILE_SHINGLES))
    members = with_tiles(members, blocks, "doc_id").select("doc_id", "group", "tiles")

    def add_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            yield batch.assign(text=[shingle_set(t, words).tobytes() for t in batch["text"]])

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("doc_id", ignore_index=True)
        on_left = tile["left"].to_numpy(bool)
        one = tuple(tile.loc[0, ["low", "row"]]) == tuple(tile.loc[0, ["high", "col"]])
        left = np.flatnonzero(on_left)
        right = left if one else np.flatnonzero(~on_left)
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []})
        sets = [np.frombuffer(s, np.uint64) for s in tile["sets"]]
        i, j = similar_pairs([sets[n] for n in left], [sets[n] for n in right], percent, one)
        reach = local_components(len(tile), left[i], right[j])
        linked = np.flatnonzero(reach != np.arange(len(tile)))
        ids = tile["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids[linked], "b": ids[reach[linked]]})

    tile_type = members.schema["tiles"].dataType.simpleString()
    texts = docs.select("doc_id", "text").join(members, "doc_id")
    sets = texts.mapInPandas(add_sets, f"doc_id long, text binary, group long, tiles {tile_type}")
    sets = sets.select("doc_id", F.col("text").alias("sets"), "group", F.inline("tiles"))
    links = sets.groupBy(*TILE).applyInPandas(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("id", "first")
    known = distinct.select("digest", "first").join(groups, "first", "left")
    component = F.coalesce("component_id", "first", "doc_id")
    return sketched.join(known, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose 3-word shingles overlap in at least 85 percent of their union."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
