"""Approximate nearest neighbours along several shifted Hilbert curves."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexiclass.llm.vectors import matrix, second_moments, usable
from lexiclass.session import job_dir
from lexiclass.sources.tables import read_table

#: Orderings of the vectors, and windows of equal size that each is cut into. A query meets three
#: windows of each curve, so recall depends on these two and not on the number of vectors.
CURVES, WINDOWS = 16, 24
#: Vectors that a window holds at least; smaller tables so have fewer windows.
WINDOW_ROWS = 256
#: Dimensions and bits per dimension of a curve; their product fits a long.
DIMENSIONS, BITS = 12, 5
#: Vectors, and queries, that one comparison task holds at most on average.
BLOCK_ROWS = 10_000


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place along a Hilbert curve of each row of grid coordinates, by undoing the curve's
    rotations from the coarsest bit down and then reading off its Gray code."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            set_here = (x[axis] >> bit) & 1 == 1
            swap = np.where(set_here, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(set_here, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> bit) & 1
    return key


def with_curve_keys(vectors: DataFrame, curves: int = CURVES, seed: int = 7) -> DataFrame:
    """``vec_id, embedding, keys``: one key per curve, each curve with its own rotation and shift."""
    moments = second_moments(vectors, "embedding")
    width = max(len(moments) - 1, 1)
    mean = moments[0, 1:] if len(moments) else np.zeros(width)
    spread = np.sqrt(max(np.trace(moments[1:, 1:]) - mean @ mean, 1e-300) / width) if len(moments) else 1.0
    rng = np.random.default_rng(seed)
    axes = min(DIMENSIONS, width)
    turns = [np.linalg.qr(rng.normal(size=(width, width)))[0][:, :axes] for _ in range(curves)]
    shifts = rng.random((curves, axes))

    def add_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = 2**BITS - 1
        for batch in batches:
            if not len(batch):
                continue
            x = (matrix(batch["embedding"]) - mean) / spread
            grids = ((x @ t / 8 + 0.5 + (s - 0.5) / 4) * top for t, s in zip(turns, shifts, strict=True))
            keys = np.column_stack([hilbert_keys(np.clip(g, 0, top)) for g in grids])
            yield batch.assign(keys=list(keys))

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInPandas(add_keys, f"vec_id long, embedding {kind}, keys array<long>")


def nearest(keyed: DataFrame, is_query: str, k: int = 10, curves: int = CURVES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for every row where ``is_query``.

    Each curve is cut into windows of equal size. A query is compared with all vectors of its own
    window and the two beside it, in blocks: a window of any size is spread over tasks. The blocks'
    best are then merged. Scores are exact Euclidean distances in double precision; ties go to
    the smaller ``vec_id``. ``keyed`` comes from :func:`with_curve_keys` and is read several times.

    Where many vectors share a key, several cuts fall on it and count once, so that no window between
    others is empty. Two windows side by side then hold at least one window's share of all vectors, which is more
    than ``k``: there are ``WINDOWS`` of them, or as many as leave each ``WINDOW_ROWS`` vectors (or ``k`` and one more).
    """
    rows, asking = keyed.agg(F.count("*"), F.count(F.when(F.expr(is_query), 1))).first()
    if not rows:
        return keyed.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    windows = max(1, min(WINDOWS, rows // max(WINDOW_ROWS, k + 1)))
    parts = [i / windows for i in range(1, windows)] or [1.0]
    cuts = keyed.agg(*[F.percentile_approx(F.col("keys")[c], parts, 10_000).alias(f"c{c}") for c in range(curves)]).first()
    table = F.array(*[F.array(*[F.lit(cut) for cut in sorted(set(cuts[c]))]) for c in range(curves)])
    what = ["vec_id", "embedding"]
    placed = keyed.select(*what, F.posexplode("keys").alias("curve", "key"))
    passed = F.filter(F.get(table, F.col("curve")), lambda cut: cut < F.col("key"))
    placed = placed.select(*what, "curve", F.size(passed).alias("window"))
    blocks = math.ceil(rows / windows / BLOCK_ROWS)
    query_blocks = max(1, math.ceil(3 * asking / windows / BLOCK_ROWS))
    block, query_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    vectors = placed.select("curve", "window", block.alias("block"), every(query_blocks).alias("query_block"), *what)
    beside = F.explode(F.array(F.col("window") - 1, F.col("window"), F.col("window") + 1))
    queries = placed.where(is_query).select("curve", beside.alias("window"), query_block.alias("query_block"), *what)
    queries = queries.select("*", every(blocks).alias("block"))
    at = ["curve", "window", "block", "query_block"]
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])  # columns of their own, not those of vectors

    def compare(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(asked):
            x, ids = matrix(block["embedding"]), block["vec_id"].to_numpy()
            squares = (x * x).sum(1)
            for start in range(0, len(asked), 256):
                q, own = matrix(asked["embedding"][start : start + 256]), asked["vec_id"].to_numpy()[start : start + 256]
                rough = squares - 2 * q @ x.T + (q * q).sum(1)[:, None]
                rough[own[:, None] == ids] = np.inf
                bound = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                slack = 1e-9 * (1 + squares.max() + (q * q).sum(1).max())
                for row, (query, limit) in enumerate(zip(own, bound, strict=True)):
                    close = np.flatnonzero((rough[row] <= limit + slack) & np.isfinite(rough[row]))
                    score = np.sqrt(((x[close] - q[row]) ** 2).sum(1))
                    first = np.lexsort((ids[close], score))[:k]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[close][first], "score": score[first]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = vectors.groupBy(*at).cogroup(queries.groupBy(*at))
    found = found.applyInPandas(compare, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is divisible by 100.

    Returns ``query_id, rank, vec_id, score``. Vectors that are null, zero or hold null or
    non-finite components neither ask nor answer.
    """
    at = job_dir(spark, "curve_keys", unique=True)
    with_curve_keys(usable(read_table(spark, folder, "embeddings"))).write.parquet(at)
    return nearest(spark.read.parquet(at), "vec_id % 100 = 0")
