"""Near-duplicate embeddings: every pair of a label above a cosine, found tile by tile."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm.components import connected_components, local_components
from lexiclass.llm.tiles import TILE, with_tiles
from lexiclass.llm.vectors import matrix, second_moments, usable
from lexiclass.session import checkpointed, job_dir
from lexiclass.sources.tables import read_table

#: Vectors on one side of a tile, on average.
TILE_ROWS = 2_000
#: Leading dimensions after which pairs are dropped that can no longer reach the threshold.
STAGES = (16, 32)


def linked_pairs(
    a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, same: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """The rows ``i`` of ``a`` and ``j`` of ``b`` whose cosine is at least ``threshold``.

    Unit vectors are turned onto ``axes``, the principal ones first, and products are added up
    from the leading dimension on. What the rest can add is at most the product of both vectors'
    remaining lengths, so most pairs end early. Those left are judged on the vectors as given.
    With ``same`` each pair of rows of one block counts once.
    """
    unit_a, unit_b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    turned_a, turned_b = unit_a @ axes, unit_b @ axes

    def rest(x: np.ndarray, start: int) -> np.ndarray:
        return np.sqrt((x[:, start:] ** 2).sum(1))

    lead = STAGES[0]
    most = turned_a[:, :lead] @ turned_b[:, :lead].T + np.outer(rest(turned_a, lead), rest(turned_b, lead))
    i, j = np.nonzero(np.triu(most >= threshold - 1e-9, 1) if same else most >= threshold - 1e-9)

    def kept(test) -> tuple[np.ndarray, np.ndarray]:
        parts = [test(i[n : n + 20_000], j[n : n + 20_000]) for n in range(0, len(i), 20_000)]
        keep = np.concatenate(parts) if parts else np.zeros(0, bool)
        return i[keep], j[keep]

    for end in STAGES[1:]:
        left, right = rest(turned_a, end), rest(turned_b, end)
        i, j = kept(
            lambda p, q, end=end, left=left, right=right: np.einsum("nd,nd->n", turned_a[p, :end], turned_b[q, :end])
            + left[p] * right[q]
            >= threshold - 1e-9
        )
    return kept(lambda p, q: np.einsum("nd,nd->n", unit_a[p], unit_b[q]) >= threshold)


def tile_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """``vec_id, n_links, least``: links of each vector inside one tile, and the least id it reaches there.

    Linked unit vectors lie within ``sqrt(2 - 2 * threshold)`` of each other, so a label is cut into
    strips of that width along its principal axis, and a strip is compared with itself and the
    next one. A strip is dealt into blocks, and a tile is one pair of blocks. A tile returns
    one row per linked vector and never its pairs, however many copies it holds.
    """
    spark = vectors.sparkSession
    moments = second_moments(vectors, "embedding", unit=True)
    if not len(moments):
        return spark.createDataFrame([], "vec_id long, n_links long, least long")
    axes = np.ascontiguousarray(np.linalg.eigh(moments[1:, 1:])[1][:, ::-1])
    width = max(math.sqrt(max(2 - 2 * threshold, 0)), 1e-3) * 1.0001

    def find_strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = matrix(batch["embedding"])
                batch = batch.rename(columns={"label": "group"})
                yield batch.assign(strip=np.floor(x @ axes[:, 0] / np.linalg.norm(x, axis=1) / width).astype(int))

    at = job_dir(spark, "vector_strips", unique=True)
    kind, label = (vectors.schema[c].dataType.simpleString() for c in ("embedding", "label"))
    vectors.mapInPandas(find_strip, f"vec_id long, embedding {kind}, group {label}, strip int").write.parquet(at)
    placed = spark.read.parquet(at)
    placed = with_tiles(placed, F.ceil(F.count("*") / TILE_ROWS), "vec_id")

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        ids = tile["vec_id"].to_numpy()
        left = np.flatnonzero(tile["left"].to_numpy(bool))
        one = tile[["low", "row"]].iloc[0].tolist() == tile[["high", "col"]].iloc[0].tolist()
        right = left if one else np.flatnonzero(~tile["left"].to_numpy(bool))
        if not len(left) or not len(right):
            return pd.DataFrame({"vec_id": [], "n_links": [], "least": []})
        order = np.argsort(ids, kind="stable")  # so that the smallest node is the smallest id
        place = np.argsort(order)
        x = matrix(tile["embedding"])
        i, j = linked_pairs(x[left], x[right], axes, threshold, one)
        i, j = place[left[i]], place[right[j]]
        n_links = np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
        ids, linked = ids[order], np.flatnonzero(n_links)
        reach = local_components(len(ids), i, j)
        return pd.DataFrame({"vec_id": ids[linked], "n_links": n_links[linked], "least": ids[reach[linked]]})

    rows = placed.select("vec_id", "embedding", "group", F.inline("tiles"))
    return rows.groupBy(*TILE).applyInPandas(compare, "vec_id long, n_links long, least long")


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors are linked when their labels are equal and not null and their cosine in double
    precision reaches ``threshold``. Vectors that are null, zero or not finite have no links.
    ``component_id`` is the smallest ``vec_id`` reachable by links, and that row is the one kept.
    An empty table gives no rows; rows that repeat a ``vec_id`` link with each other.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    found = checkpointed(tile_links(usable(vectors.where(F.col("label").isNotNull())), threshold))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    component = F.coalesce("component_id", "vec_id")
    return (
        vectors.select("vec_id")
        .join(links, "vec_id", "left")
        .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
    )


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings whose labels agree and whose cosine is at least 0.93."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
