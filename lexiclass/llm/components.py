"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.session import checkpointed

#: Links that one task handles in a step.
TASK_LINKS = 500_000


def _minimum_joined(links: DataFrame) -> DataFrame:
    """``u, v, m``: each link of ``links`` with the smallest of ``u`` and its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id of ``links`` (``a, b``), the component being its smallest id.

    Alternates two steps until nothing changes: each node links its larger neighbours to the
    smallest one, then its smaller neighbours and itself. The number of links never grows, and
    chains shrink by a constant factor each time. Self-links and repeated links are harmless;
    links with a null end are left out. Each round is stored in the checkpoint folder. As a round has
    several shuffles, its tasks are as many as the links need, not as the session's setting says: a file
    from every task to every other would outweigh a small link table.
    """
    tree = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    tree = checkpointed(tree)
    tasks = max(1, math.ceil(tree.count() / TASK_LINKS))
    tree, seen = tree.coalesce(tasks), None
    while True:
        both = tree.unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _minimum_joined(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks)
        small = _minimum_joined(large.where("u != v").distinct().coalesce(tasks)).coalesce(tasks)
        tree = small.select("u", F.col("m").alias("v")).unionByName(
            small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        tree = checkpointed(tree.distinct().coalesce(tasks))
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return tree.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
                tree.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
            )
        seen = now


def local_components(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node it reaches by the links ``i``-``j``, in one task."""
    component = np.arange(size)
    while True:
        least = np.minimum(component[i], component[j])
        new = component.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == component).all():
            return component
        component = new
