"""Shared steps of the operators on embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector can be compared: not null, not zero, all components finite.

    Should lengths differ, only vectors of the most common length stay (of the shorter, in a tie).
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0))
    lengths = good.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size(column) == (lengths["n"] if lengths else 0))


def matrix(column: pd.Series) -> np.ndarray:
    """A column of vectors as rows in double precision."""
    return np.stack(column.to_numpy()).astype(np.float64)


def second_moments(vectors: DataFrame, column: str, unit: bool = False) -> np.ndarray:
    """The mean of ``[1, x] [1, x]ᵀ`` over all vectors, or over them scaled to length 1.

    Each task sums its own rows; Spark adds up one row per cell. Empty input gives an empty matrix.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                x = matrix(batch[column])
                if unit:
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                x = np.column_stack([np.ones(len(x)), x])
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            cells = np.indices(total.shape).reshape(2, -1)
            yield pd.DataFrame({"i": cells[0], "j": cells[1], "s": total.ravel()})

    cells = vectors.select(column).mapInPandas(add_up, "i int, j int, s double")
    table = cells.groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas()
    if table.empty:
        return np.zeros((0, 0))
    out = np.zeros((table["i"].max() + 1,) * 2)
    out[table["i"], table["j"]] = table["s"]
    return out / out[0, 0]
