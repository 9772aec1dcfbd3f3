"""Top-k rows per group without holding a whole group in one task.

A plain ``row_number`` window over ``partitionBy(group)`` sends every row of a group
to one task, which fails when one group holds a large share of the data. Here the
rows are first ranked inside ``(group, salt)`` buckets, where the salt is a hash of a
row key; only the best ``k`` of each bucket survive, and the final ranking sees at
most ``salts * k`` rows per group, however large the group is. The result is exact:
the best ``k`` rows of a group are among the best ``k`` of their buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt_key: str,
    rank_col: str = "rank",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order)."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salts)))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
