"""Cuts the comparison of all rows of a group into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The columns that name a tile. ``left`` tells on which side of it a row stands.
TILE = ["group", "low", "row", "high", "col"]


def with_tiles(rows: DataFrame, blocks: Column, id_column: str) -> DataFrame:
    """``rows`` (with ``group, strip``) with ``tiles``, an array of the tiles that each row takes part in.

    Rows can only match within a group, and there only in the same strip or in neighbouring ones.
    ``blocks`` is an aggregate that says into how many blocks a strip is dealt, by hash of
    ``id_column``. A tile is a pair of blocks; a block paired with itself has its rows on
    the left only.
    """
    counts = rows.groupBy("group", "strip").agg(F.greatest(F.lit(1), blocks).cast("long").alias("n"))

    def of_strip(shift: int, name: str) -> DataFrame:
        return counts.select("group", (F.col("strip") - shift).alias("strip"), F.col("n").alias(name))

    sizes = of_strip(0, "own").join(of_strip(1, "after"), ["group", "strip"], "left")
    sizes = sizes.join(of_strip(-1, "before"), ["group", "strip"], "left").na.fill(0, ["after", "before"])

    def tiles(first: Column, last: Column, tile) -> Column:
        return F.when(last >= first, F.transform(F.sequence(first, last), tile)).otherwise(F.array())

    strip, block, zero = F.col("strip"), F.col("block"), F.lit(0).cast("long")

    def tile(low: Column, row: Column, high: Column, col: Column, left: bool) -> Column:
        return F.struct(
            low.alias("low"), row.alias("row"), high.alias("high"), col.alias("col"), F.lit(left).alias("left")
        )

    every = F.concat(
        tiles(block, F.col("own") - 1, lambda b: tile(strip, block, strip, b, True)),
        tiles(zero, F.col("after") - 1, lambda b: tile(strip, block, strip + 1, b, True)),
        tiles(zero, block - 1, lambda b: tile(strip, b, strip, block, False)),
        tiles(zero, F.col("before") - 1, lambda b: tile(strip - 1, b, strip, block, False)),
    )
    dealt = rows.join(sizes, ["group", "strip"]).withColumn("block", F.pmod(F.xxhash64(id_column), F.col("own")))
    return dealt.withColumn("tiles", every).drop("own", "after", "before", "block")
