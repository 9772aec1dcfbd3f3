"""Sharding: even bytes, gapless places, and edits of the slot map that move little."""

import zlib

import pytest
from pyspark.sql import functions as F

from lexiclass.llm import sharding


@pytest.fixture()
def folder(spark, tmp_path):
    """Made-up documents: short ones, nulls, repeats and one that outweighs many."""
    rows = [(i, None if i % 50 == 0 else "wörd " * (i % 37), 9) for i in range(3000)] + [(3000, "x" * 90_000, 9)] * 2
    spark.createDataFrame(rows, "doc_id long, text string, shard int").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_documents_are_spread_evenly_and_numbered_without_gaps(spark, folder):
    rows = sharding.shard_documents(spark, folder).collect()
    assert len(rows) == 3002
    size, places = {}, {}
    for r in rows:
        size[r["shard"]] = size.get(r["shard"], 0) + r["size"]
        places.setdefault(r["shard"], []).append(r["slot"])
    assert set(size) == set(range(8)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    rest = [n for n in size.values() if n < 150_000]
    assert max(rest) - min(rest) < 0.02 * max(rest)
    one = next(r for r in rows if r["doc_id"] == 7)
    assert one["size"] == len("wörd ".encode()) * 7 + 1 and one["text_crc32"] == zlib.crc32(("wörd " * 7).encode())


def test_a_new_shard_takes_slots_only_into_itself(spark):
    old = sharding.even_map(spark, 4, 256)
    sizes = spark.range(256).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 9 + 1).alias("bytes"))
    new = sharding.rebalance(old, sizes, 5, only_to=4).withColumnRenamed("shard", "new")
    both = old.join(new, "virtual_slot").join(sizes, "virtual_slot").collect()
    assert all(r["new"] in (r["shard"], 4) for r in both)
    loads = [sum(r["bytes"] for r in both if r["new"] == s) for s in range(5)]
    assert max(loads) - min(loads) < 0.1 * max(loads)


def test_versions_of_a_map_are_kept(spark, tmp_path):
    sharding.store_map(sharding.even_map(spark, 2, 8), f"{tmp_path}/m", 1)
    sharding.store_map(sharding.even_map(spark, 4, 8), f"{tmp_path}/m", 2)
    assert sharding.load_map(spark, f"{tmp_path}/m").agg(F.max("shard")).first()[0] == 3
    assert sharding.load_map(spark, f"{tmp_path}/m", 1).agg(F.max("shard")).first()[0] == 1


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sharding.shard_documents(spark, str(tmp_path)).count() == 0
