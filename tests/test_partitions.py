"""Partitions appear whole, never change and are open to any Spark reader."""

import pytest

from lexiclass.sources import partitions


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x int")


def test_the_newest_version_wins_and_earlier_ones_stay(spark, tmp_path):
    table = f"{tmp_path}/table"
    with pytest.raises(FileNotFoundError):
        partitions.newest(spark, table)
    first = partitions.write_version(numbers(spark, 1), table)
    numbers(spark, 9).write.parquet(partitions.draft(table))  # a run that broke off before it published
    assert partitions.newest(spark, table) == first
    second = partitions.write_version(numbers(spark), table)  # an empty version replaces as well
    assert partitions.newest(spark, table) == second != first
    assert spark.read.parquet(second).count() == 0
    assert [tuple(r) for r in spark.read.parquet(table).select("x").collect()] == [(1,)]


def test_a_repeated_batch_counts_once_for_plain_readers(spark, tmp_path):
    table = f"{tmp_path}/table"
    for batch_id, value in ((0, 1), (1, 2), (1, 2), (2, 3), (10, 4)):
        partitions.write_batch(numbers(spark, value), table, batch_id)
    rows = spark.read.parquet(table)
    assert sorted(tuple(r) for r in rows.select("batch_id", "x").collect()) == [(0, 1), (1, 2), (2, 3), (10, 4)]
    assert partitions.newest(spark, table, "batch_id").endswith("batch_id=10")


def test_publishing_never_replaces(spark, tmp_path):
    table = f"{tmp_path}/table"
    for value in (1, 2):
        made = partitions.draft(table)
        numbers(spark, value).write.parquet(made)
        if value == 1:
            partitions.publish(spark, made, table, value=5)
    with pytest.raises(FileExistsError):
        partitions.publish(spark, made, table, value=5)
    assert spark.read.parquet(table).first()["x"] == 1
