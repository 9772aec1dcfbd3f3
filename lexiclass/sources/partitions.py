"""Tables that grow by whole partitions, each of which appears at once and never changes.

Spark writes a partition into a hidden folder below the table; one rename then puts it in its
place, as ``<table>/<column>=<value>``. A write that breaks off stays hidden. So any Spark
reader can open the table at any time: ``spark.read.parquet(table)``, with the partition's value as a
column. A table that a later run replaces gets a new ``version``; its readers take the newest.

The rename is one step on HDFS and local disks. On an object store it copies file by file.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION = "version"


def _file_system(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def draft(table: str) -> str:
    """A new folder below ``table`` that readers skip."""
    return f"{table.rstrip('/')}/_drafts/{uuid.uuid4().hex}"


def publish(spark: SparkSession, made: str, table: str, column: str = VERSION, value: int | None = None) -> str:
    """Show the finished folder ``made`` as a partition of ``table``; the default value is the time in ms."""
    target, files = _file_system(spark, f"{table.rstrip('/')}/{column}={int(time.time() * 1000) if value is None else value}")
    if files.exists(target) or not files.rename(_file_system(spark, made)[0], target):
        raise FileExistsError(f"cannot publish {made} as {target}")
    return files.makeQualified(target).toString()


def write_version(rows: DataFrame, table: str) -> str:
    """Write ``rows`` as the newest version of ``table`` and return its folder."""
    made = draft(table)
    rows.write.parquet(made)
    return publish(rows.sparkSession, made, table)


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write a stream's batch once: a batch that a restart repeats is already there and is skipped."""
    target, files = _file_system(rows.sparkSession, f"{table.rstrip('/')}/batch_id={batch_id}")
    if not files.exists(target):
        made = draft(table)
        rows.write.parquet(made)
        publish(rows.sparkSession, made, table, "batch_id", batch_id)


def newest(spark: SparkSession, table: str, column: str = VERSION) -> str:
    """The folder of the partition with the highest value; ``FileNotFoundError`` where there is none."""
    pattern, files = _file_system(spark, f"{table.rstrip('/')}/{column}=*")
    found = [status.getPath().toString() for status in files.globStatus(pattern) or []]
    if not found:
        raise FileNotFoundError(f"nothing stored at {table}")
    return max(found, key=lambda folder: int(folder.rsplit("=", 1)[1]))
