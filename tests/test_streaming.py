"""Streaming jobs: restart from a checkpoint without lost or repeated rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lexiclass.operators import ingest as IN
from lexiclass.plans.oracles import ORACLE_SQL
from lexiclass.streaming import jobs
from tests.compare import diff, duckdb_rows, spark_rows


def test_ingest_survives_restart(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "news_lines.parquet"))
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    parts = 4
    for b in range(parts):
        # New files arrive between runs; every run resumes from the same checkpoint.
        lines.where(F.pmod(F.col("line_id"), F.lit(parts)) == b).write.mode("append").parquet(src)
        jobs.start_ingest(spark, src, out).awaitTermination()
    jobs.start_ingest(spark, src, out).awaitTermination()
    got = spark.read.parquet(f"{out}/articles").select("line_id", "label", "title", "time", "content")
    want = IN.clean_corpus(lines)
    assert got.count() == want.count() == got.select("line_id").distinct().count()
    assert got.exceptAll(want).count() == 0
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined + got.count() == lines.count()


def test_accuracy_by_day_ignores_redelivery(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-acc-")
    got = jobs.stream_accuracy_by_day(spark, sf001, out)
    total = got.agg(F.sum("scored")).first()[0]
    distinct = spark.read.parquet(os.path.join(sf001, "score_log.parquet")).select("score_id").distinct().count()
    assert total == distinct


def test_daily_areas_survive_late_and_repeated_rows_and_restarts(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "score_log.parquet"))
    src, out = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    for part in (2, 0, 1):  # every part holds rows of all days, so most arrive late
        again = log.where(F.pmod(F.col("score_id"), F.lit(7)) == 0)
        log.where(F.pmod(F.col("score_id"), F.lit(3)) == part).unionByName(again).coalesce(1).write.mode("append").parquet(src)
        jobs.start_auc_by_day(spark, src, out).awaitTermination()
    got = jobs.read_auc_by_day(spark, out)
    columns = ["score_day", "task", "model", "positives", "negatives", "area_under_roc"]
    want = duckdb_rows(sf001, ORACLE_SQL["stream_score_log_auc_by_day"], columns)
    found = spark_rows(got, columns)
    assert found == want, diff(found, want)


def test_catching_up_on_many_small_files_takes_one_batch(spark, sf001):
    src, out = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    spark.read.parquet(os.path.join(sf001, "score_log.parquet")).repartition(6).write.mode("append").parquet(src)
    jobs.start_auc_by_day(spark, src, out).awaitTermination()
    assert spark.read.parquet(f"{out}/areas").select("batch_id").distinct().count() == 1
    days = [name for name in os.listdir(f"{out}/counted") if name.startswith("score_day=")]
    files = [name for day in days for name in os.listdir(f"{out}/counted/{day}") if name.endswith(".parquet")]
    assert len(files) == len(days)
