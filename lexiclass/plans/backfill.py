"""Keeps the score log complete: scores the articles that it lacks, and only those."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.plans import corpus as CP
from lexiclass.plans.models import pipeline_dir
from lexiclass.plans.pipeline import StoredPipeline
from lexiclass.session import job_dir
from lexiclass.sources import tables as TB

TASK, MODEL = "topic", "lr"


def score_log(spark: SparkSession, folder: str, additions: str) -> DataFrame:
    """The delivered score log with all rows that backfill runs appended at ``additions``."""
    delivered = TB.read_table(spark, folder, TB.SCORE_LOG)
    delivered.limit(0).write.mode("ignore").parquet(f"{additions}/run=0")  # so that a first run finds a table
    added = spark.read.schema(delivered.schema).parquet(additions).select(delivered.columns)
    return delivered.unionByName(added)


def backfill_score_log(
    spark: SparkSession, folder: str, path: str | None = None, additions: str | None = None
) -> DataFrame:
    """Score the labelled articles without a logged topic score and append them to the log.

    ``path`` is the stored pipeline (``FileNotFoundError`` if there is none), ``additions`` the folder of appended rows:
    they have the score log's columns, new ``score_id`` values and a null ``actual``, and lie in one folder per
    run. Delivered rows are never touched. Returns the appended ``line_id, predicted, score``. A second run
    returns no rows, and the run after one that broke off scores what that one left out.
    """
    pipeline = StoredPipeline.load(spark, path or pipeline_dir(spark, folder, "lr"))
    additions = (additions or job_dir(spark, f"score_log/{CP.folder_key(folder)}")).rstrip("/")
    log = score_log(spark, folder, additions)
    logged = log.where((F.col("task") == TASK) & (F.col("model") == MODEL)).select("line_id")
    missing = CP.articles(spark, folder).select("line_id", "content").join(logged, "line_id", "left_anti")
    scored = pipeline.score(pipeline.featurise(missing, keep=()))
    last = log.agg(F.coalesce(F.max("score_id"), F.lit(0))).first()[0]
    values = {
        "score_id": F.monotonically_increasing_id() + F.lit(last + 1),
        "line_id": F.col("line_id"),
        "task": F.lit(TASK),
        "model": F.lit(MODEL),
        "predicted": F.col("predicted_label"),
        "score": F.col("probability_of_prediction"),
        "scored_at": F.current_timestamp(),
    }
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in log.schema]
    run = f"{additions}/run={uuid.uuid4().hex}"
    scored.select(*columns).write.parquet(run)
    return spark.read.schema(log.schema).parquet(run).select("line_id", "predicted", "score")
