"""Quality reports over the score log that earlier models wrote.

A scoring event may be delivered twice; copies share their ``score_id``, so one
de-duplication on that key (a single shuffle on a uniform key) comes first. Every
metric then starts from the confusion table, whose groups are few (task, model and two
labels), so the partial aggregate reduces each task's rows to a handful before the
shuffle, however skewed the tasks and models are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.operators import metrics as MT
from lexiclass.sources import tables as TB

GROUP = ["task", "model"]

# Positive class of each binary task; scores are oriented toward it.
POSITIVE_LABELS = {"domestic_vs_foreign": "国内", "culture_vs_entertainment": "文化"}


def distinct_scores(spark: SparkSession, folder: str, condition: str = "true") -> DataFrame:
    """The rows of the score log that meet ``condition``, redelivered ones once.

    Copies are equal in every column, so the condition is applied first and reaches the scan.
    """
    return TB.read_table(spark, folder, TB.SCORE_LOG).where(condition).dropDuplicates(["score_id"])


def counted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed rows (non-null ``actual``), each scoring event once."""
    return distinct_scores(spark, folder, "actual is not null")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return MT.confusion_matrix(counted_rows(spark, folder), GROUP)


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return MT.class_counts(confusion_matrix(spark, folder), GROUP)


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return MT.per_class_metrics(class_counts(spark, folder), GROUP)


def _weighted(spark: SparkSession, folder: str) -> DataFrame:
    return MT.weighted_metrics(class_counts(spark, folder), GROUP)


def weighted_precision(spark: SparkSession, folder: str) -> DataFrame:
    return _weighted(spark, folder).select(*GROUP, "weighted_precision")


def weighted_recall(spark: SparkSession, folder: str) -> DataFrame:
    return _weighted(spark, folder).select(*GROUP, "weighted_recall")


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    return _weighted(spark, folder).select(*GROUP, "weighted_f1")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return MT.accuracy(counted_rows(spark, folder), GROUP)


def _binary_scored(spark: SparkSession, folder: str) -> DataFrame:
    tasks = ", ".join(f"'{t}'" for t in POSITIVE_LABELS)
    rows = distinct_scores(spark, folder, f"task in ({tasks})")
    positive = F.coalesce(*(F.when(F.col("task") == t, F.lit(lbl)) for t, lbl in POSITIVE_LABELS.items()))
    return rows.withColumn("is_positive", F.when(F.col("actual").isNotNull(), F.col("actual") == positive))


def area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under the ROC curve per binary task and model."""
    return MT.area_under_roc(_binary_scored(spark, folder), GROUP, "score", "is_positive")


def approx_area_under_roc(spark: SparkSession, folder: str, bins: int = 1000) -> DataFrame:
    """Area under the ROC curve from at most ``bins`` score bins per task and model."""
    return MT.approx_area_under_roc(_binary_scored(spark, folder), GROUP, "score", "is_positive", bins)


def evaluate_score_log(spark: SparkSession, folder: str) -> DataFrame:
    """Scored and reviewed rows with the weighted triple per task and model.

    One pass: the de-duplicated log is reduced once to (task, model, actual, predicted)
    counts, unreviewed rows included; coverage and the metrics both come from that table.
    """
    pairs = MT.confusion_matrix(distinct_scores(spark, folder), GROUP)
    coverage = pairs.groupBy(*GROUP).agg(
        F.sum("pairs").cast("bigint").alias("scored"),
        F.sum(F.when(F.col("actual").isNotNull(), F.col("pairs")).otherwise(0)).cast("bigint").alias("reviewed"),
    )
    reviewed = pairs.where(F.col("actual").isNotNull())
    weighted = MT.weighted_metrics(MT.class_counts(reviewed, GROUP), GROUP).drop("n")
    return coverage.join(weighted, GROUP, "left").select(
        *GROUP, "scored", "reviewed", "weighted_precision", "weighted_recall", "weighted_f1"
    )


def precision_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """For every score that a topic model gave a label: how precise it is from there upward.

    ``unreviewed`` is the number of predictions that a threshold there would accept without review.
    Equal scores enter together.
    """
    rows = distinct_scores(spark, folder, "task = 'topic' and score is not null and not isnan(score)")
    counts = {
        "reviewed": F.col("actual").isNotNull(),
        "correct": F.col("actual") == F.col("predicted"),
        "unreviewed": F.col("actual").isNull(),
    }
    per_score = rows.groupBy("model", "predicted", "score").agg(*[F.count_if(met).alias(name) for name, met in counts.items()])
    totals = MT.counts_from_above(per_score, ["model", "predicted"], list(counts))
    return totals.withColumn("precision", F.when(F.col("reviewed") > 0, F.col("correct") / F.col("reviewed")))
