"""Trains, stores and judges the linear SVMs of the two binary tasks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.operators import metrics as MT
from lexiclass.plans import models as M
from lexiclass.plans.pipeline import StoredPipeline
from lexiclass.session import checkpointed


def train_svm_classifier(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit a linear SVM for each binary task and store it as a pipeline at ``<path>/<task>``.

    Each task has its own vocabulary, chosen from its training articles. The figures are those of the stored copy, loaded
    back: accuracy on the training articles and area under the ROC curve on the test articles.
    """
    path = path or M.pipeline_dir(spark, folder, "svm")
    rows = []
    for task, (positive, _) in M.BINARY_TASKS.items():
        pipeline, fitted = M.fit_binary(spark, folder, task)
        pipeline.save(spark, f"{path}/{task}")
        stored = StoredPipeline.load(spark, f"{path}/{task}")
        scored = stored.score(stored.vectorizer().transform(fitted.corpus.docs))
        scored = checkpointed(scored.select(F.lit(task).alias("task"), "side", "margin", (F.col("label") == positive).alias("is_positive")))
        train = F.col("side") == "train"
        right = (F.col("margin") > 0) == F.col("is_positive")
        counts = scored.groupBy("task").agg(
            F.lit(len(stored.terms)).alias("features"),
            F.count_if(train).alias("train_rows"),
            F.count_if(~train).alias("test_rows"),
            F.avg(F.when(train, right.cast("double"))).alias("train_accuracy"),
        )
        areas = MT.area_under_roc(scored.where(~train), ["task"], "margin").select("task", "area_under_roc")
        rows.append(counts.join(areas, "task", "left"))
    return reduce(DataFrame.unionByName, rows)
