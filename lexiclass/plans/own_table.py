"""Classifies any table of texts with a stored pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.plans.corpus import folder_key
from lexiclass.plans.models import pipeline_dir
from lexiclass.plans.pipeline import StoredPipeline
from lexiclass.session import job_dir
from lexiclass.sources import partitions
from lexiclass.sources import tables as TB


def score_table(table: DataFrame, path: str, out_path: str, key: str = "line_id", content: str = "content") -> DataFrame:
    """Predict the label of every text of ``table`` and write ``key, predicted_label, probability`` to ``out_path``.

    The pipeline stored at ``path`` decides how texts are cut and filtered; nothing is trained, and without one there is a
    ``FileNotFoundError``. Null texts and those with too few tokens get no row. A linear SVM gives no
    probability but a ``margin`` toward its second label. A rerun adds a new version of the
    predictions, which replaces the earlier one for readers.
    """
    spark = table.sparkSession
    pipeline = StoredPipeline.load(spark, path)
    texts = table.select(F.col(key).alias("line_id"), F.col(content).alias("content")).where(F.col("content").isNotNull())
    scored = pipeline.score(pipeline.featurise(texts, keep=()))
    value = F.col("margin") if pipeline.kind == "svm" else F.col("probability_of_prediction").alias("probability")
    return spark.read.parquet(partitions.write_version(scored.select(F.col("line_id").alias(key), "predicted_label", value), out_path))


def score_documents(spark: SparkSession, folder: str, path: str | None = None, out_path: str | None = None) -> DataFrame:
    """:func:`score_table` for the ``documents`` of ``folder``, with the stored language classifier."""
    out = out_path or job_dir(spark, f"predictions/{folder_key(folder)}/documents")
    path = path or pipeline_dir(spark, folder, "language")
    return score_table(TB.read_table(spark, folder, "documents"), path, out, "doc_id", "text")
