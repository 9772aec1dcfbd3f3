"""Explains what a stored classifier gets wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.operators import classify as CL
from lexiclass.operators import features as FT
from lexiclass.plans.models import featurise_side, pipeline_dir
from lexiclass.plans.pipeline import StoredPipeline
from lexiclass.session import checkpointed

PAIR = ["label", "predicted_label"]


def misleading_terms(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Which terms push misclassified test articles toward the wrong label, and how far.

    The stored logistic regression compares labels by sums of term counts times coefficients. ``contribution`` is a term's
    part in the lead of ``predicted_label`` over ``label``, added up over the ``articles`` that hold it. The row without a
    term is the part of the intercepts. Terms high up in many pairs are candidates for the stop list.
    """
    pipeline = StoredPipeline.load(spark, path or pipeline_dir(spark, folder, "lr"))
    scored = pipeline.score(featurise_side(spark, folder, pipeline))
    wrong = checkpointed(scored.where(F.col("label") != F.col("predicted_label")).select(*PAIR, "features"))
    terms = spark.createDataFrame(list(enumerate(pipeline.terms)), "term_index int, term string")
    held = FT.sparse_rows(wrong, PAIR).groupBy(*PAIR, "term_index").agg(F.count("*").alias("articles"), F.sum("term_count").alias("times"))
    held = held.join(terms, "term_index").select(*PAIR, "term", "articles", "times")
    pairs = wrong.groupBy(*PAIR).agg(F.count("*").alias("articles"))
    held = held.unionByName(pairs.select(*PAIR, F.lit(None).cast("string").alias("term"), "articles", F.col("articles").alias("times")))

    weights = CL.lr_coefficients(spark, pipeline.classifier, pipeline.labels, pipeline.terms)
    # With two labels a model has one row of coefficients, which is the whole distance between them.
    share = 0.5 if pipeline.classifier.coefficientMatrix.numRows == 1 else 1.0
    for label in PAIR:
        side = weights.select(F.col("label").alias("of"), F.col("term").alias("weighed"), F.col("coefficient").alias(f"for_{label}"))
        held = held.join(side, (F.col(label) == F.col("of")) & F.col("term").eqNullSafe(F.col("weighed"))).drop("of", "weighed")
    lead = F.lit(share) * (F.col("for_predicted_label") - F.col("for_label"))
    return held.select(*PAIR, "term", "articles", (F.col("times") * lead).alias("contribution"))
