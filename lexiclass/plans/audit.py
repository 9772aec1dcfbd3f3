"""Finds articles whose text speaks against the label that the keyword rules gave them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions import text as T
from lexiclass.operators import classify as CL
from lexiclass.operators import features as FT
from lexiclass.plans import corpus as CP
from lexiclass.plans.pipeline import StoredPipeline, TextSettings, segment_corpus
from lexiclass.session import job_dir

FOLDS = 5


def cross_fitted(docs: DataFrame, base: StoredPipeline, folds: int = FOLDS) -> DataFrame:
    """``line_id, label, fold, predicted_label, probability, label_probability`` for every row of ``docs``.

    ``docs`` (``line_id, label, fold, removed``) is read once per fit: hand over a stored table, best partitioned by
    ``fold``. A fold is scored by a vocabulary and a logistic regression learned from the other folds alone.
    ``label_probability`` is what that model gives to ``label``, 0 if it never saw the label. Where no other fold
    has articles there is no prediction, and both probabilities are 0.
    """
    filled = [r["fold"] for r in docs.select("fold").distinct().orderBy("fold").collect()]
    out = []
    for fold in filled:
        others, own = docs.where(F.col("fold") != fold), docs.where(F.col("fold") == fold)
        rest = own.select("line_id", "label", "fold")
        if len(filled) == 1:
            out.append(rest.selectExpr("*", "cast(null as string) predicted_label", "0D probability", "0D label_probability"))
            continue
        labels = FT.labels_in_order(FT.label_index_fit(others))
        size = base.settings.vocab_size
        terms = FT.vocabulary_terms(FT.vocabulary_prune(FT.vocabulary_top_k(others, size)), size)
        pipeline = replace(base, labels=labels, terms=terms)
        train = pipeline.indexer().transform(pipeline.vectorizer().transform(others)).select("features", "label_index")
        pipeline = pipeline.with_classifier(CL.fit_lr(train), "lr")
        place = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label")).cast("int")
        given = F.coalesce(F.get(vector_to_array("probability"), place - 1), F.lit(0.0))
        scored = pipeline.score(pipeline.vectorizer().transform(own))
        best = F.col("probability_of_prediction").alias("probability")
        out.append(scored.select("line_id", "label", "fold", "predicted_label", best, given.alias("label_probability")))
    if not out:
        return docs.select("line_id", "label", "fold").selectExpr("*", "'' predicted_label", "0D probability", "0D label_probability")
    scored = out[0]
    for more in out[1:]:
        scored = scored.unionByName(more)
    return scored


def audit_rule_labels(spark: SparkSession, folder: str, settings: TextSettings = TextSettings()) -> DataFrame:
    """Score every article with a model that never saw it, nor a copy of it.

    Look at rows whose ``predicted_label`` is not ``label``, the highest ``probability`` first: either the category path
    misled the rules, or the article is hard to tell. The fold is a hash of the content, so copies stay together.
    """
    articles = CP.articles(spark, folder).withColumn("fold", T.hash_bucket(F.col("content"), FOLDS).cast("int"))
    dictionary, stopwords = CP.dictionary(spark, folder), CP.stopword_list(spark, folder)
    at = job_dir(spark, "audited_articles", unique=True)
    docs = segment_corpus(articles, dictionary, stopwords, settings, keep=("label", "fold"))
    docs.select("line_id", "label", "removed", "fold").write.partitionBy("fold").parquet(at)
    docs = spark.read.schema("line_id long, label string, removed array<string>, fold int").parquet(at)
    return cross_fitted(docs, StoredPipeline(settings, [], [], stopwords, dictionary))
