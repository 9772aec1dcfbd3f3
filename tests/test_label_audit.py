"""The label audit: folds by content, and models that never saw what they judge."""

import pytest
from pyspark.sql import functions as F

from lexiclass.plans import audit
from lexiclass.plans import corpus as CP
from lexiclass.plans.pipeline import StoredPipeline, TextSettings


@pytest.fixture(scope="module")
def audited(spark, sf001):
    return audit.audit_rule_labels(spark, sf001).cache()


def test_copies_agree_and_most_labels_hold(spark, sf001, audited):
    assert audited.count() == CP.segment_corpus_job(spark, sf001).count() == audited.select("line_id").distinct().count()
    same = audited.join(CP.clean_corpus(spark, sf001).select("line_id", "content"), "line_id").groupBy("content")
    judged = F.struct("fold", "predicted_label", "probability")
    assert same.agg(F.countDistinct(judged).alias("n")).where("n > 1").count() == 0
    assert audited.where("label_probability > probability").count() == 0
    assert audited.where("predicted_label = label and label_probability != probability").count() == 0
    agreeing = audited.where("predicted_label = label").count()
    assert agreeing > max(r["count"] for r in audited.groupBy("label").count().collect())


def test_own_fold_teaches_nothing(spark):
    # Made-up articles: fold 0 alone calls its words "b" and holds a label that no other fold has.
    rows = [(i, "b" if i % 5 == 0 else "a" if i % 2 else "c", i % 5, ["one", "two"] if i % 2 else ["three", "four"]) for i in range(60)]
    docs = spark.createDataFrame(rows, "line_id long, label string, fold int, removed array<string>")
    base = StoredPipeline(TextSettings(), [], [], [], None)
    found = {r["line_id"]: r for r in audit.cross_fitted(docs, base).collect()}
    assert len(found) == 60
    for i in range(0, 60, 5):
        assert found[i]["predicted_label"] == ("a" if i % 2 else "c") and found[i]["label_probability"] == 0
    alone = audit.cross_fitted(docs.where("fold = 0"), base).collect()
    assert len(alone) == 12 and {(r["predicted_label"], r["probability"]) for r in alone} == {(None, 0.0)}
