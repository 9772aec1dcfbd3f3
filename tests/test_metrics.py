"""Weighted metrics and the area under the ROC curve, against Spark's evaluators."""

from __future__ import annotations

import bisect
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator

from lexiclass.operators import metrics as MT

PAIRS = [(0, 0)] * 3 + [(0, 1), (1, 1), (1, 1), (1, 0), (2, 0)]


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame([("t", float(a), float(p)) for a, p in PAIRS], "g string, label double, prediction double")


def test_weighted_metrics(pairs):
    m = MT.evaluate_pairs(pairs, ["g"], "label", "prediction").first()
    assert m["weighted_precision"] == pytest.approx(0.55)
    assert m["weighted_recall"] == pytest.approx(0.625)
    assert m["weighted_f1"] == pytest.approx(0.583333, abs=1e-6)


def test_weighted_metrics_match_spark_evaluator(pairs):
    m = MT.evaluate_pairs(pairs, ["g"], "label", "prediction").first()
    for metric, col in (("weightedPrecision", "weighted_precision"), ("weightedRecall", "weighted_recall"), ("f1", "weighted_f1")):
        want = MulticlassClassificationEvaluator(metricName=metric).evaluate(pairs)
        assert m[col] == pytest.approx(want)


def test_class_counts(pairs):
    cm = MT.confusion_matrix(pairs, ["g"], "label", "prediction")
    got = {r["label"]: (r["support"], r["true_positives"], r["predicted_total"]) for r in MT.class_counts(cm, ["g"]).collect()}
    assert got == {0.0: (4, 3, 5), 1.0: (3, 2, 3), 2.0: (1, 0, 0)}


def test_auc_example(spark):
    df = spark.createDataFrame([("t", 0.9, True), ("t", 0.5, True), ("t", 0.5, False), ("t", 0.1, False)], "g string, score double, is_positive boolean")
    assert MT.area_under_roc(df, ["g"]).first()["area_under_roc"] == pytest.approx(0.875)


def _pairwise_auc(scored):
    pos = [s for s, y in scored if y]
    neg = sorted(s for s, y in scored if not y)
    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    return wins / (len(pos) * len(neg))


def test_auc_matches_spark_and_binned_is_close(spark):
    rnd = random.Random(7)
    rows = [("t", round(rnd.gauss(1.0 if y else 0.0, 1.0), 2), y) for y in [rnd.random() < 0.4 for _ in range(3000)]]
    rows += [("t", None, True), ("t", 0.3, None)]
    df = spark.createDataFrame(rows, "g string, score double, is_positive boolean")
    exact = MT.area_under_roc(df, ["g"], buckets=16).first()
    clean = df.where("score is not null and is_positive is not null").selectExpr("score", "cast(is_positive as double) as label")
    spark_auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(clean)
    want = _pairwise_auc([(r[1], r[2]) for r in rows if r[1] is not None and r[2] is not None])
    assert exact["area_under_roc"] == pytest.approx(want, abs=1e-12)
    assert exact["area_under_roc"] == pytest.approx(spark_auc, abs=1e-4)
    assert exact["positives"] + exact["negatives"] == 3000
    approx = MT.approx_area_under_roc(df, ["g"]).first()["area_under_roc"]
    assert abs(approx - want) <= 0.01 * want


def test_one_extreme_score_changes_nothing(spark):
    rnd = random.Random(9)
    rows = [("t", rnd.random() + 0.3 * y, bool(y)) for y in (0, 1) for _ in range(2000)] + [("t", 1e12, True)]
    df = spark.createDataFrame(rows, "g string, score double, is_positive boolean")
    want = _pairwise_auc([r[1:] for r in rows])
    assert MT.area_under_roc(df, ["g"]).first()["area_under_roc"] == pytest.approx(want, abs=1e-12)
    assert MT.approx_area_under_roc(df, ["g"]).first()["area_under_roc"] == pytest.approx(want, abs=2e-3)
    buckets = MT._with_bucket(MT._score_counts(df, ["g"], "score", "is_positive"), ["g"], 16).groupBy("bucket").count()
    assert max(r["count"] for r in buckets.collect()) < 500


def test_binned_auc_of_crowded_scores(spark):
    rnd = random.Random(11)
    rows = [("crowded", rnd.random() * 1e-3 + 4e-4 * y if i % 50 else rnd.random(), bool(y)) for y in (0, 1) for i in range(2000)]
    rows += [("tied", 0.5 if i % 2 else rnd.random() * 0.4, False) for i in range(4000)] + [("tied", 0.4999, True)] * 3
    df = spark.createDataFrame(rows, "g string, score double, is_positive boolean")
    for r in MT.approx_area_under_roc(df, ["g"]).collect():
        want = _pairwise_auc([row[1:] for row in rows if row[0] == r["g"]])
        assert r["area_under_roc"] == pytest.approx(want, rel=0.01)


def test_auc_null_without_negatives(spark):
    df = spark.createDataFrame([("t", 0.2, True)], "g string, score double, is_positive boolean")
    assert MT.area_under_roc(df, ["g"]).first()["area_under_roc"] is None
