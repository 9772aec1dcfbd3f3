"""Model invariants on the sf0.01 tables: probabilities, storage round trips and quality."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lexiclass.operators import lexicon
from lexiclass.plans import models
from lexiclass.plans.pipeline import StoredPipeline, TextSettings


@pytest.fixture(scope="module")
def lr_fit(spark, sf001):
    return models.fit_classifier(spark, sf001, "lr")


def _majority_share(df):
    counts = [r["count"] for r in df.groupBy("label").count().collect()]
    return max(counts) / sum(counts)


def test_lr_probabilities_and_quality(lr_fit):
    test = lr_fit.features("test")
    scored = lr_fit.pipeline.score(test)
    sums = scored.select(F.aggregate(vector_to_array("probability"), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect())
    acc = scored.agg(F.avg((F.col("label") == F.col("predicted_label")).cast("double"))).first()[0]
    assert acc > _majority_share(test)
    assert set(r["predicted_label"] for r in scored.select("predicted_label").distinct().collect()) <= set(lr_fit.pipeline.labels)


@pytest.mark.parametrize("roundtrip", [models.lr_model_roundtrip, models.dt_model_roundtrip])
def test_reloaded_model_predicts_the_same(spark, sf001, roundtrip):
    rows = roundtrip(spark, sf001).collect()
    assert rows and all(r["predicted_label"] == r["reloaded_label"] and r["probability_delta"] == 0 for r in rows)


def test_dt_tree_shape(spark, sf001):
    nodes = models.dt_train(spark, sf001).collect()
    by_id = {r["node_id"]: r for r in nodes}
    assert max(r["depth"] for r in nodes) <= 10
    inner = [r for r in nodes if r["term"] is not None]
    leaves = [r for r in nodes if r["term"] is None]
    assert len(leaves) == len(inner) + 1
    assert len(by_id) == len(nodes)


def test_dt_predictions(spark, sf001):
    rows = models.dt_predict(spark, sf001).collect()
    assert all(0 < r["probability"] <= 1 for r in rows)


def test_missing_pipeline_is_a_clear_error(spark):
    with pytest.raises(FileNotFoundError):
        StoredPipeline.load(spark, tempfile.mkdtemp() + "/none")


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    """Paths of both stored classifiers, and the summaries their training runs gave."""
    base = tmp_path_factory.mktemp("models")
    return {k: (f"{base}/{k}", models.train_classifier(spark, sf001, k, f"{base}/{k}").first()) for k in ("lr", "dt")}


def test_scoring_jobs_use_the_stored_model_and_agree(spark, sf001, stored, tmp_path, capfd):
    path = stored["lr"][0]
    scored = {r["line_id"]: r["predicted_label"] for r in models.score_unlabelled_articles(spark, sf001, str(tmp_path), path).collect()}
    tests = {r["line_id"]: r for r in models.lr_predict(spark, sf001).collect()}
    assert all(scored[i] == r["predicted_label"] for i, r in tests.items()) and len(scored) > len(tests)
    own = models.lr_predict_and_evaluate(spark, sf001, path).first()
    right = sum(r["label"] == r["predicted_label"] for r in tests.values()) / len(tests)
    assert own["test_rows"] == len(tests) and abs(own["weighted_recall"] - right) < 1e-12
    first = min(tests)
    assert f"{first}|" in capfd.readouterr().out.replace(" ", "")
    both = {r["model"]: tuple(r)[1:] for r in models.compare_models(spark, sf001, path, stored["dt"][0]).collect()}
    assert both["lr"] == tuple(own)
    assert both["dt"] == tuple(models.dt_predict_and_evaluate(spark, sf001, stored["dt"][0]).first())
    feeds = models.confusion_by_feed(spark, sf001, path).collect()
    assert sum(r["test_articles"] for r in feeds) == len(tests)
    assert abs(1 - sum(r["misclassified"] for r in feeds) / len(tests) - right) < 1e-12


def test_training_summary_and_coefficients(spark, sf001, stored):
    labels = models.label_index_fit(spark, sf001).count()
    terms = models.vocabulary_prune(spark, sf001).count()
    for _, row in stored.values():
        assert (row["classes"], row["features"]) == (labels, terms) and row["train_accuracy"] > 0.5
    rows = models.lr_train(spark, sf001, stored["lr"][0]).collect()
    assert len(rows) == labels * (terms + 1) and sum(r["term"] is None for r in rows) == labels


def test_stored_dictionaries_featurise_as_the_fit_did(spark, sf001, tmp_path):
    train = models.preprocess_fit(spark, sf001, f"{tmp_path}/p")
    counts = models.count_vectors(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/news_lines.parquet").select("line_id", "shard")
    trained = counts.join(lines.where("shard like 'train/%'"), "line_id").drop("shard")
    assert train.drop("label_index").exceptAll(trained).count() == 0 and train.count() == trained.count()
    tested = counts.join(lines.where("shard like 'test/%'"), "line_id").drop("shard")
    applied = models.preprocess_apply(spark, sf001, f"{tmp_path}/p")
    assert applied.drop("label_index").exceptAll(tested).count() == 0 and applied.count() == tested.count()
    items = models.feature_model_save(spark, sf001, f"{tmp_path}/f")
    assert {r["kind"] for r in items.collect()} == {"label", "term"}
    assert models.feature_model_load(spark, sf001, f"{tmp_path}/f").exceptAll(tested).count() == 0


def test_retraining_reads_new_lines_and_another_session_finds_the_model(spark, sf001, tmp_path):
    for name in ("lexicon", "custom_words", "stopwords"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    lines = spark.read.parquet(f"{sf001}/news_lines.parquet")
    lines.where("line_id % 3 = 0").write.parquet(f"{tmp_path}/news_lines.parquet")
    path = models.pipeline_dir(spark, str(tmp_path), "dt")
    before = models.train_dt_classifier(spark, str(tmp_path)).first()
    lines.where("line_id % 3 = 1").write.mode("append").parquet(f"{tmp_path}/news_lines.parquet")
    after = models.train_dt_classifier(spark, str(tmp_path)).first()
    assert after["train_rows"] > before["train_rows"]
    assert models.pipeline_dir(spark.newSession(), str(tmp_path), "dt") == path
    assert StoredPipeline.load(spark.newSession(), path).kind == "dt"
    with pytest.raises(FileNotFoundError, match="no stored pipeline"):
        models.lr_predict_and_evaluate(spark, str(tmp_path))


def test_preview_holds_the_text(spark, sf001):
    rows = models.prediction_preview(spark, sf001).collect()
    assert 0 < len(rows) <= 100 and all(r["content"] for r in rows)
    assert [r["line_id"] for r in rows] == sorted(r["line_id"] for r in rows)


def test_svm_margin_sign(spark, sf001):
    rows = models.svm_train_predict(spark, sf001).collect()
    assert rows and all((r["margin"] > 0) == (r["predicted"] == "国内") for r in rows)


def test_settings_share_one_segmentation(spark, sf0001, monkeypatch):
    plain, tagged = TextSettings(), TextSettings(segment_mode="pos", add_nature=True)
    want = models.build_corpus(spark, sf0001, tagged).docs.orderBy("line_id").collect()
    calls, segment = [], lexicon.segment
    monkeypatch.setattr(lexicon, "segment", lambda *a, **k: calls.append(a) or segment(*a, **k))
    corpora = models.SettingsCorpora(spark, sf0001)
    assert corpora.of(plain).docs.count() == len(want) > 0
    assert corpora.of(tagged).docs.orderBy("line_id").collect() == want
    corpora.of(replace(plain, vocab_size=50))
    assert len(calls) == 1
