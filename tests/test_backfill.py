"""Backfill of the score log: only what is missing, once, and in the log's own form."""

import pytest
from pyspark.sql import functions as F

from lexiclass.plans import backfill, corpus, models


def test_backfill_closes_the_gaps_once(spark, sf001, tmp_path):
    model, additions = str(tmp_path / "model"), str(tmp_path / "additions")
    with pytest.raises(FileNotFoundError):
        backfill.backfill_score_log(spark, sf001, model, additions)
    models.train_classifier(spark, sf001, "lr", model)
    new = backfill.backfill_score_log(spark, sf001, model, additions)
    log = spark.read.parquet(f"{sf001}/score_log.parquet")
    logged = log.where("task = 'topic' and model = 'lr'").select("line_id").distinct()
    wanted = corpus.segment_corpus_job(spark, sf001).select("line_id")
    assert new.count() == wanted.join(logged, "line_id", "left_anti").count() > 0
    assert new.join(logged, "line_id", "left_semi").count() == 0

    added = spark.read.parquet(additions)  # any Spark reader can open it
    assert set(log.columns) | {"run"} == set(added.columns)
    assert added.where("actual is not null").count() == 0
    assert added.select("score_id").distinct().count() == added.count() == new.count()
    assert added.agg(F.min("score_id")).first()[0] > log.agg(F.max("score_id")).first()[0]
    every = models.score_unlabelled_articles(spark, sf001, str(tmp_path / "all"), model).select("line_id", "predicted_label", "probability")
    assert new.exceptAll(every).count() == 0
    assert backfill.backfill_score_log(spark, sf001, model, additions).count() == 0
