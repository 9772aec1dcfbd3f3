"""Jobs that build on stored pipelines and stored counts."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lexiclass.functions import text as T
from lexiclass.plans import binary, corpus, errors, models, own_table, term_counts
from lexiclass.plans.pipeline import StoredPipeline
from lexiclass.sources import partitions


def test_own_texts_are_scored_by_the_stored_classifier(spark, sf001, tmp_path):
    model, out = f"{tmp_path}/model", f"{tmp_path}/predictions"
    with pytest.raises(FileNotFoundError):
        own_table.score_documents(spark, sf001, model, out)
    trained = models.train_language_classifier(spark, sf001, model).first()
    got = own_table.score_documents(spark, sf001, model, out)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    enough = docs.where(F.size(T.regex_tokens(F.col("text"))) >= 3)
    assert got.count() == enough.count() and got.join(enough, "doc_id", "left_anti").count() == 0
    tests = got.join(docs, "doc_id").where(F.col("lang").isNotNull() & (T.hash_split(F.col("text")) == "test"))
    share = tests.agg(F.avg((F.col("predicted_label") == F.col("lang")).cast("double"))).first()[0]
    assert share == pytest.approx(trained["weighted_recall"])
    assert got.where(F.col("probability") < 1 / trained["classes"]).count() == 0
    own_table.score_table(docs.limit(0), model, out, "doc_id", "text")  # replaces the earlier run, though it is empty
    assert spark.read.parquet(partitions.newest(spark, out)).count() == 0


def test_stored_svms_score_new_lines(spark, sf001, tmp_path):
    rows = {r["task"]: r for r in binary.train_svm_classifier(spark, sf001, f"{tmp_path}/svm").collect()}
    assert rows.keys() == models.BINARY_TASKS.keys()
    assert all(r["area_under_roc"] > 0.5 and r["train_accuracy"] > 0.5 for r in rows.values())
    task = "domestic_vs_foreign"
    articles = models.binary_task_articles(spark, sf001, task)
    scored = own_table.score_table(articles, f"{tmp_path}/svm/{task}", f"{tmp_path}/out").join(articles, "line_id")
    train = scored.where("shard like 'train/%'")
    assert train.count() == rows[task]["train_rows"] and scored.count() - train.count() == rows[task]["test_rows"]
    right = train.agg(F.avg(((F.col("margin") > 0) == (F.col("label") == "国内")).cast("double"))).first()[0]
    assert right == pytest.approx(rows[task]["train_accuracy"])


@pytest.mark.parametrize("labels", [None, ["体育", "军事"]])
def test_contributions_add_up_to_the_lead_of_the_wrong_label(spark, sf001, tmp_path, labels):
    model = f"{tmp_path}/model"
    articles = corpus.articles(spark, sf001)
    if labels:  # a model of two labels compares them by one row of coefficients
        folder = f"{tmp_path}/tables"
        for name in ("lexicon", "custom_words", "stopwords"):
            spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
        kept = articles.where(F.col("label").isin(labels)).select("line_id")
        spark.read.parquet(f"{sf001}/news_lines.parquet").join(kept, "line_id", "left_semi").write.parquet(f"{folder}/news_lines.parquet")
    else:
        folder = sf001
    models.train_lr_classifier(spark, folder, model)
    got = errors.misleading_terms(spark, folder, model)
    pipeline = StoredPipeline.load(spark, model)
    scored = pipeline.score(models.featurise_side(spark, folder, pipeline)).where("label != predicted_label")
    chances = vector_to_array("probability")
    lead = F.log(F.col("probability_of_prediction") / chances[F.col("label_index").cast("int")])
    want = {tuple(r)[:2]: tuple(r)[2:] for r in scored.groupBy("label", "predicted_label").agg(F.count("*"), F.sum(lead)).collect()}
    sums = got.groupBy("label", "predicted_label").agg(F.sum(F.when(F.col("term").isNull(), F.col("articles"))), F.sum("contribution"))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in sums.collect()}
    assert found.keys() == want.keys() and want
    assert all(found[p] == pytest.approx(want[p]) for p in want)


def test_counts_added_in_two_runs_equal_a_full_count(spark, sf001, tmp_path):
    table = f"{tmp_path}/counts"
    lines = spark.read.parquet(f"{sf001}/news_lines.parquet")
    known = corpus.dictionary(spark, sf001), corpus.stopword_list(spark, sf001)
    with pytest.raises(FileNotFoundError):
        term_counts.monthly_counts(spark, table)
    term_counts.add_lines(spark, lines.where("line_id % 3 = 1"), *known, table)
    twice = term_counts.term_counts_by_month(spark, sf001, table)
    once = term_counts.term_counts_by_month(spark, sf001)
    assert twice.count() == once.count() > 0 and twice.exceptAll(once).count() == 0
    chosen, want = term_counts.vocabulary(spark, table), models.vocabulary_prune(spark, sf001)
    assert chosen.count() == want.count() and chosen.exceptAll(want).count() == 0
