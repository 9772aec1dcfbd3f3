"""Corpus jobs on a small crawl with known answers. All texts are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from lexiclass.plans import corpus, models, scores
from lexiclass.streaming import jobs

WORDS = [("研究", 100, "v"), ("研究生", 20, "n"), ("生命", 80, "n"), ("起源", 40, "n"), ("的", 900, "u"), ("比赛", 30, "n")]


def line(i, leaf, content, side="train", hour=12):
    value = f"新闻|{leaf}ïtitle {i}ï2016ï{content}"
    return (i, f"{side}/a.txt", i, f"feed-{i % 2}", dt.datetime(2016, 3, 4, hour, tzinfo=dt.timezone.utc), value)


LINES = [
    line(1, "体育", "研究生命的起源 NBA 203"),
    line(2, "体育", "比赛比赛比赛火"),
    line(3, "文化", "研究研究起源", "test", 1),
    line(4, "文化", "研究研究起源", "test", 23),
    line(5, "文化", "火"),
    line(6, "国内", "生命生命生命"),
    (7, "train/a.txt", 7, "feed-1", dt.datetime(2016, 3, 4, tzinfo=dt.timezone.utc), "broken"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("crawl")
    tables = {
        "news_lines": (LINES, "line_id long, shard string, line_no int, feed string, fetched_at timestamp, value string"),
        "lexicon": (WORDS, "word string, freq long, tag string"),
        "custom_words": ([], "word string, dict_name string, dict_priority int, default_tag string, tag string, freq long"),
        "stopwords": ([("的",), ("nba",)], "word string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return str(base)


def test_segmented_articles_keep_their_columns(spark, folder):
    rows = {r["line_id"]: r.asDict() for r in corpus.segment_corpus_job(spark, folder).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["tokens"] == ["研究", "生命", "的", "起源", "NBA", "203"]
    assert rows[1]["removed"] == ["研究", "生命", "起源", "203"] and rows[1]["label"] == "体育"
    attached = {r["line_id"]: r for r in corpus.attach_tokens(spark, folder).collect()}
    assert set(attached) == {1, 2, 3, 4} and attached[3]["content"] == "研究研究起源" and attached[3]["title"] == "title 3"


def test_reports_count_tokens(spark, folder):
    top = {(r["label"], r["rank"]): (r["term"], r["term_count"]) for r in corpus.top_words_per_label(spark, folder).collect()}
    assert top["体育", 1] == ("比赛", 3) and top["文化", 1] == ("研究", 4) and top["文化", 2] == ("起源", 2)
    cover = {r["feed"]: (r["articles"], r["tokens"], r["unknown_tokens"]) for r in corpus.lexicon_coverage(spark, folder).collect()}
    assert cover == {"feed-1": (3, 10, 3), "feed-0": (2, 7, 1)}
    runs = {r["run_length"]: (r["runs"], r["candidate_spans"]) for r in corpus.segment_runs_report(spark, folder).collect()}
    assert runs == {7: (2, 36), 6: (2, 30), 1: (1, 1)}


def test_vocabulary_drift_compares_neighbouring_months(spark, folder, tmp_path):
    for name in ("lexicon", "custom_words", "stopwords"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    texts = {1: "研究生命起源", 2: "火火火", 4: "研究研究比赛", 5: "比赛比赛比赛"}
    rows = [(*line(m, "体育", t)[:4], dt.datetime(2016, m, 1, tzinfo=dt.timezone.utc), line(m, "体育", t)[5]) for m, t in texts.items()]
    schema = "line_id long, shard string, line_no int, feed string, fetched_at timestamp, value string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/news_lines.parquet")
    got = {(r["month"].month, r["previous_month"].month, r["term"], r["change"], r["term_count"]) for r in corpus.vocabulary_drift(spark, str(tmp_path)).collect()}
    assert got == {(4, 1, "比赛", "entered", 1), (4, 1, "生命", "left", 1), (4, 1, "起源", "left", 1), (5, 4, "研究", "left", 2)}


def test_any_labelled_table_can_be_trained_on(spark, folder, tmp_path):
    topics = {"sea": "wave boat salt fish", "hill": "rock tree path goat"}
    rows = [(t, f"{w} number {i} " + " ".join(w.split()[i % 3 :])) for i in range(60) for t, w in topics.items()]
    rows += [(None, "wave"), ("sea", None), ("sea", "x")]
    table = spark.createDataFrame(rows, "label string, content string")
    row = models.train_on_table(spark, folder, table, f"{tmp_path}/m").first()
    assert row["classes"] == 2 and row["train_rows"] + row["test_rows"] == 120 and row["weighted_recall"] == 1.0
    stored = models.StoredPipeline.load(spark, f"{tmp_path}/m")
    new = spark.createDataFrame([(1, "a boat with fish")], "line_id long, content string")
    assert stored.score(stored.featurise(new, keep=())).first()["predicted_label"] == "sea"


def test_sketches(spark, folder):
    words = Counter()
    for r in corpus.segment_corpus_job(spark, folder).collect():
        words.update(r["removed"])
    assert dict(corpus.approx_top_words(spark, folder).collect()) == dict(words)
    assert {r["label"]: round(r["distinct_terms"]) for r in corpus.approx_distinct_terms(spark, folder).collect()} == {"体育": 6, "文化": 2}
    sizes = {r["label"]: (r["articles"], r["p50"], r["p99"]) for r in corpus.approx_token_count_quantiles(spark, folder).collect()}
    assert sizes == {"体育": (2, 4, 6), "文化": (3, 3, 3)}


def test_sample_takes_the_smallest_digests(spark, folder, sf001):
    whole = corpus.per_class_sample(spark, folder)
    assert whole.count() == 5
    got = {(r["side"], r["label"], r["line_id"]) for r in corpus.per_class_sample(spark, sf001, {"train": 7, "test": 3}).collect()}
    groups = {}
    for r in corpus.articles(spark, sf001).select("line_id", "label", "shard", F.md5("content").alias("m")).collect():
        groups.setdefault((r["shard"].split("/")[0], r["label"]), []).append((r["m"], r["line_id"]))
    assert got == {(*g, i) for g, rows in groups.items() for _, i in sorted(rows)[: 7 if g[0] == "train" else 3]}


def test_stream_days_are_utc_in_any_session(spark, folder):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = {(str(r["fetch_day"]), r["label"]): r["articles"] for r in jobs.stream_label_counts(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows == {("2016-03-04", "体育"): 2, ("2016-03-04", "文化"): 3}


def test_score_filters_reach_the_scan(spark, sf001):
    plan = scores.accuracy(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(actual)]" in plan


def test_sweeps_and_binary_tasks(spark, sf001):
    few = models.vocabulary_size_sweep(spark, sf001, (2, 3)).collect()
    assert [r["setting_id"] for r in few] == [2, 3] and all(r["features"] <= r["vocab_size"] and 0 <= r["accuracy"] <= 1 for r in few)
    tasks = {r["task"]: r for r in models.svm_binary_evaluate(spark, sf001).collect()}
    assert set(tasks) == set(models.BINARY_TASKS) and all(r["train_rows"] > 0 for r in tasks.values())


def test_settings_sweep_reports_every_row(spark, sf001):
    settings = spark.read.parquet(f"{sf001}/run_settings.parquet")
    swept = models.settings_sweep(spark, sf001)
    assert swept.select("setting_id").exceptAll(settings.select("setting_id")).count() == 0 and swept.count() == settings.count()


def test_classifying_a_stream_survives_restarts(spark, sf001, tmp_path):
    path, lines = f"{tmp_path}/model", spark.read.parquet(f"{sf001}/news_lines.parquet")
    models.train_dt_classifier(spark, sf001, path)
    for half in (0, 1):
        lines.where(f"line_id % 2 = {half}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
        jobs.start_classify(spark, f"{tmp_path}/lines", path, f"{tmp_path}/out").awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/out/predictions").select("line_id", "predicted_label")
    want = models.score_unlabelled_articles(spark, sf001, f"{tmp_path}/batch", path).select("line_id", "predicted_label")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_word_candidates_equal_a_walk_through_the_texts(spark, sf001):
    texts = {}
    articles = corpus.clean_corpus(spark, sf001).select("line_id", "content")
    for r in corpus.segment_best_path(spark, sf001).join(articles, "line_id").collect():
        texts[r["content"]] = r["tokens"]
    pairs = Counter()
    for content, tokens in texts.items():
        end, before = 0, None
        for token in tokens:
            start = content.index(token, end)
            han = regex.fullmatch(r"\p{Han}+", token) is not None
            if han and before is not None and start == end:  # nothing stands between the two
                pairs[before, token] += 1
            end, before = start + len(token), token if han else None
    lefts, rights = Counter(), Counter()
    for (a, b), n in pairs.items():
        lefts[a] += n
        rights[b] += n
    known = {r["word"] for r in corpus.dictionary(spark, sf001).collect()}
    want = {
        (a, b, a + b, n): n * sum(pairs.values()) / (lefts[a] * rights[b])
        for (a, b), n in pairs.items()
        if n >= 5 and a + b not in known
    }
    found = {tuple(r)[:4]: r["lift"] for r in corpus.custom_word_candidates(spark, sf001).collect()}
    assert found.keys() == want.keys() and want
    assert all(found[key] == pytest.approx(lift) for key, lift in want.items())
