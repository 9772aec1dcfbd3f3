"""Dictionary merge and segmentation, checked against exhaustive search."""

from __future__ import annotations

import math
import re
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiclass.operators import lexicon as LX
from lexiclass.operators import splitting
from lexiclass.operators import tokens as TK

CORE = [("研究", 100, "v"), ("研究生", 20, "n"), ("生命", 80, "n"), ("命", 5, "n"), ("起源", 40, "n")]


@pytest.fixture(scope="module")
def core(spark):
    return spark.createDataFrame(CORE, "word string, freq long, tag string")


def _segment(spark, core, texts, mode):
    arts = spark.createDataFrame(list(enumerate(texts)), "line_id long, content string")
    got = LX.segment(arts, core, mode).collect()
    return {r["line_id"]: r["tokens"] for r in got}


def test_best_path_and_longest_match(spark, core):
    best = _segment(spark, core, ["研究生命起源", "研究火星"], "best_path")
    assert best == {0: ["研究", "生命", "起源"], 1: ["研究", "火", "星"]}
    longest = _segment(spark, core, ["研究生命起源", "研究火星"], "longest_match")
    assert longest == {0: ["研究生", "命", "起源"], 1: ["研究", "火", "星"]}


def test_non_han_pieces_and_empty_content(spark, core):
    got = _segment(spark, core, ["NBA研究203，起源x", "", "。"], "best_path")
    assert got == {0: ["NBA", "研究", "203", "起源", "x"], 1: [], 2: []}


def test_index_mode(spark, core):
    toks = spark.createDataFrame([(1, ["研究生", "火"])], "line_id long, tokens array<string>")
    assert LX.segment_index(toks, core).first()["tokens"] == ["研究生", "研究", "火"]


def test_pos_tags(spark, core):
    toks = spark.createDataFrame([(1, ["研究", "火", "星"]), (2, [])], "line_id long, tokens array<string>")
    got = {r["line_id"]: r["tokens"] for r in LX.append_pos(toks, core).collect()}
    assert got == {1: ["研究/v", "火/x", "星/x"], 2: []}
    assert LX.pos_tag(toks, core).count() == 3


def test_merge_prefers_custom_then_priority(spark, core):
    custom = spark.createDataFrame(
        [
            ("研究 ", "custom_main", 0, "vn", None, None),
            ("火星", "supplement", 1, None, None, 7),
            ("火星", "place_names", 2, "ns", "n", 9),
            ("　", "supplement", 1, None, None, None),
        ],
        "word string, dict_name string, dict_priority int, default_tag string, tag string, freq long",
    )
    got = {r["word"]: (r["freq"], r["tag"], r["source"]) for r in LX.merge_lexicon(core, custom).collect()}
    assert got["研究"] == (100, "vn", "custom_main")
    assert got["火星"] == (7, "nz", "supplement")
    assert got["生命"] == (80, "n", "core")
    assert len(got) == 6


def _all_splits(run, words):
    n = len(run)
    for cuts in product([0, 1], repeat=n - 1):
        pieces, start = [], 0
        for i, c in enumerate(cuts, 1):
            if c:
                pieces.append(run[start:i])
                start = i
        pieces.append(run[start:])
        if all(len(p) == 1 or p in words for p in pieces):
            yield pieces


def _brute_best(run, freqs):
    total = sum(freqs.values())

    def cost(w):
        return round(-1e6 * math.log((freqs[w] if w in freqs else 0.5) / total))

    return min(_all_splits(run, freqs), key=lambda p: (sum(cost(w) for w in p), len(p), p))


ALPHABET = "甲乙丙丁"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    words=st.dictionaries(st.text(ALPHABET, min_size=1, max_size=3), st.sampled_from([1, 2, 5, 5, 10]), min_size=1, max_size=10),
    runs=st.lists(st.text(ALPHABET, min_size=1, max_size=8), min_size=1, max_size=5),
)
def test_best_path_equals_exhaustive_search(spark, words, runs):
    d = spark.createDataFrame([(w, f, "n") for w, f in words.items()], "word string, freq long, tag string")
    got = _segment(spark, d, runs, "best_path")
    for i, run in enumerate(runs):
        assert got[i] == _brute_best(run, words)
        assert "".join(got[i]) == run


def _dp_best(run, freqs):
    total = sum(freqs.values())
    longest = max(map(len, freqs))

    def cost(w):
        return round(-1e6 * math.log((freqs[w] if w in freqs else 0.5) / total))

    n = len(run)
    best = [None] * (n + 1)
    best[n] = (0, 0, ())
    for i in range(n - 1, -1, -1):
        options = []
        for ln in range(1, min(longest, n - i) + 1):
            w = run[i : i + ln]
            if ln > 1 and w not in freqs:
                continue
            rest = best[i + ln]
            options.append((cost(w) + rest[0], rest[1] + 1, (w,) + rest[2]))
        best[i] = min(options)
    return list(best[0][2])


def test_long_runs_split_at_forced_cuts(spark):
    import random

    rnd = random.Random(3)
    words = {"".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(2, 4))): rnd.choice([1, 2, 5, 10]) for _ in range(30)}
    words["甲"] = 7
    d = spark.createDataFrame([(w, f, "n") for w, f in words.items()], "word string, freq long, tag string")
    runs = ["".join(rnd.choice(ALPHABET) for _ in range(n)) for n in (65, 150, 700)]
    got = _segment(spark, d, runs, "best_path")
    greedy = _segment(spark, d, runs, "longest_match")
    for i, run in enumerate(runs):
        assert got[i] == _dp_best(run, words)
        assert greedy[i] == _greedy(run, words)


def _greedy(run, words):
    out, at = [], 0
    while at < len(run):
        size = next((n for n in range(min(4, len(run) - at), 1, -1) if run[at : at + n] in words), 1)
        out.append(run[at : at + size])
        at += size
    return out


def test_one_very_hot_run_is_never_a_shuffle_key(spark, core):
    texts = ["研究生命起源"] * 3000 + ["火星"]
    arts = spark.createDataFrame(list(enumerate(texts)), "line_id long, content string")
    out = LX.segment(arts, core)
    plan = out._jdf.queryExecution().executedPlan().toString()
    keys = {line.split("hashpartitioning(")[1].split("#")[0] for line in plan.splitlines() if "hashpartitioning(" in line}
    assert keys == {"line_id"}, plan
    assert "SortMergeJoin" not in plan
    assert out.where("tokens = array('研究', '生命', '起源')").count() == 3000


def test_an_article_is_segmented_once_and_where_it_lies(spark, core):
    arts = spark.createDataFrame([(1, "研究生命起源"), (2, "火")], "line_id long, content string")
    out = TK.min_token_count(LX.segment(arts, core), 3)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1, plan
    assert plan.count("Exchange") == 1, plan
    assert not {"Generate", "Sort", "Window", "Aggregate", "Join"} & set(re.findall(r"Generate|Sort|Window|Aggregate|Join", plan)), plan
    assert [r["tokens"] for r in out.collect()] == [["研究", "生命", "起源"]]


def test_segmentation_keeps_every_core_busy(spark, core):
    arts = spark.createDataFrame([(i, "研究生命起源") for i in range(500)], "line_id long, content string")
    parts = LX.segment(arts, core).select(F.spark_partition_id().alias("task")).distinct().count()
    assert parts >= 2 * spark.sparkContext.defaultParallelism


def test_articles_longer_than_what_is_split_at_once(spark, core, monkeypatch):
    texts = ["研究生命起源NBA" * 5, "火星203", "", None, "研究火"]
    monkeypatch.setattr(splitting, "CHUNK_CHARS", 7)
    costs = {"研": None, "研究": 1, "研究生": 1, "生": 9, "生命": 1, "命": 9, "起": None, "起源": 1}
    pieces = [[p if p[0] > "z" else " " + p for p in re.findall("[一-龥]+|[A-Z]+|[0-9]+", t or "")] for t in texts]
    got = splitting.split_pieces(pa.array(pieces, pa.list_(pa.string())), splitting.word_levels(costs), 9, False).to_pylist()
    assert got == [["研究", "生命", "起源", "NBA"] * 5, ["火", "星", "203"], [], [], ["研究", "火"]]


def test_a_dictionary_too_large_for_the_workers_gives_the_same_tokens(spark, core, monkeypatch):
    texts = ["NBA研究生命起源203，火星", "", None, "研究生命", "。"]
    arts = spark.createDataFrame(list(enumerate(texts)), "line_id long, content string")

    def everything():
        found = []
        for mode in LX.SEGMENT_MODES:
            tokens = LX.segment(arts, core, mode)
            for out in (tokens, LX.segment_index(tokens, core), LX.append_pos(tokens, core)):
                found.append({r["line_id"]: r["tokens"] for r in out.collect()})
        return found

    held = everything()
    assert held[4][0] == ["NBA", "研究生", "研究", "命", "起源", "203", "火", "星"]
    monkeypatch.setattr(LX, "HELD_BYTES", 0)
    assert everything() == held
