"""Regex tokens, token filters, stop words and word counts."""

from __future__ import annotations

from lexiclass.operators import tokens as TK

F3 = ["比赛", "203", "2.23", "2/12", "-5", "NBA", "G20", "café", "的", "。"]


def _tokens(spark, rows):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "line_id long, tokens array<string>")


def test_token_filters(spark):
    df = _tokens(spark, [F3])
    assert TK.drop_number_tokens(df).first()["tokens"] == ["比赛", "-5", "NBA", "G20", "café", "的", "。"]
    assert TK.drop_english_tokens(df).first()["tokens"] == [t for t in F3 if t != "NBA"]
    assert TK.min_token_length(df, 2).first()["tokens"] == [t for t in F3 if t not in ("的", "。")]
    both = TK.filter_tokens(df, del_num=True, del_en=True, min_len=2)
    assert both.first()["tokens"] == ["比赛", "-5", "G20", "café"]
    assert TK.min_token_count(both, 4).count() == 1
    assert TK.min_token_count(both, 5).count() == 0


def test_default_english_stop_words(spark):
    df = _tokens(spark, [["I", "saw", "the", "red", "balloon"], ["Our", "ferry", "was", "an", "hour", "late"], ["the/nx", "THE"]])
    got = [r["filtered"] for r in TK.remove_stopwords(df, None, "tokens", "filtered").orderBy("line_id").collect()]
    assert got == [["saw", "red", "balloon"], ["ferry", "hour", "late"], ["the/nx"]]


def test_listed_stop_words_ignore_case_keep_repeats(spark):
    df = _tokens(spark, [["Ab", "x", "ab", "的", "y", "x"]])
    stop = spark.createDataFrame([("ab",), ("的",), ("ab",), ("",), (" x",), ("﻿y",)], "word string")
    words = TK.collect_stopwords(stop)
    assert sorted(words) == sorted(["ab", "的", "", " x", "﻿y"])
    assert TK.remove_stopwords(df, words).first()["removed"] == ["x", "y", "x"]


def test_tokenize_pattern(spark):
    df = spark.createDataFrame([(1, "比赛203场，NBA球员G20 2.23% 2/12-5 naïve 15"), (2, "。。")], "line_id long, content string")
    got = {r["line_id"]: r["tokens"] for r in TK.tokenize(df).collect()}
    assert got[1] == ["比赛", "203", "场", "NBA球员G", "20", "2.23", "2/12", "5", "naïve", "15"]
    assert got[2] == []


def test_word_count_drops_empty_pieces(spark):
    df = spark.createDataFrame([("a b a",), (" b a ",), ("",), ("  ",)], "value string")
    got = {r["word"]: r["count"] for r in TK.word_count(df).collect()}
    assert got == {"a": 3, "b": 2}


def test_top_by_count_breaks_ties_by_word(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count long")
    got = [(r["word"], r["rank"]) for r in TK.top_by_count(df, 3, "word").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3)]
