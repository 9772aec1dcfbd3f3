"""Parsing and labelling raw lines, including malformed and edge-case lines."""

from __future__ import annotations

import pytest

from lexiclass.operators import ingest as IN

D = "ï"

# Raw lines made up for the test: category path, title, time, content.
CASES = [
    (1, f"新闻|体育{D}t{D}d{D}c", "体育", "c"),
    (2, f"新闻|体育文化{D}t{D}d{D}c", "文化", "c"),  # rule order wins over text order
    (3, f"体育|社会{D}t{D}d{D}c", None, None),  # only the leaf counts
    (4, f"新闻|经济{D}t{D}d{D}c", None, None),  # 经济 is not 财经
    (5, f"财经||{D}t{D}d{D}c", "财经", "c"),  # trailing pipes are ignored
    (6, f"军事{D}t{D}d", None, None),  # three fields
    (7, f"军事{D}t{D}d{D}", None, None),  # trailing empty field
    (8, f"军事{D}t{D}d{D}{D}x", "军事", ""),  # inner empty field is kept
    (9, f"文化{D}t{D}d{D}na{D}ve", "文化", "na"),  # delimiter inside the content
    (10, f"|{D}t{D}d{D}c", None, None),  # category of pipes only
    (11, f"{D}t{D}d{D}c", None, None),  # empty category
    (12, "", None, None),  # empty line
    (13, f"体育{D}t{D}d{D}c\r", "体育", "c\r"),  # a final carriage return is kept
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, v) for i, v, _, _ in CASES], "line_id long, value string")


def test_clean_corpus(lines):
    got = {r["line_id"]: (r["label"], r["content"]) for r in IN.clean_corpus(lines).collect()}
    want = {i: (lbl, c) for i, _, lbl, c in CASES if lbl is not None}
    assert got == want


def test_status_of_every_line(lines):
    got = {r["line_id"]: r["status"] for r in IN.line_status(lines).collect()}
    assert got[1] == "ok" and got[3] == "unlabelled" and got[11] == "unlabelled"
    assert got[6] == got[7] == got[10] == got[12] == "malformed"
    assert len(got) == len(CASES)


def test_field_counts(lines):
    got = {r["line_id"]: r["field_count"] for r in IN.drop_malformed(lines).collect()}
    assert got[9] == 5 and got[8] == 5 and 6 not in got and 7 not in got and 12 not in got


def test_leaf_of_empty_category_is_empty(lines):
    got = {r["line_id"]: r["leaf"] for r in IN.leaf_category(IN.parse_records(lines)).collect()}
    assert got[11] == "" and 10 not in got and got[5] == "财经"


def test_equal_lines_stay_separate_rows(spark):
    v = f"体育{D}t{D}d{D}c"
    df = spark.createDataFrame([(1, v), (2, v), (3, v)], "line_id long, value string")
    assert IN.clean_corpus(df).count() == 3


def test_hash_split_keeps_copies_together(spark):
    df = spark.createDataFrame([(1, "x"), (2, "x"), (3, "X")], "line_id long, content string")
    got = {r["line_id"]: r["split"] for r in IN.hash_split(df).collect()}
    assert got[1] == got[2]
    assert set(got.values()) <= {"train", "test"}
