"""Repeated passages against brute force over all strings."""

import random
import re

import pytest

from lexiclass.llm import repeats

SCHEMA = "doc_id long, text string, first long, spans int"


def brute_force(rows, length):
    seen, out = {}, {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen.setdefault(data[i : i + length], doc_id) < doc_id:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, kept)
    return out


@pytest.mark.parametrize("length", [50, 11])
def test_removals_equal_brute_force(spark, length):
    # Made-up texts: shared passages at odd places, edited copies, periodic runs, short and empty texts.
    rng = random.Random(length)
    words = ["ab", "c", "dée", "the", "ñ", "fgh", "ij", "klmno"]
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 40))) for _ in range(6)]
    texts = []
    for _ in range(120):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 60)))]
        parts += rng.sample(passages, rng.randint(0, 2)) + [" ".join(rng.choices(words, k=rng.randint(0, 9)))]
        texts.append("".join(parts))
    texts += [t[:20] + "X" + t[21:] for t in texts[:15]] + texts[:10] * 2
    texts += ["zu " * 60, "zu " * 90, "a" * 49, "a" * 50, "a" * 51, "a" * 200, "", "", None, "x" * 49 + "a" * 50]
    ids = rng.sample(range(-50, 2000), len(texts))
    rows = [(i, t, 0, 0) for i, t in zip(ids, texts, strict=True)]
    rows.append(rows[3])
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), length).collect()
    want = brute_force(rows[:-1], length)
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"]]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_are_shuffled_once(spark, tmp_path):
    # Made-up texts with one passage in common, so that no join comes out empty.
    text = "concat(id, ' met all the others again where the old road leaves the town ', id) AS text"
    spark.range(40).selectExpr("id AS doc_id", text).write.parquet(str(tmp_path / "docs"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeats.remove_repeats(spark.read.parquet(str(tmp_path / "docs")))
        assert len(found.collect()) == 40
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L?, text#\d+\]", plan)) == 2  # three joins need the texts
