"""Repeated word passages against brute force over all windows."""

import random

import pytest

from lexiclass.llm import passages

SCHEMA = "doc_id long, text string, digest int, anchors string"


def brute_force(rows, window):
    texts = {doc_id: (text or "").encode().split() for doc_id, text, *_ in rows}
    seen, out = {}, {}
    for doc_id in sorted(texts):
        words = texts[doc_id]
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i : i + window]), doc_id) < doc_id:
                gone[i : i + window] = [True] * window
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
        out[doc_id] = (len(words), sum(gone), kept)
    return out


@pytest.mark.parametrize("window,chunk", [(50, 500_000), (9, 300), (4, 50), (1, 50)])
def test_removals_equal_brute_force(spark, monkeypatch, window, chunk):
    # Made-up texts: shared passages at odd places, edited copies, periodic runs, odd white space, short and empty texts.
    monkeypatch.setattr(passages, "CHUNK_WORDS", chunk)
    rng = random.Random(window)
    words = ["ab", "c", "dée", "the", "ñ", "fgh", "AB"] if window > 4 else [f"w{i}" for i in range(400)]
    shared = [" ".join(rng.choices(words, k=rng.randint(window // 2, 3 * window))) for _ in range(8)]
    texts = []
    for _ in range(150):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 2 * window)))]
        parts += rng.sample(shared, rng.randint(0, 3)) + [" ".join(rng.choices(words, k=rng.randint(0, 9)))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts += [t + " x" for t in texts[:10]] + [t.replace(" ", "  ", 3) for t in texts[10:15]] + texts[:10] * 2
    texts += ["zu " * 60, "zu " * 90, "a b " * 70, "", " \n", None, " ".join(shared)]
    ids = rng.sample(range(-50, 2000), len(texts))
    rows = [(i, t, 0, "") for i, t in zip(ids, texts, strict=True)]
    want = brute_force(rows, window)
    rows.append(rows[3])
    found = passages.remove_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), window).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_words"], r["n_removed"], r["kept"]) == want[r["doc_id"]]


def test_empty_table_and_missing_id(spark):
    assert passages.remove_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", 0, ""), (5, "a b c", 0, ""), (6, "x a b c", 0, "")]
    found = {r["doc_id"]: r["n_removed"] for r in passages.remove_passages(spark.createDataFrame(rows, SCHEMA), 3).collect()}
    assert found == {None: 0, 5: 0, 6: 3}
