"""Label dictionary, vocabulary and count vectors."""

from __future__ import annotations

import pytest

from lexiclass.operators import features as FT

DOCS = [
    "x x x 12 12 ball ball",
    "x x x 12 12 12 ball 2.5",
    "ball 2.5 2.5 team team",
    "goal",
]


def test_label_index_order_and_unseen_label(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "label string")
    mapping = {r["label"]: r["label_index"] for r in FT.label_index_fit(df).collect()}
    assert mapping == {"c": 0.0, "a": 1.0, "b": 2.0}
    labels = FT.labels_in_order(FT.label_index_fit(df))
    unseen = spark.createDataFrame([("z",)], "label string")
    with pytest.raises(Exception):
        FT.label_indexer(labels).transform(unseen).collect()
    decoded = FT.label_decoder(labels).transform(spark.createDataFrame([(1.0,)], "prediction double"))
    assert decoded.first()["predicted_label"] == "a"


@pytest.mark.parametrize("partitions", [1, 3])
def test_vocabulary_and_vectors(spark, partitions):
    docs = spark.createDataFrame([(i, d.split()) for i, d in enumerate(DOCS)], "line_id long, removed array<string>")
    docs = docs.repartition(partitions)
    top = FT.vocabulary_top_k(docs, 4)
    assert [r["term"] for r in top.orderBy("term_index").collect()] == ["x", "12", "ball", "2.5"]
    pruned = FT.vocabulary_prune(top)
    terms = FT.vocabulary_terms(pruned)
    assert terms == ["ball", "2.5"]
    vec = FT.vectorizer(terms).transform(docs)
    rows = {(r["line_id"], r["term_index"]): r["term_count"] for r in FT.sparse_rows(vec, ["line_id"]).collect()}
    assert rows == {(0, 0): 2, (1, 0): 1, (1, 1): 1, (2, 0): 1, (2, 1): 2}


def test_empty_pruned_vocabulary_is_an_error(spark):
    docs = spark.createDataFrame([(1, ["a", "1", "b"])], "line_id long, removed array<string>")
    with pytest.raises(ValueError):
        FT.vocabulary_terms(FT.vocabulary_prune(FT.vocabulary_top_k(docs, 10)))
