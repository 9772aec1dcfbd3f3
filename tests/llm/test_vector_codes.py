"""Vector codes against plain k-means in whole numbers."""

import numpy as np
import pytest

from lexiclass.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label string, codes int"


def plain(rows, parts, entries, rounds):
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    x = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64).reshape(len(rows), parts, -1)
    books = [x[:entries, p].copy() for p in range(parts)]
    for step in range(rounds + 1):
        squares = [((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)]
        codes = np.array([s.argmin(1) for s in squares]).T
        if step < rounds:
            for p in range(parts):
                for e in set(codes[:, p]):
                    books[p][e] = x[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    error = sum(s.min(1) for s in squares)
    return sorted((r[0], bytes(c.tolist()), int(e)) for r, c, e in zip(rows, codes, error, strict=True)), books


@pytest.mark.parametrize("entries,rounds,spread", [(6, 2, 1.0), (40, 4, 0.02), (64, 1, 3.0)])
def test_codes_equal_plain_k_means(spark, entries, rounds, spread):
    rng = np.random.default_rng(entries)
    centres = rng.normal(size=(9, 8))
    x = centres[rng.integers(0, 9, 500)] + rng.normal(size=(500, 8)) * spread
    rows = [(int(i), v.tolist(), str(i % 3), 0) for i, v in zip(rng.permutation(900)[:500] - 50, x, strict=True)]
    rows += rows[:5] + [(1000, [0.0] * 8, None, 0)]
    odd = [(2000, None, "a", 0), (2001, [None] * 8, "a", 0), (2002, [float("nan")] + [0.0] * 7, "a", 0), (2003, [1.0] * 3, "a", 0)]
    odd += [(2004, [float("inf")] * 8, "a", 0), (2005, [], "a", 0)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), 4, entries, rounds)
    want, want_books = plain(rows, 4, entries, rounds)
    assert sorted((r["vec_id"], bytes(r["codes"]), r["error"]) for r in coded.collect()) == want
    assert (books == np.array(want_books)).all()


def test_bounds_spare_comparisons_and_use_net_movement():
    x = np.array([[0.0, 0], [1, 0], [100, 0], [101, 0]])
    there, away = np.array([[0.0, 0], [100, 0]]), np.array([[0.0, 0], [100, 80]])
    start = np.zeros(4, int), np.full(4, -np.inf), np.zeros(4, int)
    code, second, stamp, compared = vector_codes.nearest_entries(x, there[None], *start)
    assert code.tolist() == [0, 0, 1, 1] and compared == 4
    # An entry that moved away and came back has moved by nothing, so no part is compared again.
    *_, compared = vector_codes.nearest_entries(x, np.stack([there, away, there]), code, second, stamp)
    assert compared == 0


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5] * 4, "a", 0), (2, [0.5] * 4, "a", 0)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), 2)
    assert {bytes(r["codes"]) for r in coded.collect()} == {b"\0\0"} and books.shape == (2, 2, 2)
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame(rows, SCHEMA), 3)


def test_query_sums_errors_by_label(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=32).tolist(), None if i % 5 == 0 else str(i % 2), 0) for i in range(80)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r["vec_id"]: r for r in vector_codes.compress_embeddings(spark, str(tmp_path)).collect()}
    want, _ = plain(rows, 16, 64, 2)
    label = {r[0]: r[2] for r in rows}
    for vec_id, codes, error in want:
        r = found[vec_id]
        assert (r["code"], r["error"]) == (codes.hex(), error)
        assert r["label_error"] == sum(e for i, _, e in want if label[i] == label[vec_id])
