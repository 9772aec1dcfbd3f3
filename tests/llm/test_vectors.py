"""Searches and groups of vectors against brute force, with odd rows."""

import math

import numpy as np
import pytest

from lexiclass.llm import components, neighbours, vector_dedup
from lexiclass.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, keys int, score int"


@pytest.fixture(scope="module")
def rows():
    """Random vectors, a cluster of near copies, exact copies, ties and unusable vectors."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 40)).astype(np.float32)
    x[100:160] = x[100] + rng.normal(size=(60, 40)).astype(np.float32) * 0.2
    x[200:204] = x[200]
    out = [(i, v.tolist(), i % 3 if i >= 160 else 1, 0, 0) for i, v in enumerate(x)]
    odd = [None, [0.0] * 40, [math.nan] * 40, [math.inf] + [1.0] * 39, [None] + [1.0] * 39, [1.0, 2.0]]
    out += [(1000 + 100 * i, v, 1, 0, 0) for i, v in enumerate(odd)]
    return [*out, (5000, x[100].tolist(), None, 0, 0)]


def usable(rows):
    good = [r for r in rows if r[1] and len(r[1]) == 40 and all(v is not None and math.isfinite(v) for v in r[1]) and any(r[1])]
    return {r[0]: (np.array(r[1], np.float64), r[2]) for r in good}


def test_search_finds_almost_all_neighbours(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {}
    for r in neighbours.search_embeddings(spark, str(tmp_path)).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    good = usable(rows)
    assert set(found) == {i for i in good if i % 100 == 0}
    ids, hits = np.array(sorted(good)), 0
    x = np.stack([good[i][0] for i in ids])
    for query, got in found.items():
        distance = np.sqrt(((x - good[query][0]) ** 2).sum(1))
        distance[ids == query] = np.inf
        best = [int(ids[n]) for n in np.lexsort((ids, distance))[:10]]
        got.sort()
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert [(s, v) for _, v, s in got] == sorted((s, v) for _, v, s in got)
        assert all(math.isclose(s, distance[list(ids).index(v)], abs_tol=1e-12) for _, v, s in got)
        hits += len(set(best) & {v for _, v, _ in got})
    assert hits >= 0.9 * 10 * len(found)


@pytest.mark.parametrize("size", [2, 13, 30])
def test_small_tables_are_searched_whole(spark, size):
    x = np.random.default_rng(size).normal(size=(size, 20)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in neighbours.nearest(neighbours.with_curve_keys(table), "true").collect()}
    distance = np.sqrt(((x[:, None].astype(float) - x) ** 2).sum(2))
    order = {q: [int(i) for i in np.argsort(distance[q]) if i != q][:10] for q in range(size)}
    assert found == {(q, n): i for q, best in order.items() for n, i in enumerate(best, 1)}


def test_many_copies_of_a_vector_hide_no_neighbours(spark):
    places = [*range(1, 401), *[401] * 400, *range(402, 802)]
    keyed = spark.createDataFrame([(i, [float(p)], [p]) for i, p in enumerate(places)], "vec_id long, embedding array<float>, keys array<long>")
    found = neighbours.nearest(keyed, "vec_id in (399, 800)", curves=1).collect()
    assert len(found) == 20 and all(r["score"] == 1 for r in found)


def test_a_curve_visits_neighbouring_cells_in_turn():
    cells = np.indices((8, 8, 8)).reshape(3, -1).T
    path = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("tile", [2_000, 50])
def test_groups_equal_brute_force(spark, rows, monkeypatch, tile):
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", tile)
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    good = {i: (v / np.linalg.norm(v), label) for i, (v, label) in usable(rows).items() if label is not None}
    links = {i: {j for j in good if j != i and good[i][1] == good[j][1] and good[i][0] @ good[j][0] >= 0.93} for i in good}
    assert sum(map(len, links.values())) > 1000
    for i in [r[0] for r in rows]:
        reached, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        assert got[i] == (len(links.get(i, ())), min(reached), min(reached) == i)


@pytest.mark.parametrize("task_links", [10, components.TASK_LINKS])
def test_components_of_chains_stars_and_nothing(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    chain = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_dedup.near_duplicates(empty).count() == 0
    assert neighbours.nearest(neighbours.with_curve_keys(empty), "vec_id % 100 = 0").count() == 0
