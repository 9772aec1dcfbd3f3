"""Near-duplicate texts against brute force over all pairs."""

import random

import numpy as np
import pytest

from lexiclass.llm import shingles

SCHEMA = "doc_id long, text string, component_id int, n int"


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        found = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        runs = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)} if len(found) >= words else {tuple(found)}
        sets[doc_id] = runs - {()}
    ids = sorted(sets)
    component = {i: i for i in ids}
    links = [
        (a, b) for a in ids for b in ids
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in ids:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i], component[i] == i) for i in ids}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random ones, families edited by more and more words, copies, short and empty ones."""
    rng = random.Random(5)
    names = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(40):
        out.append([rng.choice(names) for _ in range(rng.randint(1, 80))])
    for length in (30, 120):
        seed = [rng.choice(names) for _ in range(length)]
        for _ in range(70):
            copy = list(seed)
            for _ in range(rng.randint(0, length // 12)):
                copy[rng.randrange(len(copy))] = rng.choice(names)
            out.append(copy)
    texts = [" ".join(t) for t in out] + ["Aa  b\tc", "aa B c", "aa b", "aa b", "", None, " \n", "É x y", "é x y", "w " * 3000]
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, 1, 1) for i, t in zip(ids, texts, strict=True)]


@pytest.mark.parametrize(("words", "percent", "tile"), [(3, 85, 1500), (5, 80, 20)])
def test_groups_equal_brute_force(spark, rows, monkeypatch, words, percent, tile):
    monkeypatch.setattr(shingles, "TILE_TEXTS", tile)
    found = shingles.near_duplicates(spark.createDataFrame(rows, SCHEMA), words, percent).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == brute_force(rows, words, percent)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (3, 60, 2000):
        pool = rng.integers(0, 2**63, size * 3, dtype=np.uint64)
        sets = [pool[: size * 2], pool[size:]] * 30
        signatures = shingles.super_min_hash(sets[:2], 500)
        assert abs((signatures[0] == signatures[1]).mean() - 1 / 3) < 0.1
    assert len({r.tobytes() for r in shingles.super_min_hash(sets)}) == 2


def test_empty_table(spark):
    assert shingles.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
