"""The prefix trie against counts over all prefixes of made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from lexiclass.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, name int, path string"


def brute_force(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    out = set()
    for node, ids in members.items():
        under = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(c for c in ids if conversations[c] == node))
        out.add(
            (
                min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                sum(not children[n] for n in under), sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_brute_force(spark, seed):
    # Made-up chats of few words: shared beginnings, beginnings of others, copies, one very long chat, null fields.
    rng = random.Random(seed)
    chats = {i: [(rng.choice("ab"), rng.choice(["x", "yé", ""])) for _ in range(rng.randint(1, 7))] for i in range(-5, 90)}
    long = [("a", "x" * (n % 3)) for n in range(70)]
    chats |= {200: long, 201: long[:33], 202: long[:40] + [("b", "q")], 203: long, 204: [("a", "x")] * 9}
    rows = [(c, t, role, text, 0, "") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rows += [(300, None, None, None, 0, ""), (300, 0, "a", "x", 0, ""), (300, 0, "a", "x", 0, "")]
    chats[300] = [("", ""), ("a", "x"), ("a", "x")]
    rng.shuffle(rows)
    found = prefix_trie.prefix_nodes(prefix_trie.ordered_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))).collect()
    want = brute_force({c: tuple(t) for c, t in chats.items()})
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_no_conversations_and_one_without_turns(spark):
    turns = prefix_trie.ordered_turns(spark.createDataFrame([(1, 0, "a", "b", 0, "")], SCHEMA))
    assert prefix_trie.prefix_nodes(turns.where("conv_id = 0")).count() == 0
    empty = turns.selectExpr("conv_id", "slice(turns, 1, 0) turns")
    assert [tuple(r)[:7] for r in prefix_trie.prefix_nodes(empty).collect()] == [(1, 0, None, 1, 0, 1, 0)]


def test_long_conversations_need_few_jobs(spark):
    # Made-up chats: each follows the one before it for three turns more, then goes its own way for a long time.
    chats = [[("a", "x")] * 3 * n + [("b", str(n))] + [("a", "y")] * 60 for n in range(12)]
    rows = [(c, t, role, text, 0, "") for c, turns in enumerate(chats) for t, (role, text) in enumerate(turns)]
    turns = prefix_trie.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    spark.sparkContext.setJobGroup("long conversations", "")
    try:
        found = {tuple(r) for r in prefix_trie.prefix_nodes(turns).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == brute_force({c: tuple(t) for c, t in enumerate(chats)})
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("long conversations")) < 60
