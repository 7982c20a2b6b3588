"""The tree of shared beginnings against a plain version; all conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from marketheat.llm import prefix_trie, queries
from marketheat.llm.list_ranking import list_ranks

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node from the definition, by walking all beginnings of all conversations."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for i, turns in conversations.items():
        ends[tuple(turns)].append(i)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    }


def built(turns, conversations=None, **options) -> list[tuple]:
    return [tuple(r) for r in prefix_trie.digest_of_ends(*prefix_trie.prefix_trie(turns, conversations, **options)).collect()]


@pytest.mark.parametrize("walked", [3, 65536])
def test_branching_conversations(spark, walked):
    """Many copies, a wide root, a deep path, the empty conversation, and nulls that count as empty."""
    rng = random.Random(5)
    said = {i: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "", "é😀c"])) for _ in range(rng.randrange(5))] for i in range(60)}
    said |= {100 + i: [("user", "same"), ("assistant", "reply")] for i in range(40)} | {200: [("user", str(i % 7)) for i in range(70)]} | {300 + i: [("user", f"only {i}")] for i in range(30)}
    rows = [(i, t if t else None, r or None, x or None) for i, turns in said.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's")], SCHEMA).selectExpr("*", "1 AS depth", "2 AS place", "3 AS prefix")
    ids = spark.createDataFrame([(i,) for i in said], "conv_id long")
    got = built(turns, ids, walked=walked)
    assert len(got) == len(set(got)) and set(got) == plain_tree(said)


def test_given_conversations(spark, sample):
    turns = queries.table(spark, sample, "conversations")
    said = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r["conv_id"], r["turn"])):
        said[r["conv_id"]].append((r["role"], r["text"]))
    assert set(built(turns)) == plain_tree(said)


def test_repeated_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 5, "user", "x")] * 3 + [(2, 1, "user", "x"), (2, 2, "user", "x")], SCHEMA)
    assert set(built(turns)) == plain_tree({1: [("user", "x")] * 3, 2: [("user", "x")] * 2})
    assert built(turns.limit(0)) == []
    assert set(built(turns.limit(0), turns.select("conv_id"))) == plain_tree({1: [], 2: []})


def test_list_ranks(spark):
    order = list(range(500))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None], strict=True)), "id long, next long")
    assert {r["id"]: r["rank"] for r in list_ranks(links, 20).collect()} == {x: i for i, x in enumerate(order)}
