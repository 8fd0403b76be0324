"""The trie of conversations against plain Python; all chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from railstar.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, id string"


def _conversations(seed: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    made = {}
    for conv_id in range(60):
        start = made.get(rng.randrange(60), [])[:rng.randrange(6)]
        made[conv_id] = start + [(rng.choice(["user", "bot", ""]), rng.choice(["hi", "", "då", "x" * 9]))
                                 for _ in range(rng.randrange(4))]
    # A third of all are one conversation, and one is far longer than the rest.
    made |= {conv_id: [("user", "hi"), ("bot", "hello")] for conv_id in range(100, 130)}
    return made | {200: [("user", str(i % 3)) for i in range(150)]}


def _brute_force(made):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(made):
        for n in range(len(made[conv_id]) + 1):
            members[tuple(made[conv_id][:n])].append(conv_id)
        ends[tuple(made[conv_id])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for n in range(len(node) + 1):
            leaves[node[:n]] += not children[node]
            saved[node[:n]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node],
                   leaves[node], saved[node], ",".join(map(str, ends.get(node, []))))
                  for node, convs in members.items())


@pytest.mark.parametrize("chunk", [20, 10_000])
def test_trie_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(pt, "CHUNK", chunk)
    made = _conversations(chunk)
    rows = [(c, i or None, role or None, text or None, "") for c, turns in made.items()
            for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "of no conversation", "")], SCHEMA)
    named = spark.createDataFrame([(c,) for c in made] * 2, "conv_id long")
    nodes, ends = pt.build_trie(turns, named)
    texts = {r.id: ",".join(map(str, sorted(r.ids))) for r in ends.groupBy("id").agg(
        {"conv_id": "collect_list"}).toDF("id", "ids").collect()}
    got = sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs,
                  r.n_children, r.n_leaves, r.saved_bytes, texts.get(r.id, "")) for r in nodes.collect())
    assert got == _brute_force(made)
    digests = {r.id: r.ends_sha256 for r in pt.end_digests(ends).collect()}
    assert digests == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}


def test_repeated_turns_and_no_turns(spark):
    twice = spark.createDataFrame([(1, 0, "user", "hi", "")] * 2, SCHEMA)
    nodes, _ = pt.build_trie(twice)
    assert sorted((r.depth, r.n_leaves) for r in nodes.collect()) == [(0, 1), (1, 1), (2, 1)]
    nodes, ends = pt.build_trie(twice.limit(0))
    assert nodes.isEmpty() and ends.isEmpty()


def test_list_ranks(spark, monkeypatch):
    monkeypatch.setattr(pt, "CHUNK", 5)
    order = random.Random(2).sample(range(1000), 300)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "arc long, next long")
    assert {r.arc: r.position for r in pt.rank_list(links).collect()} == {a: i for i, a in enumerate(order)}
