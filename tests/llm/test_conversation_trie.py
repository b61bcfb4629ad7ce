"""The prefix trie against one built node by node; all turns are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from scorewright.llm import conversation_trie
from scorewright.llm.conversation_trie import gather_turns, prefix_trie, sorted_paths

CONVERSATIONS = "conv_id long, turns array<struct<role: string, text: string>>, source string"


def nodes_by_hand(conversations):
    members = {}
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((conv_id, len(path)))

    def smallest(node):
        return min((i for i, _ in members[node] if i is not None), default=None)

    found = set()
    for node, convs in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in subtree if n)
        ends = ",".join(map(str, sorted(i for i, length in convs if length == len(node) and i is not None)))
        found.add((smallest(node), len(node), smallest(node[:-1]) if node else None, len(convs),
                   sum(len(n) == len(node) + 1 for n in subtree), sum(n not in parents for n in subtree), saved,
                   sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("shard_turns", [40, 1_000_000])
def test_trie_equals_one_built_by_hand(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    draw = np.random.default_rng(1)
    turns = [("user", "a b  c"), ("user", ""), (None, None), ("assistant", "a b  c"), ("user", "one")]
    conversations = [(i, [turns[k] for k in draw.integers(0, 5, draw.integers(0, 5))]) for i in range(150)]
    conversations += [(200 + i, [turns[0]] * 20 + [turns[i % 3]] * (i % 4)) for i in range(40)]
    conversations += [(300, None), (None, [turns[0]]), (None, [("x", "only without an id")]), (7, [turns[1]]), (7, [turns[1]])]
    frame = spark.createDataFrame([(i, t, "own") for i, t in conversations], CONVERSATIONS).repartition(4)
    found = [tuple(r) for r in prefix_trie(frame).collect()]
    assert len(found) == len(set(found)) and set(found) == nodes_by_hand(conversations)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], CONVERSATIONS)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, 1, "user", "b"), (1, None, None, "a"), (1, 2, "assistant", None), (1, 1, "user", "b"), (2, 0, "user", "x")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found} == {
        1: [("", "a"), ("user", "b"), ("user", "b"), ("assistant", ""), ("user", "c")], 2: [("user", "x")]}


def test_paths_that_differ_late_are_sorted():
    draw = np.random.default_rng(2)
    paths = [[3] * int(n) + draw.integers(0, 3, 2).tolist() for n in draw.integers(0, 40, 300)]
    ids = np.array([x for p in paths for x in p])
    order, shared = sorted_paths(np.column_stack([ids, -ids]), np.array([len(p) for p in paths]))
    ranked = [paths[i] for i in order]
    assert ranked == sorted(paths)
    assert shared.tolist() == [-1] + [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(ranked, ranked[1:])]
