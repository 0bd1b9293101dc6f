"""The tree of shared beginnings against one built from plain lists. All conversations are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm.prefix_trie import RangeMinimum, prefix_trie, sequences


def by_hand(talks):
    """``talks`` maps ids to lists of (role, text)."""
    members = defaultdict(set)
    for i, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(i)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        rows.append((len(node), min(ids), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(n) == len(node) + 1 for n in below), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)))
    return sorted(rows, key=str)


def tree(spark, talks, **kwargs):
    rows = [(i, t, *turn) for i, turns in talks.items() for t, turn in enumerate(turns)]
    random.Random(3).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = sequences(turns, spark.createDataFrame([(i,) for i in talks], "conv_id long"))
    nodes = prefix_trie(found, **kwargs).select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends").collect()
    stops = {(r.depth, r.conv_id): r.ends for r in nodes}
    for r in found.collect():
        holders = [k for k, e in stops.items() if e == r.ends]
        assert len(holders) == 1 and holders[0][0] == len(talks[r.conv_id])
    assert sum(e is not None for e in stops.values()) == len({tuple(t) for t in talks.values()})
    return sorted((tuple(r)[:-1] for r in nodes), key=str)


@pytest.mark.parametrize("block_turns", [1, 7, 1 << 20])
def test_tree_matches_plain_lists(spark, block_turns):
    rng = random.Random(block_turns)
    said = [("user", "hi"), ("bot", "hi"), ("user", "é\U0001f600"), ("", ""), ("user", "long " * 9)]
    talks = {i: [rng.choice(said) for _ in range(rng.randint(0, 6))] for i in rng.sample(range(10_000), 90)}
    talks |= {20_000 + i: [said[0]] * 3 for i in range(60)} | {7: [said[0]] * 90, 8: [said[0]] * 89 + [said[1]]}
    assert tree(spark, talks, block_turns=block_turns) == by_hand(talks)


def test_one_and_no_conversation(spark):
    assert tree(spark, {5: []}) == [(0, 5, None, 1, 0, 1, 0)]
    assert tree(spark, {5: [("a", "bc")]}) == by_hand({5: [("a", "bc")]})
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(sequences(empty)).count() == 0


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 2, "a", "b"), (1, 2, "a", "b"), (2, 2, "a", "b"), (2, 2, "a", "b"),
            (2, None, "", ""), (None, 1, "a", "b")]
    made = {r.conv_id: r for r in sequences(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(made) == {1, 2} and made[1].sequence == made[2].sequence and list(made[1].chars) == [0, 1, 1]


def test_range_minimum():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 33):
        a = rng.integers(-1, 4, n)
        minima = RangeMinimum(a)
        for i in range(n):
            for bound in range(-1, 5):
                right = left = i
                while right + 1 < n and a[right + 1] >= bound:
                    right += 1
                while left > 0 and a[left] >= bound:
                    left -= 1
                one = np.array([i]), np.array([bound])
                assert (minima.right(*one)[0], minima.left(*one)[0]) == (right, left)
            last = np.arange(i, n)
            assert minima.least(np.full(len(last), i), last).tolist() == [a[i:j + 1].min() for j in last]
