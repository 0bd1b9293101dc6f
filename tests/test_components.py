"""Strong components and settled ranks against single-machine versions on small random graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.operators import components
from quarry.operators.components import strong_components


def reach(links, start):
    seen, stack = {start}, [start]
    while stack:
        for y in links.get(stack.pop(), ()):
            if y not in seen:
                seen.add(y)
                stack.append(y)
    return seen


def by_hand(edges):
    ahead, back = {}, {}
    for a, b in edges:
        ahead.setdefault(a, set()).add(b)
        back.setdefault(b, set()).add(a)
    groups, done = [], set()
    for v in sorted({x for e in edges for x in e}):
        if v not in done:
            groups.append(reach(ahead, v) & reach(back, v))
            done |= groups[-1]
    core = min(groups, key=lambda g: (-len(g), min(g)))
    out, into = reach(ahead, min(core)), reach(back, min(core))
    return {v: (min(g), len(g), "core" if v in core else "out" if v in out else "in" if v in into else "other")
            for g in groups for v in g}


def found(spark, edges, **kwargs):
    table = spark.createDataFrame([*edges, (None, 1), (1, None)], "src long, dst long")
    return {r.node_id: (r.component, r.component_size, r.role) for r in strong_components(table, **kwargs).collect()}


def graphs():
    rng = random.Random(8)
    yield [(rng.randint(1, 120), rng.randint(1, 120)) for _ in range(150)] + [(3, 3), (3, 3)]
    order = rng.sample(range(1000), 150)  # a long chain with cycles at both ends, numbered at random
    yield [*zip(order, order[1:]), (order[3], order[0]), (order[-1], order[-4])]


@pytest.mark.parametrize("edges,task_links", [*zip(graphs(), (60, 100_000))])
def test_components_match_plain_search(spark, edges, task_links):
    want = by_hand(edges)
    assert found(spark, edges, task_links=task_links) == want
    turned = found(spark, [(b, a) for a, b in edges])
    swap = {"in": "out", "out": "in"}
    assert turned == {v: (c, n, swap.get(role, role)) for v, (c, n, role) in want.items()}


def test_a_large_component_becomes_one_node_early(spark, monkeypatch):
    left, trimmed = [], components._trimmed

    def noted(links):
        left.append(links.count())
        return trimmed(links)

    monkeypatch.setattr(components, "_trimmed", noted)
    rng = random.Random(3)
    edges = [(rng.randint(1, 100), rng.randint(1, 100)) for _ in range(500)] + [(1, 200), (200, 201), (201, 200), (300, 2)]
    assert found(spark, edges, task_links=100) == by_hand(edges)
    assert left[0] < 20


def test_components_of_links_without_a_cycle(spark):
    assert found(spark, [(5, 4), (4, 9)]) == {4: (4, 1, "core"), 5: (5, 1, "in"), 9: (9, 1, "out")}
    assert strong_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def exact_ranks(src, dst):
    nodes, at = np.unique(np.r_[src, dst], return_inverse=True)
    a, b = at[:len(src)], at[len(src):]
    step = np.zeros((len(nodes), len(nodes)))
    np.add.at(step, (b, a), 0.85 / np.bincount(a, minlength=len(nodes))[a])
    ranks = np.linalg.solve(np.eye(len(nodes)) - step, np.full(len(nodes), 0.15))
    return dict(zip(nodes.tolist(), (ranks * len(nodes) / ranks.sum()).tolist()))
