"""Groups of similar texts against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from conftest import data_dir

from quarry.llm.jaccard_join import linked, similar_documents
from quarry.sources.tables import read_table


def shingles(text, k=5):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^ \t-\r]+", text)
    return frozenset(" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


def by_hand(rows, percent=80):
    """Size and smallest linked id of each row; compares all pairs of distinct sets."""
    sets = {}
    for i, text in rows:
        sets.setdefault(shingles(text), []).append(i)
    keys = [k for k in sets if k]
    top = {k: min(sets[k]) for k in keys}
    near = {k: [] for k in keys}
    holders = {}
    for k in keys:
        met = {}
        for s in k:
            for other in holders.setdefault(s, []):
                met[other] = met.get(other, 0) + 1
            holders[s].append(k)
        for other, n in met.items():
            if 100 * n >= percent * (len(k) + len(other) - n):
                near[k].append(other)
                near[other].append(k)
    done = set()
    for k in sorted(keys, key=lambda k: top[k]):
        stack, least = [k], top[k]
        while stack:
            x = stack.pop()
            if x not in done:
                done.add(x)
                top[x] = least
                stack += near[x]
    return sorted((i, len(k), top[k] if k else i) for k, ids in sets.items() for i in ids)


def texts(rng, n, vocabulary):
    """Made-up texts: families of near copies of every size, chains, a passage that many share, and single ones."""
    words = [f"w{i}" for i in range(vocabulary)]
    passage = rng.choices(words, k=60)
    out = []
    while len(out) < n:
        base = rng.choices(words, k=rng.choice([1, 3, 5, 8, 9, 10, 14, 30, 80, 300]))
        if rng.random() < 0.3:
            base += passage
        for _ in range(rng.choice([1, 1, 2, 5, 40])):
            out.append(" ".join(base))
            if rng.random() < 0.5:
                base = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                base[rng.randrange(len(base))] = rng.choice(words)
            if rng.random() < 0.3:
                base = base + [rng.choice(words)]
    return out[:n]


@pytest.mark.parametrize("percent,task_sets", [(80, 4000), (80, 3), (60, 50), (100, 4000)])
def test_groups_match_a_comparison_of_all_pairs(spark, percent, task_sets):
    rng = random.Random(percent + task_sets)
    rows = list(enumerate(texts(rng, 700, 2000) + [None, "", " \n", "Ab cD", "ab\x0bcd", "é É"]))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, n int, row string")
    got = similar_documents(docs, percent=percent, task_sets=task_sets).collect()
    assert sorted(map(tuple, got)) == by_hand(rows, percent)


def test_groups_of_the_corpus(spark):
    docs = read_table(spark, data_dir("sf0.1"), "documents").select("doc_id", "text")
    assert sorted(map(tuple, similar_documents(docs).collect())) == by_hand([tuple(r) for r in docs.collect()])


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(100_000))
    rows = [(4, "a b"), (4, "a b"), (None, "a b"), (None, "c"), (2, long), (1, long + " end"), (None, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in similar_documents(docs).collect()), key=str)
    assert got == sorted([(4, 4), (4, 4), (None, 4), (None, None), (2, 1), (1, 1), (None, None), (7, 7)], key=str)
    assert similar_documents(docs.limit(0)).count() == 0


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 12, 10)) for _ in range(60)]
    label = list(range(60))
    for a, b in linked(sets, 80):
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
        label = [label[a] if x == label[b] else x for x in label]
    for a in range(60):
        for b in range(a):
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b])):
                assert label[a] == label[b]
