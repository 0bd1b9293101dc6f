"""Suffix order and removed bytes against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm.suffix_dedup import remove_repeats, repeated_starts, suffix_array


def test_suffix_array():
    rng = np.random.default_rng(1)
    for n in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 50, 200]:
        for letters in (1, 2, 4, 200):
            codes = rng.integers(1, letters + 1, n)
            assert suffix_array(codes).tolist() == sorted(range(n), key=lambda i: codes[i:].tolist()), codes


def left_by_hand(texts, length):
    datas = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in datas for i in range(len(d) - length + 1))
    out = []
    for d in datas:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        out.append((bytes(c for i, c in enumerate(d) if i not in gone), len(gone),
                    sum(i - 1 not in gone for i in gone)))
    return out


def test_repeated_starts():
    strings = [b"abcabcabcabcabc", b"xxabcabcabcx", b"short", b"", b"abcabcabcabcabc\0"]
    seen = Counter(s[i:i + 9] for s in strings for i in range(len(s) - 8))
    for s, found in zip(strings, repeated_starts(strings, 9)):
        assert found.tolist() == [seen[s[i:i + 9]] > 1 for i in range(len(s) - 8)]


@pytest.mark.parametrize(("length", "class_stretches"), [(8, 1000), (40, 1000), (40, 2), (61, 1000)])
def test_removed_bytes(spark, length, class_stretches):
    rng = random.Random(length)

    def words(n):
        return " ".join(rng.choice(["stone", "é", "of", "the", "sea", f"{rng.random():.9f}"]) for _ in range(n))

    shared = [words(40) for _ in range(5)]
    texts = [None, "", "a" * 500, "ab" * 300, "tiny", words(900), shared[0], shared[0], shared[1][:length]]
    for _ in range(60):
        parts = [words(rng.randint(0, 20))]
        for _ in range(rng.randint(0, 3)):
            s = rng.choice(shared)
            i = rng.randrange(len(s))
            parts += s[i:i + rng.randint(length - 3, 3 * length)], words(rng.randint(0, 9))
        texts.append("".join(parts))
    rows = [(i if i % 9 else None, t, "own") for i, t in enumerate(texts)] + [(3, texts[3], "own")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    want = left_by_hand([t for _, t, _ in rows], length)
    got = remove_repeats(docs, length, class_stretches=class_stretches).collect()
    assert sorted((str(r.doc_id), bytes(r.kept), sum(x.end - x.start for x in r.removed), len(r.removed)) for r in got
                  ) == sorted((str(i), *w) for (i, _, _), w in zip(rows, want))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
