"""Phrases against a count of every run of words by hand."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from quarry.llm.phrases import collocations, phrase_counts
from quarry.sources.tables import read_table


def by_hand(rows, least, longest, covered, first):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= covered * often[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in hidden:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:first], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 4, 5])
def test_phrases_match_a_count_by_hand(spark, longest):
    rng = random.Random(longest)
    words = ["a", "B", "b", "é", "ß", "New", "York", " ", "x-y", "ff", "\U0001f600"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice(["en", "en", "fr", None]), rng.choice(["the new york city ", ""]) + text))
    rows += [("en", None), ("de", ""), ("de", " \t. "), (None, "one"), *rows[:20], ("en", "the new york city hall " * 500)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, w1 int").repartition(5)
    got = collocations(docs, least=5, longest=longest, first=60)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 5, longest, 80, 60)
    assert collocations(docs.limit(0)).count() == 0


def test_phrases_of_the_corpus(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents").select("lang", "text")
    rows = [tuple(r) for r in docs.collect()]
    assert sorted(map(tuple, collocations(docs).collect())) == by_hand(rows, 30, 4, 80, 2000)


def test_counts_hold_the_number_of_words(spark):
    docs = spark.createDataFrame([("en", "To be, or not to be"), ("en", "be"), (None, "to")], "lang string, text string")
    got = {(r.lang, r.size, r.phrase): r.f for r in phrase_counts(docs, least=2).collect()}
    assert got == {("en", 0, ""): 7, ("und", 0, ""): 1, ("en", 1, "to"): 2, ("en", 1, "be"): 3, ("en", 2, "to be"): 2}
