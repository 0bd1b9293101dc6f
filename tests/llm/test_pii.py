"""Pattern spans against plain regular expressions, gradients against differences, and unseen forms.

All personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from quarry.llm.pii import (KINDS, WINDOW, SpanModel, all_spans, document_personal_data, find_personal_data,
                            fit_spans, labelled_windows, luhn, mask_personal_data, pattern_spans, windows_of)

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
OTHERS = {"ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
          "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = [(*m.span(), "email") for m in re.finditer(EMAIL, text)]
    for kind, pattern in OTHERS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], ["email", *OTHERS].index(s[2])))


def sentences(rng, n):
    def digits(k):
        return "".join(rng.choice("0123456789") for _ in range(k))

    def card():
        body = digits(15)
        return next(body + d for d in "0123456789" if luhn(body + d))

    forms = [lambda: f"{rng.choice(['ann', 'bo.b'])}{digits(2)}@mail{digits(1)}.example.com", card,
             lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
             lambda: f"+1 ({digits(3)}) 555-{digits(4)}", lambda: digits(4), lambda: "plain"]
    words = "the sea and a garden of stones where nobody ever asks".split()
    return [" ".join([*rng.choices(words, k=8), rng.choice(forms)(), *rng.choices(words, k=8)]) for _ in range(n)]


def test_patterns_match_plain_expressions():
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a@b", "1", "12", ".", "@", "-", " ", "+4", "(", "x.y", "é", "255"]) for _ in range(40))
             for _ in range(1500)] + sentences(rng, 200)
    for text in texts:
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("1" * 200_000 + "a" * 200_000) == []


def test_windows_cover_every_trigger():
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choice(["x" * rng.randint(1, 60), "7", "@", "12 34 56 "]) for _ in range(30))
        covered = {i for s in windows_of(text) for i in range(s, s + WINDOW)}
        assert all(i in covered for i, c in enumerate(text) if c in "0123456789@")


def test_gradients():
    rng = np.random.default_rng(3)
    model = SpanModel.fresh(3, 4)
    codes, tags = rng.integers(0, 130, (3, 7)), rng.integers(0, 9, (3, 7))
    _, slopes = model.slopes(codes, tags)
    for name, w in model.weights.items():
        for at in [np.unravel_index(rng.integers(w.size), w.shape) for _ in range(6)] + [(codes[0, 0], 0)] * (name == "chars"):
            old = w[at]
            w[at] = old + 1e-5
            up = model.slopes(codes, tags)[0]
            w[at] = old - 1e-5
            down = model.slopes(codes, tags)[0]
            w[at] = old
            assert abs((up - down) / 2e-5 - slopes[name][at]) < 1e-5, name


def test_model_learns_and_rows_stay(spark):
    rng = random.Random(4)
    texts = sentences(rng, 600)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(None, None, None), (1, "", "x")],
                                 "doc_id long, text string, spans string")
    model = fit_spans(labelled_windows(docs))
    fresh = sentences(rng, 200)
    right = sum(found == pattern_spans(t) for t, found in zip(fresh, model.spans(fresh)))
    assert right >= 170, right
    rows = find_personal_data(docs, model).collect()
    assert len(rows) == 602 and all(set(r.base) <= set(r.spans) for r in rows)
    assert [r.spans for r in rows if r.doc_id is None] == [[]]
    masked = mask_personal_data(docs, model).collect()
    assert len(masked) == 602 and not any(pattern_spans(r.text or "") for r in masked)
    assert [r.text for r in masked if r.doc_id is None] == [None]
    assert find_personal_data(docs.limit(0), model).count() == 0
    assert fit_spans(labelled_windows(docs.limit(0))).spans(["a 1 b"]) is not None


def test_long_stretch_of_digits():
    text = "7 " * 300 + "mail me: ann12@mail3.example.com"
    base, spans = next(all_spans([text], SpanModel.fresh()))
    assert (len(text) - 23, len(text), "email") in base and set(base) <= set(spans)


def test_document_table_matches_plain_expressions(spark, scratch):
    rng = random.Random(5)
    texts = [None, "", "nobody here", *sentences(rng, 400), " and ".join(sentences(rng, 60))]
    rows = [(i, t) for i, t in enumerate(texts)]
    folder = f"{scratch}/personal"
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in document_personal_data(spark, folder).collect()}
    assert len(found) == len(rows)
    totals = Counter()
    for i, text in rows:
        base = [f"{k}:{s}:{e}" for s, e, k in plain_spans(text or "")]
        counts = Counter(b.split(":")[0] for b in base)
        assert [found[i][f"n_{k}"] for k in KINDS] == [counts[k] for k in KINDS]
        assert found[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(found[i].spans.split(","))
        totals += counts
    assert min(totals[k] for k in KINDS) > 20
