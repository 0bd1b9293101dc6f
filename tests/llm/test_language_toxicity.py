"""Held-out accuracy of the two text classifiers, messages against full enumeration, and odd rows."""

from __future__ import annotations

from itertools import product

import numpy as np
from conftest import data_dir

from quarry.llm.language_id import codewords, document_languages, fit_languages, identify
from quarry.llm.toxicity import ToxicField, document_toxicity, fit_toxicity, score_toxicity


def test_codewords_are_far_apart():
    for classes, least in ((2, 1), (4, 4), (20, 10)):
        codes = codewords(classes)
        assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= least


def test_languages_of_held_out_documents(spark):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_dir()}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, data_dir()).where("held_out").collect()
    assert len(rows) > 250 and np.mean([truth[r.doc_id] == r.lang_pred for r in rows]) > 0.98


def test_languages_of_odd_rows(spark):
    rows = [(i, t, lang, "own") for i, (t, lang) in enumerate([("the house", "en"), ("das Haus", "de")] * 20)]
    rows += [(None, None, "en", "x"), (50, "", "de", None), (51, "12 - 3", None, None), (52, "the " * 50_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r.lang_pred for r in identify(docs, fit_languages(docs)).collect()}
    assert (got[None], got[50], got[51], got[52], got[1]) == ("und", "und", "und", "en", "de")
    assert {r.lang_pred for r in identify(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_marginals_match_enumeration():
    model = ToxicField({}, -1.5, np.array([[0.3, -0.4], [0.1, 0.9]]), np.zeros(3))
    weights = [0.0, 0.0, 2.5, 0.0, 0.0, -1.0, 3.0, 0.0, 0.0]
    total, each = 0.0, np.zeros(len(weights))
    for tags in product((0, 1), repeat=len(weights)):
        score = sum(t * (w - 1.5) for t, w in zip(tags, weights)) + sum(model.moves[a, b] for a, b in zip(tags, tags[1:]))
        total += np.exp(score)
        each += np.exp(score) * np.array(tags)
    found = model.marginals(weights)
    assert {2, 5, 6} <= found.keys()
    assert all(abs(p - each[i] / total) < 1e-6 for i, p in found.items())


def test_toxicity_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in document_toxicity(spark, folder).where("held_out").collect() if r.doc_id in toxic]
    caught = [r.predicted for r in rows if toxic[r.doc_id]]
    assert np.mean(caught) > 0.75 and np.mean([r.predicted for r in rows if not toxic[r.doc_id]]) < 0.01


def test_toxicity_of_odd_rows(spark):
    rows = [("you vile stone number %d in the sea and the sun and the moon and more" % i, 1) for i in range(30)]
    rows += [("you kind stone number %d in the sea and the sun and the moon and more" % i, 0) for i in range(60)]
    model = fit_toxicity(rows)
    docs = spark.createDataFrame([(1, "A VILE thing", 0), (None, None, 1), (2, "", 1), (3, "kind " * 9000 + "vile", 1)],
                                 "doc_id long, text string, score int")
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert got[1].score > 0.7 > got[2].score and got[2].score == got[None].score
    assert [(s.start, s.end) for s in got[1].spans] == [(2, 6)] and got[3].score > 0.7
    assert fit_toxicity([]).judge("any")[1] == []
