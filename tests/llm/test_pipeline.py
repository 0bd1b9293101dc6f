"""The corpus pipeline on a few documents made up for the test, and on real ones."""

from __future__ import annotations

import random

import pytest
from conftest import data_dir

import corpus_pipeline
from quarry.llm.pii import pattern_spans
from quarry.llm.simhash import one_of_each_group


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet")
    odd = spark.createDataFrame([(5001, "12 34 -- 56", "en", "x", 1), (5002, None, None, None, None)], docs.schema)
    docs, out = docs.union(odd), {"documents": docs.union(odd)}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path_factory.mktemp("corpus") / name)
        stage(spark, docs, data_dir()).write.parquet(path)
        out[name] = docs = spark.read.parquet(path)
    return out


def test_stages_keep_columns_and_take_effect(kept):
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in kept.items()}
    names = list(kept)
    for before, after in zip(names[:-2], names[1:-1]):
        assert kept[after].dtypes == kept["documents"].dtypes and ids[after] <= ids[before]
    assert ids["documents"] - ids["language_id"] == {5001, 5002}
    assert 0 < len(ids["near_duplicates"]) - len(ids["decontamination"]) < 0.1 * len(ids["near_duplicates"])
    assert ids["personal_data"] == ids["decontamination"] == ids["packing"]
    masked = kept["personal_data"].collect()
    assert not any(pattern_spans(r.text) for r in masked) and all(r.n_chars == len(r.text) for r in masked)


def test_one_of_each_group(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("the sea and a garden of stones".split()) + str(rng.randint(0, 99)) for _ in range(300))
            for _ in range(3)]
    rows = [(4, base[0], 1), (2, base[0] + " x", 2), (2, base[0] + " x", 2), (None, base[0], 3), (None, base[1], 4),
            (None, base[1], 4), (7, base[2], 5), (8, None, 6), (9, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    got = sorted((r.label, r.doc_id) for r in one_of_each_group(docs).collect())
    assert got == [(2, 2), (4, None), (5, 7), (6, 8)]
