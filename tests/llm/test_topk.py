"""Nearest vectors against SQL over real ones, and against all pairs of odd ones."""

from __future__ import annotations

import math
import random

from conftest import data_dir, rows_of_spark

from llm_data import duck_tables
from quarry.llm.topk import NEAREST_EMBEDDINGS_SQL, nearest_embeddings, quantised, top_k


def test_embeddings_match_sql(spark):
    want = duck_tables(data_dir(), "embeddings").sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert sorted(rows_of_spark(nearest_embeddings(spark, data_dir()))) == sorted(want)


def test_ties_zeros_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr("quarry.llm.topk.SHARD_VECTORS", 16)
    monkeypatch.setattr("quarry.llm.topk.QUERIES_AT_ONCE", 8)
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 3.0]) for _ in range(4)]) for i in range(60)]
    rows += [(60 + i, [0.25, 0.25, 0.0, 3.0]) for i in range(30)] + [(90, [0.0] * 4), (91, [])]
    odd = [(92, None), (93, [1.0, None]), (94, [math.nan]), (95, [math.inf]), (None, [9.0] * 4), (5, rows[5][1])]
    vectors = quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    got = top_k(vectors, vectors.where("vec_id % 3 = 0"), 7).collect()
    for q in range(0, 92, 3):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        assert sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == q) == [
            (n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert top_k(vectors.where("vec_id = 3"), vectors.where("vec_id = 3")).count() == 0
    assert top_k(vectors.limit(0), vectors.limit(0)).count() == 0
