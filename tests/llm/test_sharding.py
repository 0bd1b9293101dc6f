"""Even shards, gapless slots and few groups that are split."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from quarry.llm.sharding import shard_documents


@pytest.mark.parametrize("hot", [0, 400])
def test_balance_and_cohesion(spark, hot):
    texts = [f"text {i}" for i in range(500)] + [f"copy {i % 60}" for i in range(300)] + ["hot"] * hot + [None, "", None]
    rows = [(i if i % 50 else None, t, "own") for i, t in enumerate(texts)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string")).collect()
    assert Counter((r.size, r.text_crc32) for r in got) == Counter(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts)
    slots = defaultdict(list)
    where = defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        where[r.text_crc32].add(r.shard)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    split = [c for c, s in where.items() if len(s) > 1 and c != zlib.crc32(b"hot")]
    assert len(split) <= 6, len(split)


@pytest.mark.parametrize("copies", [2, 10])
def test_every_text_has_copies(spark, copies):
    docs = spark.range(4000).selectExpr("id AS doc_id", f"concat('text ', id div {copies}) AS text")
    got = shard_documents(docs).collect()
    assert set(Counter(r.shard for r in got).values()) == {500}
    assert len({(r.shard, r.slot) for r in got}) == 4000
    where = defaultdict(set)
    for r in got:
        where[r.doc_id // copies].add(r.shard)
    assert sum(len(s) > 1 for s in where.values()) <= 16


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    assert sorted(r.slot for r in shard_documents(docs).collect()) == [0, 0, 0]
    assert shard_documents(docs.limit(0)).count() == 0
