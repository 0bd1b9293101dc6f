"""Groups of near copies against a comparison of all pairs."""

import random

from conftest import data_dir
from pyspark.sql import functions as F

from quarry.operators import near_duplicates as N
from quarry.operators.components import connected_components
from quarry.plans import articles as A


def linked_pairs(sets, limit=0.6):
    ids = sorted(i for i in sets if sets[i])
    return [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:]
            if 1 - len(sets[a] & sets[b]) / len(sets[a] | sets[b]) < limit]


def least_reachable(nodes, pairs):
    label = {i: i for i in nodes}
    while True:
        lowered = dict(label)
        for a, b in pairs:
            lowered[a] = lowered[b] = min(lowered[a], lowered[b])
        if lowered == label:
            return label
        label = lowered


def check(sets, rows):
    """Groups never reach beyond true links, hold 90% of the linked pairs and all copies."""
    got = {r.newid: r for r in rows}
    assert len(rows) == len(got) == len(sets)
    pairs = linked_pairs(sets)
    inside = [(a, b) for a, b in pairs if got[a].cluster_id == got[b].cluster_id]
    assert len(inside) >= 0.9 * len(pairs) > 0
    assert all(got[a].cluster_id == got[b].cluster_id for a, b in pairs if sets[a] == sets[b])
    assert {i: r.cluster_id for i, r in got.items()} == least_reachable(sets, inside)
    members = [r.cluster_id for r in rows]
    assert all(r.cluster_size == members.count(r.cluster_id) for r in rows)
    return got


def test_articles(spark, scratch):
    folder = data_dir("sf0.01")
    sets = {r.newid: set(r.shingles) for r in A.shingled(spark, folder).collect()}
    rows = A.article_near_duplicate_clusters(spark, folder, f"{scratch}/near").collect()
    got = check(sets, rows)
    kept = sorted(i for i, r in got.items() if r.keep)
    assert kept == sorted({r.cluster_id for r in rows})
    assert sorted(r.newid for r in spark.read.parquet(f"{scratch}/near/corpus").collect()) == kept


def test_large_family_is_linked_in_few_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    base = rng.sample(range(10**6), 60)  # made-up sets: a family of near copies, exact copies, strangers, empty ones
    sets = {i: set(base) - {rng.choice(base)} | {rng.randrange(10**6)} for i in range(400)}
    sets |= {i: set(base) for i in range(400, 500)}
    sets |= {i: set(rng.sample(range(10**6), 60)) for i in range(500, 600)} | {600: set(), 601: set()}
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()] + [(602, None)], "newid long, s array<long>")
    monkeypatch.setattr(N, "BLOCK", 64)
    got = check(sets | {602: set()}, N.near_duplicate_groups(df, "newid", "s").collect())
    assert got[0].cluster_size == 500 and got[550].cluster_size == got[600].cluster_size == got[602].cluster_size == 1
    reps = df.where("newid < 400").select(F.col("newid").alias("rep"), "s")
    each = N._candidates(reps, 0.6, 40, 3, 2, 1).count() / 400
    assert each <= 80  # two followers in each of 40 bands, instead of 399 partners


def strangers(spark):
    """Made-up sets that share a tenth of their values by chance, and one pair that is really close."""
    rng = random.Random(5)
    sets = {i: rng.sample(range(330), 60) for i in range(600)}
    sets[600] = sets[0][:50] + list(range(1000, 1010))
    return spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "rep long, s array<long>")


def test_strangers_in_a_bucket_are_not_compared_in_full(spark):
    pairs = {(r.a, r.b) for r in N._candidates(strangers(spark), 0.6, 40, 3, 8, 2024).collect()}
    assert (0, 600) in pairs and len(pairs) < 600


def test_no_rows(spark):
    df = spark.createDataFrame([], "newid long, s array<long>")
    assert N.near_duplicate_groups(df, "newid", "s").collect() == []


def test_components_in_one_task_and_over_the_cluster(spark):
    pairs = [(i, i + 1) for i in range(20, 40)] + [(7, 3), (5, 7), (9, 9)]
    df = spark.createDataFrame(pairs, "a long, b long")
    want = least_reachable({x for p in pairs for x in p}, pairs)
    for task_links in (1000, 0):
        assert {r.node: r.component for r in connected_components(df, "a", "b", task_links).collect()} == want
