"""Groups of near copies: sets joined by chains of small Jaccard distances.

Groups need only enough links to hold together, not every pair. Sets that share a
MinHash band are put in order and each is compared with the few that follow it, so
a family of any size costs a fixed number of comparisons for each member and is
spread over as many tasks as its rows fill.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import similarity as S
from quarry.operators.components import connected_components
from quarry.session import materialize, new_output_dir

#: Rows of the ordered bands that a task compares at a time.
BLOCK = 4096


def _candidates(reps: DataFrame, max_distance: float, num_bands: int, rows_per_band: int, followers: int,
                seed: int) -> DataFrame:
    """``a, b, bands``: pairs a < b that stand close together in at least one band and have similar sketches.

    Within a band's bucket, sets are ordered by the two signature values after the
    band, which brings the most similar ones together. Buckets of up to
    ``followers + 1`` sets give all their pairs. A bucket may lie in several tasks; the few
    neighbours that a task's edge parts in one band meet in others.
    """
    length = num_bands * rows_per_band
    signed = materialize(reps.select("rep", F.size("s").alias("n"), S.minhash(
        F.col("s"), S.hash_coefficients(length, seed)).alias("sig")).select(
        "rep", "n", F.col("sig").cast("array<int>").alias("sig"), S.sketch(F.col("sig")).alias("sketch")),
        new_output_dir(reps.sparkSession, "signed_sets"))
    sig = F.col("sig")
    places = F.array(*[F.struct(F.xxhash64(F.lit(i), F.slice(sig, i + 1, rows_per_band)).alias("key"),
                                sig[(i + rows_per_band) % length].alias("x"),
                                sig[(i + rows_per_band + 1) % length].alias("y")) for i in range(0, length, rows_per_band)])
    order, n_parts = ("key", "x", "y", "rep"), int(reps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = signed.select("rep", "n", "sketch", F.inline(places)).repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    most = S.most_bits_apart(max_distance, length)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = batch.iloc[start:start + BLOCK]
                old, both = (0, block) if before is None else (len(before), pd.concat([before, block]))
                key, rep, n = (both[c].to_numpy() for c in ("key", "rep", "n"))
                bits = np.stack(both["sketch"].to_numpy())
                for step in range(1, min(followers, len(both) - 1) + 1):
                    second = np.arange(max(step, old), len(both))
                    first = second - step
                    second, first = (at[(key[first] == key[second]) & (rep[first] != rep[second])] for at in (second, first))
                    small, large = np.minimum(n[first], n[second]), np.maximum(n[first], n[second])
                    apart = np.bitwise_count(bits[first] ^ bits[second]).sum(axis=1)
                    fits = (small > large * (1 - max_distance - 1e-9)) & (apart <= most)
                    a, b = rep[first[fits]], rep[second[fits]]
                    yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})
                before = both.iloc[-followers:]

    return rows.mapInPandas(near, "a long, b long").groupBy("a", "b").agg(F.count(F.lit(1)).alias("bands"))


def near_duplicate_groups(df: DataFrame, id_col: str, set_col: str, max_distance: float = 0.6, num_bands: int = 40,
                          rows_per_band: int = 3, followers: int = 8, seed: int = 2024,
                          set_of: S.SetOf | None = None) -> DataFrame:
    """``id_col, cluster_id, cluster_size`` of every row; ids must be whole numbers that occur once.

    ``set_col`` holds the sets, or content that ``set_of`` turns into them.

    Rows with equal sets always share a group. Others do if a chain of pairs closer
    than ``max_distance`` joins them; every pair used is checked on the full sets. An
    empty or null set is a group of its own. ``cluster_id`` is the smallest id of the group.

    Each set is first compared with the one partner it shares most bands with. Of the
    other candidates, only those between groups that are still apart are compared.
    """
    spark = df.sparkSession
    df = df.select(F.col(id_col).alias("id"), F.col(set_col).alias("content"))
    members, reps = S.distinct_sets(df, set_of, seed)
    pairs = materialize(_candidates(reps.select("rep", S.set_column(F.col("content"), set_of).alias("s")), max_distance, num_bands,
                                    rows_per_band, followers, seed), new_output_dir(spark, "near_pairs"))

    def close(some: DataFrame) -> DataFrame:
        return materialize(S.pairs_within(some.select("a", "b"), df, set_of, max_distance).select("a", "b"),
                           new_output_dir(spark, "near_links"))

    links = close(pairs.groupBy("b").agg(F.max_by("a", F.struct("bands", "a")).alias("a")))
    found = connected_components(links, "a", "b")
    apart = pairs
    for end in "ab":
        apart = apart.join(found.select(F.col("node").alias(end), F.col("component").alias(f"in_{end}")), end, "left")
    apart = apart.where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b"))
    found = connected_components(links.union(close(apart)), "a", "b")

    placed = members.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "id", F.coalesce("component", "rep").alias("cluster_id"))
    sizes = placed.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    placed = placed.join(sizes, "cluster_id")
    return df.select("id").join(placed, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("cluster_id", "id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).cast("long").alias("cluster_size"))
