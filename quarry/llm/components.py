"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Returns ``node, label`` for every node with a link; label is the smallest node reachable.

    ``links`` has two long columns ``a`` and ``b``; repeated links, self-links
    and rows with a null end are ignored. Each round hangs the larger neighbours
    of a node on its smallest one and then the node itself (large star and small
    star), which shortens long chains quickly. Links stay in tables throughout,
    and every round is checkpointed, so a lost executor costs one round at most.
    """
    edges = checkpoint(_down(links))
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = _down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpoint(_down(small.union(least)))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the links: equal once a round changes nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
