"""Exact top-k inner products from an index in order of impact.

Vectors are quantised to whole numbers. The index keeps, for each component and
value, the vectors that have it there, and a search takes these segments from
the largest absolute value (impact) down. What is still to come for a vector is
at most the length of its remaining components times that of the query, so the
search stops as soon as few enough vectors can still be members, and scores just
these exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint
from quarry.sources.tables import read_table

SCALE = 64.0
K = 20
SHARD_VECTORS = 8192
QUERIES_AT_ONCE = 1024
FOUND = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: float = SCALE, id_col: str = "vec_id",
              vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``parts``, the whole numbers floor(scale * x) of every usable vector.

    Vectors that are null or hold a null or non-finite component, and rows with a
    null id, are left out. Rows that share an id count once, with the smallest
    vector. Products must stay below 2^53.
    """
    x = F.col("parts")
    whole = F.transform(vector_col, lambda v: F.floor(F.lit(float(scale)) * v.cast("double")))
    usable = F.forall(vector_col, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    return (vectors.where(F.col(id_col).isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("parts"))
            .groupBy("vec_id").agg(F.min(x).alias("parts")))


def impact_index(vectors: DataFrame, shards: int) -> DataFrame:
    """Posting segments: the ``members`` of a ``shard`` whose component ``dim`` is ``value``.

    A segment with dim -1 lists all members of the shard, as a vector of zeros
    has no other entry.
    """
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    entries = vectors.select(shard, "vec_id", F.posexplode("parts").alias("dim", "value")).where("value != 0")
    listed = vectors.select(shard, "vec_id", F.lit(-1).alias("dim"), F.lit(0).cast("long").alias("value"))
    return entries.union(listed).groupBy("shard", "dim", "value").agg(F.collect_list("vec_id").alias("members"))


def search_segments(segments: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of one shard for each query of a block, ties to smaller ids."""
    everyone = segments[segments["dim"] < 0]["members"]
    if not len(everyone) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    ids = np.sort(np.concatenate(everyone.to_list()))
    segments = segments[segments["dim"] >= 0].assign(impact=lambda s: s["value"].abs())
    segments = segments.sort_values("impact", ascending=False, kind="stable")
    dims = 1 + max([0, *segments["dim"]])
    asked = np.zeros((len(queries), dims))
    for row, parts in zip(asked, queries["parts"]):
        row[:min(dims, len(parts))] = parts[:dims]
    vectors = np.zeros((len(ids), dims))
    left = np.zeros(len(ids))  # squared length of what has not been read
    for dim, value, members in zip(segments["dim"], segments["value"], segments["members"]):
        at = np.searchsorted(ids, members)
        vectors[at, dim] = value
        left[at] += float(value) ** 2
    length = np.sqrt((asked ** 2).sum(1))
    own = np.searchsorted(ids, queries["query_id"].to_numpy())
    own_rows = np.flatnonzero(ids[np.minimum(own, len(ids) - 1)] == queries["query_id"].to_numpy())
    score, impact = np.zeros((len(queries), len(ids))), np.abs(vectors)
    score[own_rows, own[own_rows]] = -np.inf
    most = min(k, len(ids))
    top, levels = impact.max(initial=0.0), []
    while top >= 1:
        levels.append(top)
        top = np.floor(top / 2)
    for n, high in enumerate(levels or [0.0]):
        low = levels[n + 1] if n + 1 < len(levels) else 0.0
        band = np.where((impact <= high) & (impact > low), vectors, 0.0)
        score += asked @ band.T
        left -= (band ** 2).sum(1)
        slack = length[:, None] * np.sqrt(np.maximum(left, 0))[None, :] * (1 + 1e-9)
        floor = np.partition(score - slack, len(ids) - most, axis=1)[:, len(ids) - most]
        possible = (score + slack >= floor[:, None]) & (score > -np.inf)
        if low == 0 or possible.sum() <= 4 * k * len(queries):
            break
    q, v = np.nonzero(possible)
    exact = np.concatenate([np.einsum("ij,ij->i", asked[q[i:i + 65536]], vectors[v[i:i + 65536]])
                            for i in range(0, max(1, len(q)), 65536)])
    order = np.lexsort((v, -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    kept = rank < k
    return pd.DataFrame({"query_id": queries["query_id"].to_numpy()[q[kept]], "vec_id": ids[v[kept]],
                         "score": exact[kept].astype(np.int64)})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best vectors for every query but the query's own.

    Both tables come from :func:`quantised`. Every pair of a shard of vectors and
    a block of queries is one task of bounded size; their lists of ``k`` are then
    merged. Components that one of two vectors lacks add nothing.
    """
    vectors, queries = checkpoint(vectors), checkpoint(queries)
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    index = checkpoint(impact_index(vectors, shards))
    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = queries.select(F.col("vec_id").alias("query_id"), "parts",
                           F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(
        lambda segments, asked: search_segments(segments, asked, k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one."""
    vectors = checkpoint(quantised(read_table(spark, data_dir, "embeddings")))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))


NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.e, c.e)::BIGINT AS score
  FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, rank, vec_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM s) WHERE rank <= 20
"""
