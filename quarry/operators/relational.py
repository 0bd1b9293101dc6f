"""Relational building blocks: splits, unpivot, score joins, ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def split_by_key(df: DataFrame, key_cols: Sequence[str], fractions: Mapping[str, float], seed: int,
                 part_col: str = "part") -> DataFrame:
    """Assigns each row a named part by a seeded hash of its key columns.

    The assignment depends only on the row's values, so it is the same on every
    run and under any partitioning; identical rows share a part.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(1_000_000)) / 1_000_000.0
    expr = None
    edge = 0.0
    names = list(fractions)
    for i, name in enumerate(names):
        edge += fractions[name]
        cond = bucket < edge if i < len(names) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(part_col, expr)


def unpivot_slices(df: DataFrame, ids: Sequence[str], value_cols: Sequence[str], slice_of: Sequence[int],
                   slice_col: str = "slice", value_col: str = "value") -> DataFrame:
    """Turns wide columns into (ids..., slice, value) rows, one per column."""
    pairs = [F.struct(F.lit(s).alias(slice_col), F.col(c).alias(value_col)) for c, s in zip(value_cols, slice_of)]
    return df.select(*ids, F.inline(F.array(*pairs)))


def attach_global_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attaches a one-row aggregate to every row as literal columns.

    ``stats`` must be one row (an ungrouped aggregate, so its size is bounded by
    its column count). It is computed by one aggregate pass, and its values are
    then constants of a map-only projection over ``df``: no join, no shuffle.
    """
    row = stats.collect()
    if len(row) != 1:
        raise ValueError("global statistics must be exactly one row")
    values = row[0].asDict()
    types = dict(stats.dtypes)
    return df.select("*", *[F.lit(v).cast(types[k]).alias(k) for k, v in values.items()])


def join_scores(base: DataFrame, scores: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join that replaces older columns of the same names."""
    keys = [on] if isinstance(on, str) else list(on)
    clash = [c for c in scores.columns if c in base.columns and c not in keys]
    return base.drop(*clash).join(scores, keys, "inner")


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group by ``order_by``, numbered from 1.

    Spark plans ``row_number() <= k`` with a partial group limit before the
    shuffle, so no task ever holds more than k rows of a group per input split.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_row_number(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column],
                      rank_col: str = "rank", start: int = 1) -> DataFrame:
    """Row number within each group (or over the whole table) without one-task windows.

    A window partitioned by a handful of groups would put each group in a single
    task. Instead the rows are range-partitioned on (group, order) so every task
    gets a balanced slice, each slice numbers its own rows, and a small table of
    per-slice counts (one row per slice and group, so at most partitions + groups
    rows) gives every slice its starting offset. NULL group values form groups.
    ``order_by`` must be a total order for the numbering to be repeatable.
    """
    from quarry.session import checkpoint

    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_sort = [F.col(c).asc_nulls_first() for c in group_cols]
    ordered = (df.repartitionByRange(n_parts, *group_sort, *order_by)
               .withColumn("__slice", F.spark_partition_id()))
    ordered = checkpoint(ordered)
    local = Window.partitionBy("__slice", *group_cols).orderBy(*order_by)
    numbered = ordered.withColumn("__local", F.row_number().over(local))
    counts = ordered.groupBy("__slice", *group_cols).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("__slice").alias("__o_slice"),
        *[F.col(c).alias(f"__o_{i}") for i, c in enumerate(group_cols)],
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    cond = [F.col("__slice") == F.col("__o_slice")]
    cond += [F.col(c).eqNullSafe(F.col(f"__o_{i}")) for i, c in enumerate(group_cols)]
    joined = numbered.join(offsets, cond, "inner")
    rank = (F.col("__offset") + F.col("__local") + F.lit(start - 1)).cast("long")
    helpers = ["__slice", "__local", "__o_slice", "__offset"] + [f"__o_{i}" for i in range(len(group_cols))]
    return joined.withColumn(rank_col, rank).drop(*helpers)


def global_running_sum(df: DataFrame, order_col: str, value_col: str, out: str = "running") -> DataFrame:
    """Inclusive running sum of ``value_col`` in ``order_col`` order, without a one-task window.

    Same slicing as :func:`global_row_number`: range slices sum locally, and the
    per-slice totals (one number per partition) give each slice its offset.
    """
    from quarry.session import checkpoint

    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = checkpoint(df.repartitionByRange(n_parts, F.col(order_col)).withColumn("__slice", F.spark_partition_id()))
    totals = sliced.groupBy("__slice").agg(F.sum(value_col).alias("__t"))
    before = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("__slice").alias("__o_slice"), F.coalesce(F.sum("__t").over(before), F.lit(0))
                            .alias("__offset"))
    local = Window.partitionBy("__slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.withColumn("__local", F.sum(value_col).over(local))
    joined = summed.join(F.broadcast(offsets), F.col("__slice") == F.col("__o_slice"))
    return joined.withColumn(out, F.col("__offset") + F.col("__local")).drop("__slice", "__o_slice", "__offset",
                                                                             "__local")
