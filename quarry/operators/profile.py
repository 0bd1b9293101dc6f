"""Column profiling: extremes, moments, value counts, contingency tables, scaling.

Each profile is one aggregation pass over the input, planned with partial
(map-side) aggregation, so only one small row per task crosses the shuffle.
Per-column results are turned into one row per column with ``inline`` rather
than one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import attach_global_stats


def _per_column(df: DataFrame, cols: Sequence[str], stats: dict[str, callable], name_col: str) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        for stat, fn in stats.items():
            aggs.append(fn(F.col(c)).alias(f"__{i}_{stat}"))
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias(name_col),
                              *[F.col(f"__{i}_{stat}").alias(stat) for stat in stats])
                     for i, c in enumerate(cols)])
    return one.select(F.inline(rows))


def min_max_count(df: DataFrame, cols: Sequence[str], name_col: str = "measure") -> DataFrame:
    """Minimum, maximum and non-null count of each column, one row per column."""
    return _per_column(df, cols, {"min_value": F.min, "max_value": F.max, "n_values": F.count}, name_col)


def mean_stddev(df: DataFrame, cols: Sequence[str], name_col: str = "measure") -> DataFrame:
    """Mean and sample standard deviation (n-1) of each column; NULLs skipped."""
    return _per_column(df, cols, {"mean_value": F.avg, "stddev_value": F.stddev_samp}, name_col)


def describe_columns(df: DataFrame, cols: Sequence[str], name_col: str = "measure") -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, as numbers, in one pass."""
    return _per_column(df, cols, {"n_values": F.count, "mean_value": F.avg, "stddev_value": F.stddev_samp,
                                  "min_value": F.min, "max_value": F.max}, name_col)


def value_counts(df: DataFrame, cols: Sequence[str], name_col: str = "measure", value_col: str = "value",
                 count_col: str = "n_rows") -> DataFrame:
    """Rows per distinct value of each column, NULL included, as (column, value, n)."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col)) for c in cols])
    return (df.select(F.inline(pairs))
            .groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias(count_col)))


def sum_by_keys(df: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str = "sum_",
                count_col: str | None = "n_rows") -> DataFrame:
    """Row count and per-column sums by key; a group without values sums to NULL."""
    aggs = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    aggs += [F.sum(c).alias(f"{prefix}{c.lower()}") for c in cols]
    return df.groupBy(*keys).agg(*aggs)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_count(df: DataFrame, cols: Sequence[str], name_col: str = "column_name",
                   count_col: str = "n_distinct") -> DataFrame:
    """Exact number of distinct values per column, NULL counted as a value.

    One pass: (column, value) pairs are de-duplicated by a partial aggregate,
    then counted; ``count_distinct`` would skip NULL.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias("__v")) for c in cols])
    return (df.select(F.inline(pairs)).distinct()
            .groupBy(name_col).agg(F.count(F.lit(1)).alias(count_col)))


def min_max_normalize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Adds ``<c>_min``, ``<c>_max`` and ``<c>_norm`` = (v-min)/(max-min) per column.

    The ranges come from one global aggregate attached to every row by a
    broadcast of that single row. A zero range gives NULL.
    """
    stats = df.agg(*[f(c).alias(f"{c}_{n}") for c in cols for n, f in (("min", F.min), ("max", F.max))])
    out = attach_global_stats(df, stats)
    return out.select("*", *[F.try_divide(F.col(c) - F.col(f"{c}_min"), F.col(f"{c}_max") - F.col(f"{c}_min"))
                             .alias(f"{c}_norm") for c in cols])


def fit_standardizer(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One-row table of training means and sample deviations for each column."""
    return train.agg(*[F.avg(c).alias(f"{c}__mean") for c in cols],
                     *[F.stddev_samp(c).alias(f"{c}__std") for c in cols])


def apply_standardizer(df: DataFrame, stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replaces each column by (v - mean) / stddev from ``stats``; NULL for zero spread."""
    joined = attach_global_stats(df, stats)
    scaled = {c: F.when(F.col(f"{c}__std") != 0, (F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__std"))
              for c in cols}
    return joined.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in df.columns])


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], rel_error: float = 0.001,
                     name_col: str = "measure") -> DataFrame:
    """Approximate quantiles per column (Greenwald-Khanna sketches merged across tasks).

    Every returned value occurs in the data and its rank is within
    ``rel_error * n`` of ``p * n``.
    """
    acc = int(round(1.0 / rel_error))
    one = df.agg(*[F.percentile_approx(c, list(probs), acc).alias(f"__q{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias(name_col), F.lit(p).alias("p"), F.col(f"__q{i}")[j].alias("value"))
                     for i, c in enumerate(cols) for j, p in enumerate(probs)])
    return one.select(F.inline(rows))
