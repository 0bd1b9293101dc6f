"""Social feedback jobs: popularity time series per item and platform.

Each feedback row holds 144 cumulative popularity slices of 20 minutes. The
platform and topic come from the file name '<Platform>_<Topic>.csv'.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import unpivot_slices
from quarry.session import checkpoint, new_output_dir
from quarry.sources.sinks import write_text_lines
from quarry.sources.tables import read_table

N_SLICES = 144
HOURLY = list(range(3, N_SLICES + 1, 3))   # slices ending each hour
DAILY = [72, 144]                          # slices ending each of the two days


def _feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "social_feedback")


def with_platform_topic(df: DataFrame) -> DataFrame:
    """Adds platform (text before the first '_') and topic (text up to '.csv')."""
    return df.select(F.substring_index("source_file", "_", 1).alias("platform"),
                     F.regexp_extract("source_file", r"^[^_]*_(.*)\.csv$", 1).alias("topic"), *df.columns)


def feedback_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long row per feedback row and slice: (platform, topic, IDLink, slice, value)."""
    df = with_platform_topic(_feedback(spark, data_dir))
    return unpivot_slices(df, ["platform", "topic", "IDLink"], [f"TS{s}" for s in range(1, N_SLICES + 1)],
                          list(range(1, N_SLICES + 1)))


def _slice_sum(slices: list[int]) -> Column:
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(f"TS{s}").cast("long"), F.lit(0)) for s in slices])


def average_popularity(df: DataFrame, slices: list[int]) -> DataFrame:
    """Per (platform, topic, IDLink): the sum over rows of the chosen slices / their number.

    The row sum is formed inside each row, then one partial aggregate per key.
    """
    per_row = with_platform_topic(df).select("platform", "topic", "IDLink", _slice_sum(slices).alias("s"))
    return per_row.groupBy("platform", "topic", "IDLink").agg((F.sum("s") / F.lit(float(len(slices))))
                                                               .alias("avg_popularity"))


def _write_per_platform(spark: SparkSession, result: DataFrame, name: str, out_dir: str | None) -> None:
    line = F.concat(F.lit("ID"), F.col("IDLink").cast("string"), F.lit(":"), F.col("avg_popularity").cast("string"))
    write_text_lines(result, out_dir or new_output_dir(spark, name), line, order_by=["platform", "IDLink", "topic"],
                     partition_by=["platform"])


def feedback_popularity_by_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average hourly popularity (every third slice) per item and platform; lines per platform."""
    result = checkpoint(average_popularity(_feedback(spark, data_dir), HOURLY))
    _write_per_platform(spark, result, "popularity_by_hour", out_dir)
    return result


def feedback_popularity_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average daily popularity (slices 72 and 144) per item and platform; lines per platform."""
    result = checkpoint(average_popularity(_feedback(spark, data_dir), DAILY))
    _write_per_platform(spark, result, "popularity_by_day", out_dir)
    return result


_PT_SQL = ("SELECT split_part(source_file, '_', 1) AS platform, "
           "regexp_extract(source_file, '^[^_]*_(.*)\\.csv$', 1) AS topic, * FROM social_feedback")

FEEDBACK_SLICES_SQL = (f"WITH f AS ({_PT_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT platform, topic, IDLink, {s} AS slice, TS{s} AS value FROM f" for s in range(1, N_SLICES + 1)))


def _avg_sql(slices: list[int]) -> str:
    total = " + ".join(f"coalesce(TS{s}, 0)" for s in slices)
    return (f"WITH f AS ({_PT_SQL})\nSELECT platform, topic, IDLink, CAST(sum({total}) AS DOUBLE) / {len(slices)} "
            "AS avg_popularity FROM f GROUP BY platform, topic, IDLink")


POPULARITY_BY_HOUR_SQL = _avg_sql(HOURLY)
POPULARITY_BY_DAY_SQL = _avg_sql(DAILY)
