"""Loading delivered text files: news, connection records and popularity series.

A delivery is a folder with ``news_items.csv`` (with a header), ``conn_train.csv`` and
``conn_test.csv`` (without) and, below ``popularity/``, one file with a header for each
platform and topic. Each file may be a folder of parts.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.conn import BINARY, FIELDS, NOMINAL
from quarry.session import materialize, new_output_dir
from quarry.sources.tables import read_csv_typed, read_file_family

NEWS_SCHEMA = ("IDLink bigint, Title string, Headline string, Source string, Topic string, PublishDate string, "
               "SentimentTitle double, SentimentHeadline double, Facebook int, GooglePlus int, LinkedIn int")
POPULARITY_SCHEMA = "IDLink bigint, " + ", ".join(f"TS{i} int" for i in range(1, 145))


def _record_type(field: str) -> str:
    if field in [*NOMINAL, "labels"]:
        return "string"
    return "int" if field in BINARY else "double" if field.endswith("_rate") else "bigint"


RECORD_SCHEMA = ", ".join(f"{c} {_record_type(c)}" for c in FIELDS) + ", difficulty_level int"


def field_report(df: DataFrame, file_name: Column) -> DataFrame:
    """``file_name, n_rows, n_nulls, n_empty``: records, null fields and empty texts of each file."""
    def total(flags: list[Column]) -> Column:
        return F.coalesce(F.sum(reduce(add, [F.coalesce(f.cast("long"), F.lit(0)) for f in flags])), F.lit(0))

    texts = [c for c, kind in df.dtypes if kind == "string"]
    return df.groupBy(file_name.alias("file_name")).agg(
        F.count(F.lit(1)).alias("n_rows"), total([F.col(c).isNull() for c in df.columns]).alias("n_nulls"),
        total([F.col(c) == "" for c in texts]).alias("n_empty"))


def load_delivery(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Loads all files of a delivery and accounts for every record and field, one row per file.

    The typed tables ``news_items``, ``conn_train``, ``conn_test`` (42 fields, without the
    difficulty level) and ``social_feedback`` (with ``source_file``, the name of each row's
    file) are written to ``out_dir`` for later jobs. Files without records are not listed.
    """
    out = out_dir or new_output_dir(spark, "delivery")
    tables = {"news_items": read_csv_typed(spark, f"{folder}/news_items.csv", NEWS_SCHEMA, header=True)}
    for name in ("conn_train", "conn_test"):
        tables[name] = read_csv_typed(spark, f"{folder}/{name}.csv", RECORD_SCHEMA).select(*FIELDS)
    tables["social_feedback"] = read_file_family(spark, f"{folder}/popularity/*", POPULARITY_SCHEMA)
    reports = []
    for name, df in tables.items():
        table = materialize(df, f"{out}/{name}")
        reports.append(field_report(table, F.col("source_file") if name == "social_feedback" else F.lit(f"{name}.csv")))
    return reduce(DataFrame.union, reports)
