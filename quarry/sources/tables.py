"""Parquet workload tables and delimited-text readers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.sinks import EXACT_CSV


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads the Parquet table ``<data_dir>/<name>.parquet``.

    The scan is lazy: later projections and filters are pushed into it, so a job
    reads only the columns and row groups it needs.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Delimited text with a header row; every column is text."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=False)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred types (one extra pass over the data)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, header: bool = False) -> DataFrame:
    """Comma-separated files as :func:`quarry.sources.sinks.write_csv_exact` writes them, under a fixed schema.

    Quoted fields may hold commas, doubled quotes and line breaks. Nothing between two
    commas is null, a pair of quotes is empty text. A field that does not fit its type,
    a missing field or a header with other names stops the load instead of turning
    into nulls. Since records may span lines, a task reads a whole file, as a stream;
    deliver large tables as folders of parts.
    """
    missing = uuid.uuid4().hex  # what the parser calls a missing field; no delivered text can equal it
    return (spark.read.schema(schema).options(**EXACT_CSV, header=header, enforceSchema=False, multiLine=True,
                                              nullValue=missing, mode="FAILFAST").csv(path))


def read_file_family(spark: SparkSession, paths: str, schema: StructType | str, name_col: str = "source_file") -> DataFrame:
    """Many same-shaped CSV files with headers in one scan, each row with the name of its file.

    ``paths`` is a pattern such as ``folder/*.csv``. A file may be a folder of parts; its
    rows then carry the folder's name.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    name = F.regexp_extract(path, r"([^/]+?)(/part-[^/]*)?$", 1)
    return read_csv_typed(spark, paths, schema, header=True).select(name.alias(name_col), "*")


def read_edge_list(spark: SparkSession, path: str, sep: str = "\t", src: str = "FromNodeId",
                   dst: str = "ToNodeId") -> DataFrame:
    """Directed edge list; comment lines and non-numeric header lines are skipped."""
    raw = spark.read.csv(path, sep=sep, comment="#", header=False, schema="a string, b string")
    return (raw.select(F.col("a").try_cast("long").alias(src), F.col("b").try_cast("long").alias(dst))
            .where(F.col(src).isNotNull() & F.col(dst).isNotNull()))
