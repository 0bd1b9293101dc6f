"""Sinks: CSV reports, text lines and formatted matrix rows.

Writers are parallel by default (one file per task). ``single_file=True``
produces exactly one file by sorting and writing in one task, so it is for small
reports only. Sorted output in several files follows the order of their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Quotes are doubled inside quoted fields, and spaces belong to the text.
EXACT_CSV = {"quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False}


def _ordered(df: DataFrame, order_by: Sequence[Column | str] | None, single_file: bool) -> DataFrame:
    if order_by:
        df = df.orderBy(*order_by)
    return df.coalesce(1) if single_file else df


def write_csv_report(df: DataFrame, path: str, order_by: Sequence[Column | str] | None = None,
                     single_file: bool = True, partition_by: Sequence[str] | None = None) -> str:
    """Writes a CSV with a header row; returns the path."""
    writer = _ordered(df, order_by, single_file).write.mode("errorifexists").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_csv_exact(df: DataFrame, path: str, header: bool = False, rows_per_file: int = 1_000_000) -> str:
    """Writes part files from which :func:`quarry.sources.tables.read_csv_typed` gets back every value."""
    (df.write.mode("errorifexists").options(**EXACT_CSV, header=header, maxRecordsPerFile=rows_per_file,
                                            nullValue="", emptyValue='""').csv(path))
    return path


def write_text_lines(df: DataFrame, path: str, line: Column, order_by: Sequence[Column | str] | None = None,
                     single_file: bool = False, partition_by: Sequence[str] | None = None) -> str:
    """Writes one text line per row, built by the ``line`` expression."""
    cols = [line.alias("value")] + [F.col(c) for c in (partition_by or [])]
    out = df.orderBy(*order_by).select(*cols) if order_by else df.select(*cols)
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path


def join_values(values: Column, fmt: str = "%.2f", sep: str = " ") -> Column:
    """Formats every element of a numeric array and joins them into one line."""
    return F.array_join(F.transform(values, lambda x: F.format_string(fmt, x.cast("double"))), sep)


def write_matrix_text(df: DataFrame, path: str, row_key: str, values: str, fmt: str = "%.2f",
                      single_file: bool = True) -> str:
    """One formatted matrix row per line, in row-key order."""
    return write_text_lines(df, path, join_values(F.col(values), fmt), order_by=[row_key],
                            single_file=single_file)
