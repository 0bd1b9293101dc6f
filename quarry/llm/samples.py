"""Choosing the rows that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the rows that no classifier learns from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def share(id_col: str = "doc_id") -> Column:
    """A repeatable number from 0 to 1 for each id, to draw about a given part of a table without sorting it."""
    return F.pmod(F.xxhash64(F.lit(7), id_col), F.lit(1 << 30)) / float(1 << 30)
