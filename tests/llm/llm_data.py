"""DuckDB views of the corpus tables."""

from __future__ import annotations

import os

import duckdb


def duck_tables(folder: str, *names: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con
