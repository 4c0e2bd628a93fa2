"""Results of the reference SQL, run by DuckDB over the raw tables."""

from __future__ import annotations

import duckdb

from shoptide.plans.oracles import expected_sql
from shoptide.plans.warehouse import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def expected_rows(root: str, job: str) -> list[tuple]:
    return duck(root).sql(expected_sql(job)).fetchall()
