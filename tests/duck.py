"""Running reference SQL in DuckDB over the Parquet tables of a data folder."""

from __future__ import annotations

import os

import duckdb


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in sorted(os.listdir(data_dir)):
        if file.endswith(".parquet"):
            name = file[: -len(".parquet")]
            path = os.path.join(data_dir, file)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
