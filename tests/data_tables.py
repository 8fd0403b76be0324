"""Where the test tables lie, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = ["timetable_events", "train_runs", "station_points", "bronze_load_log",
          "silver_load_log", "job_parameters"]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
