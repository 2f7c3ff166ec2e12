"""Run reference SQL in DuckDB over the raw Parquet tables (used by the test suite)."""

from __future__ import annotations

from featurelab.sources.tables import SCHEMAS


def duckdb_connection(data_dir: str):
    """A DuckDB connection with every raw table of ``data_dir`` registered as a view."""
    import os

    import duckdb

    con = duckdb.connect()
    names = set(SCHEMAS) | {f[:-8] for f in os.listdir(data_dir) if f.endswith(".parquet")}
    for name in sorted(names):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
