"""Helpers shared by the test modules: table folders, raw rows and a multiset comparison."""

from __future__ import annotations

import math
import os
import tempfile


def data_dir(scale: str) -> str:
    """Folder of one scale of the test warehouse (from TEST_DATA_DIR)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def _norm(v):
    import datetime as dt

    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat())
    if isinstance(v, dict):
        v = list(v.values())
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, f"{round(v, 6):.6f}")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (2, repr([_norm(x) for x in v]))
    return (1, str(v))


def rows_of(records) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in records)


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duckdb_rows(sql: str, tables_dir: str, tables=("raw_trends",)) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return rows_of(con.execute(sql).fetchall())


def make_raw(spark, lines: list[str]):
    """Raw six-text-field rows from CSV lines, read with the library's CSV reader."""
    from trendscope.sources.csv import read_trend_csv

    folder = tempfile.mkdtemp(prefix="trendscope-raw-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return read_trend_csv(spark, folder)
