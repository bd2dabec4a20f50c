"""Compare Spark results with DuckDB running SQL oracles over the same tables."""

import datetime as dt
import math


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, want) -> bool:
    """Equal as multisets, floats equal up to a relative 1e-9."""
    if len(got) != len(want):
        return False
    return all(_close(a, b) for a, b in zip(got, want))
import re

import duckdb

TABLES = ["trips", "fire_calls", "bike_hours", "sheet_rows", "image_files", "runs", "trip_reports"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        # Spark hands back naive local times, DuckDB aware ones: compare both in UTC.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(records):
    rows = [tuple(_norm(x) for x in r) for r in records]
    return sorted(rows, key=lambda r: repr(_coarse(r)))


def run_sql(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        if re.search(rf"\b{t}\b", sql):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def assert_matches_sql(df, sql: str, data_dir: str):
    got = normalise(df.collect())
    want = normalise(run_sql(sql, data_dir))
    assert len(got) == len(want), f"{len(got)} rows, SQL gives {len(want)}"
    missing = set(want) - set(got)
    assert same_rows(got, want), f"differs, e.g. SQL row {list(missing)[:2]}"
