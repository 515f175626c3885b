"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import math
from datetime import datetime, timezone

import duckdb
import pytest

from waybill.plans import reports
TABLES = ["status_raw", "products_raw", "run_history", "status_landing", "products_landing", "feed_schemas"]


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return con


def test_ingest_latency(spark, sf01, duck):
    """Exact columns equal the reference SQL; approximate percentiles lie within each group's range."""
    got = reports.ingest_latency(spark, sf01)
    exact = ["feed", "load_date", "rows", "min_lag_seconds", "max_lag_seconds", "avg_lag_seconds", "loaded_before_event"]
    rows = got.collect()
    spark_rows = sorted((tuple(_norm(r[c]) for c in exact) for r in rows), key=repr)
    result = duck.execute(reports.INGEST_LATENCY_EXACT_SQL)
    names = [d[0] for d in result.description]
    duck_rows = sorted((tuple(_norm(dict(zip(names, r))[c]) for c in exact) for r in result.fetchall()), key=repr)
    assert spark_rows == duck_rows
    assert sum(r["rows"] for r in rows) == duck.execute("SELECT (SELECT COUNT(*) FROM status_raw) + (SELECT COUNT(*) FROM products_raw)").fetchone()[0]
    for r in rows:
        assert r["min_lag_seconds"] <= r["p50_lag_seconds"] <= r["p95_lag_seconds"] <= r["max_lag_seconds"]
