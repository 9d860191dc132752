"""Each job with reference SQL returns what DuckDB computes from the same input tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from tradelake import jobs, sql

TABLES = ["trade_landing", "curated_trades", "clearing_feed", "instruments", "job_nodes", "job_runs"]
ORDERED = {"run_history", "daily_summary"}
DATASETS = ["sf0.01", "odd"]


def _norm(value):
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        return ("n", decimal.Decimal(value).normalize())
    if isinstance(value, float):
        return ("f", round(value, 6))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(sql.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    got = [tuple(_norm(v) for v in row) for row in getattr(jobs, name)(spark, folder).collect()]
    want = [tuple(_norm(v) for v in row) for row in con.sql(sql.REFERENCE_SQL[name]).fetchall()]
    if name not in ORDERED:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want)
    assert got == want
