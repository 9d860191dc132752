"""Suggestions for unlisted symbols, lookups by id, and quantiles from stored summaries."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tradelake.operators.reconcile import suggest_symbols
from tradelake.operators.reporting import notional_summaries, summarized_quantiles
from tradelake.sources.tables import with_ids, write_clustered


def test_suggested_symbols(spark):
    listed = ["KVX", "KVY", "AB", "A", "pq ", "ABCD", "X-Y", "LONGER"]
    expected = {
        "kvx ": (0, 1, "KVX"), "KVZ": (1, 2, None), "KX": (1, 1, "KVX"), "KVXX": (1, 1, "KVX"), "PQ": (0, 1, "pq "), "ABDC": (None, 0, None),
        "LONGER-WHEN-ISSUED": (1, 1, "LONGER"), "X-Y-Z": (1, 1, "X-Y"), "ABC": (1, 2, None), "": (1, 1, "A"), "VK": (None, 0, None), "-": (1, 1, "A"),
    }
    unmatched = spark.createDataFrame([(symbol, 5) for symbol in expected], "symbol string, trades long")
    got = suggest_symbols(unmatched, spark.createDataFrame([(s,) for s in listed], "symbol string")).collect()
    assert {r["symbol"]: (r["distance"], r["candidates"], r["suggestion"]) for r in got} == expected
    assert all(r["trades"] == 5 for r in got) and len(got) == len(expected)


def test_lookup_by_id_skips_row_groups(spark, tmp_path):
    path = str(tmp_path / "clustered")
    rows = spark.range(4000).select(F.format_string("T%05d", (F.col("id") * 7919) % 4000).alias("trade_id"), (F.col("id") % 40).cast("string").alias("symbol"), F.timestamp_seconds("id").alias("executed_at"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_clustered(rows, path, looked_up=("trade_id",))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ids = ["T00005", "T00005", None, "t00006", "T00007 ", "T99999", "T02000"]
    found = with_ids(spark.read.parquet(path), ids)
    assert sorted(r["trade_id"] for r in found.collect()) == ["T00005", "T02000"]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    # Two ids lie in at most two of the eight files.
    assert scan.metrics().apply("numOutputRows").value() <= 4000 / 8 * 2.5
    assert with_ids(spark.read.parquet(path), [None]).count() == 0
    many = [f"T{i:05d}" for i in range(0, 4000, 37)]
    assert with_ids(spark.read.parquet(path), many).count() == len(many)


def test_quantiles_from_summaries_stay_within_the_stated_error(spark):
    rng = random.Random(9)
    rows = [(dt.datetime(2026, 7, rng.randint(1, 20), 9), rng.choice(["KVX", "KVX", "KVX", "PI", None]), rng.choice(["EQ", None]), rng.choice(["BUY", "SELL"]),
             Decimal(round(rng.lognormvariate(8, 2), 4))) for _ in range(20000)]
    silver = spark.createDataFrame(rows, "executed_at timestamp, symbol string, desk string, side string, notional decimal(37,10)")
    summaries = notional_summaries(silver)
    for by in (["symbol", "side"], ["desk"]):
        slices = {}
        for row in rows:
            values = dict(zip(("executed_at", "symbol", "desk", "side"), row, strict=False))
            slices.setdefault(tuple(values[name] for name in by), []).append(float(row[4]))
        got = summarized_quantiles(summaries, by).collect()
        assert {tuple(r[name] for name in by): r["trade_count"] for r in got} == {k: len(v) for k, v in slices.items()}
        for r in got:
            values = slices[tuple(r[name] for name in by)]
            n = len(values)
            for rank, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
                assert sum(v < r[name] for v in values) <= rank * n + 0.01 * n + 1
                assert sum(v <= r[name] for v in values) >= rank * n - 0.01 * n - 1
