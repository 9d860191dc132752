import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import explained
from tradelake.sources import tables

STAGED = (
    "trade_id string, version int, symbol string, side string, quantity decimal(18,4), price decimal(18,6), "
    "notional decimal(28,6), executed_at timestamp, desk string"
)
NOW = dt.datetime(2026, 8, 15, tzinfo=dt.timezone.utc)


def staged_row(trade_id, version, symbol="S"):
    return (trade_id, version, symbol, "BUY", Decimal("1"), Decimal("2"), Decimal("2"), dt.datetime(2026, 7, 1), "EQ")


def test_batches_replace_themselves_and_accumulate(spark, tmp_path):
    path = str(tmp_path / "quarantine")
    rows = spark.createDataFrame([("x", 1), ("x", 1), ("y", 2)], "k string, v int")
    tables.append_batch(rows, path, "b1")
    tables.append_batch(rows, path, "b1")
    tables.append_batch(rows.limit(1), path, "b2")
    counts = dict(spark.read.parquet(path).groupBy("batch_id").count().collect())
    assert counts == {"b1": 3, "b2": 1}
    tables.append_batch(rows.where("false"), path, "b1")
    assert dict(spark.read.parquet(path).groupBy("batch_id").count().collect()) == {"b2": 1}


def test_gold_range_reads_only_its_partitions(spark, tmp_path):
    gold = spark.createDataFrame(
        [(dt.date(2026, 7, d), "S", "EQ", "BUY", 1, Decimal("1"), Decimal("1"), Decimal("1")) for d in range(1, 21)],
        "trade_date date, symbol string, desk string, side string, trade_count bigint, total_quantity decimal(28,4), "
        "total_notional decimal(38,10), avg_price decimal(22,10)",
    )
    path = str(tmp_path / "gold")
    assert tables.write_partitioned(gold, path, ["trade_date"]) == 20
    ranged = tables.read_gold(spark, path, "2026-07-01", "2026-07-15")
    assert ranged.count() == 15
    plan = explained(ranged)
    assert "PartitionFilters: [isnotnull(trade_date" in plan


def test_clustered_lookup_pushes_filters(spark, tmp_path):
    curated = spark.range(2000).select(
        F.concat(F.lit("T"), F.col("id").cast("string")).alias("trade_id"),
        F.when(F.col("id") % 3 == 0, "KVX").otherwise("ABC").alias("symbol"),
        (F.lit(dt.datetime(2026, 7, 1)) + F.make_interval(hours=F.col("id").cast("int"))).alias("executed_at"),
        F.lit(Decimal("1")).cast("decimal(28,6)").alias("notional"),
    )
    path = str(tmp_path / "by_symbol")
    tables.write_clustered(curated, path)
    found = tables.lookup(spark.read.parquet(path), "KVX", "2026-07-01T00:00:00Z", "2026-07-08T00:00:00Z")
    expected = curated.where("symbol = 'KVX' and executed_at < timestamp'2026-07-08 00:00:00'")
    assert found.count() == expected.count() == 56
    plan = explained(found)
    assert "EqualTo(symbol,KVX)" in plan and "LessThan(executed_at" in plan


def test_named_tables_and_target_key_uniqueness(spark, tmp_path):
    from tradelake.operators.refine import violations

    rows = spark.createDataFrame([staged_row("A", 1), staged_row("A", 2), staged_row("B", 1)], STAGED)
    name = "named_" + tmp_path.name.replace("-", "_")
    spark.sql(f"CREATE TABLE {name} ({', '.join(f.name + ' ' + f.dataType.simpleString() for f in rows.schema.fields)}) USING parquet LOCATION '{tmp_path / 't'}'")
    assert tables.write_named_table(rows, name) == 3
    assert tables.write_named_table(rows, name) == 3
    assert tables.read_table(spark, name).count() == 3
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3
    assert violations(rows).count() == 0
    assert [tuple(r) for r in violations(rows, unique_key=True).collect()] == [("A", "trade_id", "duplicate_key")]


def test_jdbc_export_truncates_instead_of_recreating():
    # made-up connection details for the test; nothing is connected to
    opts = tables.jdbc_options("jdbc:example://host/db", "staging.trades", {"user": "u"}, num_partitions=4)
    assert opts["truncate"] == "true" and opts["dbtable"] == "staging.trades"
    assert opts["numPartitions"] == "4" and opts["user"] == "u"
    assert opts["createTableColumnTypes"].startswith("trade_id VARCHAR(64)")
    assert "createTableColumnTypes" not in tables.jdbc_options("jdbc:example://h/d", "t", column_types=None)


def test_bucketed_tables_are_read_as_bucketed_in_a_later_session(spark, tmp_path):
    path = str(tmp_path / "silver")
    rows = spark.createDataFrame([staged_row(f"T{i}", 1) for i in range(30)], STAGED)
    buckets = tables.shuffle_partitions(spark)
    assert tables.write_bucketed(rows, path, "trade_id", buckets) == 30
    assert tables.bucket_spec(spark, path) == ("trade_id", buckets)
    spark.sql(f"DROP TABLE {tables.table_name_for(path, 'bucketed')}")
    again = tables.read_bucketed(spark, path)
    assert again.count() == 30
    plan = explained(again.groupBy("trade_id").count(), "simple")
    assert "Bucketed: true" in plan and "Exchange" not in plan
    plain = str(tmp_path / "plain")
    rows.write.parquet(plain)
    assert tables.bucket_spec(spark, plain) is None and tables.read_bucketed(spark, plain).count() == 30
