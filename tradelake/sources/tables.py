"""Readers and writers for the stored layers (bronze, silver, quarantine, gold).

Layers are Parquet. Writes report their row counts through ``observe``, which
counts during the write instead of scanning the table a second time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.dates import as_date, as_instant
from tradelake.schemas import STAGING_COLUMN_TYPES

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("desk", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("trade_count", T.LongType()),
        T.StructField("total_quantity", T.DecimalType(28, 4)),
        T.StructField("total_notional", T.DecimalType(38, 10)),
        T.StructField("avg_price", T.DecimalType(22, 10)),
        T.StructField("trade_date", T.DateType()),
    ]
)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A table of the session catalog by name (``db.table`` or ``catalog.db.table``)."""
    return spark.table(name)


def write_named_table(df: DataFrame, name: str, mode: str = "overwrite") -> int:
    """Replace (or append to) a table of the session catalog by name; returns the rows written.

    An existing table keeps its definition and location (its rows are replaced
    through ``insertInto``); a missing one is created from the DataFrame.
    """
    counted = Observation()
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        columns = spark.table(name).columns
        observed = df.select(*columns).observe(counted, F.count(F.lit(1)).alias("rows"))
        observed.write.insertInto(name, overwrite=(mode == "overwrite"))
    else:
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode(mode).saveAsTable(name)
    return int(counted.get["rows"])


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table by path, with an explicit schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet at ``path`` and return the number of rows written."""
    counted = Observation()
    df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(counted.get["rows"])


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite") -> int:
    """Replace the Parquet table at ``path`` with one directory per value of ``by``.

    The rebalance hint lets adaptive execution group rows of one directory into
    few files while splitting a directory that holds a large share of the rows
    over several tasks. Returns the number of rows written.
    """
    counted = Observation()
    (
        df.observe(counted, F.count(F.lit(1)).alias("rows"))
        .hint("rebalance", *by)
        .write.mode(mode)
        .partitionBy(*by)
        .parquet(path)
    )
    return int(counted.get["rows"])


def table_name_for(path: str, prefix: str) -> str:
    """A stable catalog name for a path-based table."""
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]
    return f"{prefix}_{digest}"


BUCKET_SPEC_SCHEMA = "key string, buckets int"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int, aligned: bool = False) -> int:
    """Replace the table at ``path`` with ``df`` stored in ``buckets`` files by the hash of ``key``.

    Read back with ``read_bucketed``, a join or aggregation on ``key`` uses the
    stored layout instead of shuffling the table. ``aligned`` says ``df`` is
    already hash-partitioned on ``key`` into ``buckets`` partitions (the output
    of a window or join on ``key`` is), so each task writes exactly one bucket
    without a repartition. The bucket spec is kept beside the data (in a
    folder readers skip) so any later session can read the table as bucketed.
    Returns the rows written.
    """
    spark = df.sparkSession
    counted = Observation()
    rows = df if aligned else df.repartition(buckets, key)
    (
        rows.observe(counted, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table_name_for(path, "bucketed"))
    )
    spark.createDataFrame([(key, buckets)], BUCKET_SPEC_SCHEMA).coalesce(1).write.mode("overwrite").json(
        f"{path}/_bucketing"
    )
    return int(counted.get["rows"])


def bucket_spec(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """(key, buckets) of a table written by ``write_bucketed``, or None for a plain table."""
    try:
        rows = spark.read.schema(BUCKET_SPEC_SCHEMA).json(f"{path}/_bucketing").collect()
    except AnalysisException:
        return None
    return (rows[0]["key"], rows[0]["buckets"]) if rows else None


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``write_bucketed``, registered and read as a bucketed table.

    Falls back to a plain Parquet read for a table without a bucket spec.
    """
    name = table_name_for(path, "bucketed")
    if not spark.catalog.tableExists(name):
        spec = bucket_spec(spark, path)
        if spec is None:
            return spark.read.parquet(path)
        key, buckets = spec
        schema = spark.read.parquet(path).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return spark.table(name)


_SAFE_VALUE = re.compile(r"^[A-Za-z0-9_.:-]+$")


def append_batch(
    df: DataFrame, path: str, batch_id: str, batch_column: str = "batch_id", table: str | None = None
) -> str:
    """Store ``df`` as batch ``batch_id`` of the Parquet table at ``path``, replacing that batch.

    The table is partitioned by ``batch_column``. The batch partition is named
    explicitly in ``INSERT OVERWRITE``, so rerunning a batch replaces its rows
    (even when the rerun has none) while other batches accumulate. Returns the
    catalog name of the table, which reads correctly even while it has no rows.
    """
    if not _SAFE_VALUE.match(batch_id):
        raise ValueError(f"batch id must match {_SAFE_VALUE.pattern}: {batch_id!r}")
    spark = df.sparkSession
    name = table or table_name_for(path, "batches")
    columns = [c for c in df.columns if c != batch_column]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != batch_column)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}, `{batch_column}` string) "
        f"USING parquet PARTITIONED BY (`{batch_column}`) LOCATION '{path}'"
    )
    view = f"{name}_incoming"
    df.select(*columns).createOrReplaceTempView(view)
    select_list = ", ".join(f"`{c}`" for c in columns)
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION (`{batch_column}` = '{batch_id}') SELECT {select_list} FROM {view}"
    )
    spark.catalog.dropTempView(view)
    return name


def replace_dates(spark: SparkSession, path: str, rows: DataFrame, dates: list[dt.date], present: set[dt.date]) -> None:
    """Replace the ``trade_date`` directories ``dates`` of a gold table by ``rows``, which has rows for those in ``present``.

    Dates with rows are replaced by a dynamic partition overwrite, the others emptied by an
    explicit ``INSERT OVERWRITE`` of that partition.
    """
    if present:
        overwrite_dates(rows, path)
    empty_dates(spark, path, [day for day in dates if day not in present])


def overwrite_dates(rows: DataFrame, path: str) -> None:
    """Replace the ``trade_date`` directories that ``rows`` has rows for."""
    (
        rows.hint("rebalance", "trade_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trade_date")
        .parquet(path)
    )


def empty_dates(spark: SparkSession, path: str, dates: list[dt.date]) -> None:
    """Leave the ``trade_date`` directories ``dates`` without rows."""
    if not dates:
        return
    empty = spark.createDataFrame([], GOLD_SCHEMA).drop("trade_date")
    for day in dates:
        append_batch(empty.withColumn("trade_date", F.lit(day.isoformat())), path, day.isoformat(), batch_column="trade_date")


def read_gold(spark: SparkSession, path: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Gold rows with ``start <= trade_date <= end``, read in place.

    The filter is on the partition column, so only the directories of those
    dates are listed and read.
    """
    gold = spark.read.schema(GOLD_SCHEMA).parquet(path)
    return gold.where(F.col("trade_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def write_clustered(df: DataFrame, path: str, by: tuple[str, ...] = ("symbol", "executed_at"), looked_up: tuple[str, ...] = ()) -> int:
    """Store ``df`` range-partitioned and sorted on ``by``.

    Each file then covers a narrow key range and each row group has tight
    min/max statistics, so a lookup on a leading-key value and a range of the
    second key skips unrelated files and row groups. Range partitioning splits
    a heavy symbol over several files by time instead of piling it on one task.
    Columns in ``looked_up`` get Bloom filters: their values lie anywhere, and a
    lookup by value (``with_ids``) skips the row groups that can't hold it.
    """
    counted = Observation()
    filters = {f"parquet.bloom.filter.enabled#{name}": "true" for name in looked_up}
    (
        df.observe(counted, F.count(F.lit(1)).alias("rows"))
        .repartitionByRange(*by)
        .sortWithinPartitions(*by)
        .write.mode("overwrite")
        .options(**filters)
        .parquet(path)
    )
    return int(counted.get["rows"])


def lookup(
    stored: DataFrame, symbol: str, start: dt.datetime | str, end: dt.datetime | str, ts_column: str = "executed_at"
) -> DataFrame:
    """Rows of one symbol (exact match) with ``start <= ts < end``; both predicates reach the scan."""
    return stored.where(
        (F.col("symbol") == F.lit(symbol))
        & (F.col(ts_column) >= F.lit(as_instant(start)))
        & (F.col(ts_column) < F.lit(as_instant(end)))
    )


def with_ids(stored: DataFrame, ids: list[str], column: str = "trade_id") -> DataFrame:
    """Rows whose ``column`` is one of a short list of values, compared byte for byte; null finds nothing.

    The values are compared one by one: of a long ``IN`` list only the smallest and the
    largest value would reach the scan, and Bloom filters could not be asked.
    """
    tests = [F.col(column) == F.lit(value) for value in sorted(set(ids) - {None})]
    while len(tests) > 1:
        tests = [a | b for a, b in zip(tests[::2], tests[1::2], strict=False)] + tests[len(tests) // 2 * 2 :]
    return stored.where(tests[0] if tests else F.lit(False))


def jdbc_options(
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    num_partitions: int = 8,
    batch_size: int = 10_000,
    column_types: str | None = STAGING_COLUMN_TYPES,
) -> dict[str, str]:
    """Writer options for replacing a relational table's rows while keeping its definition.

    ``truncate`` empties the existing table instead of dropping and recreating it
    from the DataFrame's schema, so column types, lengths and nullability stay
    as the database defines them. ``column_types`` only applies when the table
    does not exist yet. ``numPartitions`` bounds the concurrent connections.
    """
    opts = {
        "url": url,
        "dbtable": table,
        "truncate": "true",
        "batchsize": str(batch_size),
        "numPartitions": str(num_partitions),
    }
    if column_types:
        opts["createTableColumnTypes"] = column_types
    opts.update(options or {})
    return opts


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    num_partitions: int = 8,
    batch_size: int = 10_000,
    column_types: str | None = STAGING_COLUMN_TYPES,
) -> None:
    """Replace the rows of a relational table over JDBC, keeping its definition; a rejected row fails the write."""
    opts = jdbc_options(url, table, options, num_partitions, batch_size, column_types)
    df.write.format("jdbc").mode("overwrite").options(**opts).save()
