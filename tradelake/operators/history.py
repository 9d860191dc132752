"""What was known when: states of a trade over time, and how reported figures changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.dates import utc_date
from tradelake.operators.refine import conform, latest, with_notional
from tradelake.schemas import CURATED_COLUMNS


def version_timeline(valid_rows: DataFrame) -> DataFrame:
    """Every state a trade was known in, with ``known_from`` and ``known_to`` (null for the present one).

    Rows of a trade landed at the same instant are one arrival, represented by the row
    that ``latest`` chooses. The first arrival opens the first state; a later one opens
    another only with a strictly higher version, where no version is the lowest.
    """
    arrivals = latest(valid_rows, keys=("trade_id", "landed_at"))
    in_order = Window.partitionBy("trade_id").orderBy("landed_at")
    # The present state always has the highest version so far.
    highest = F.max("version").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    higher = F.col("version").isNotNull() & (highest.isNull() | (F.col("version") > highest))
    arrivals = arrivals.withColumn("opens", higher | (F.row_number().over(in_order) == 1)).where("opens").drop("opens")
    return arrivals.withColumnRenamed("landed_at", "known_from").withColumn("known_to", F.lead("known_from").over(Window.partitionBy("trade_id").orderBy("known_from")))


def restatements(valid_rows: DataFrame) -> DataFrame:
    """Per trade date and desk: trades and notional in the day's first report, and as they stand now.

    The first report of a date saw what had landed before the UTC midnight that ends it.
    A trade moved to another date or desk since counts in its old group at first and in
    its new one now; a group missing from a report has zeros there.
    """
    rows = valid_rows.withColumn("trade_date", utc_date("executed_at"))
    # Only dates on which some row places a trade can have counted it.
    dates = rows.select(F.col("trade_id").alias("of"), F.col("trade_date").alias("report_date")).distinct()
    known = rows.join(dates, (F.col("trade_id") == F.col("of")) & (F.col("landed_at") < F.date_add("report_date", 1).cast("timestamp")))
    first = latest(known, keys=("trade_id", "report_date")).where(F.col("trade_date") == F.col("report_date"))
    reports = [with_notional(report).select("trade_date", "desk", "notional", F.lit(when).alias("report")) for when, report in (("first", first), ("final", latest(rows)))]
    either = reports[0].unionAll(reports[1])
    counts = [F.count_if(F.col("report") == when).alias(f"{when}_trade_count") for when in ("first", "final")]
    sums = [F.sum(F.when(F.col("report") == when, F.col("notional")).otherwise(0)).cast("decimal(38,10)").alias(f"{when}_notional") for when in ("first", "final")]
    return either.groupBy("trade_date", "desk").agg(*counts, *sums)


def orphan_matches(silver: DataFrame, clearing: DataFrame) -> DataFrame:
    """For clearing records that name no known trade: how many open trades agree, and the one that must be meant.

    Open trades are those that no clearing record names. A record and a trade agree in
    symbol, side, quantity, price and trade date; nulls agree with nothing. A trade is
    matched if it is the only one for the record, and the record the only one for it.
    """
    agreed = ["symbol", "side", "quantity", "price", "trade_date"]
    orphans = clearing.join(silver.select("trade_id"), "trade_id", "left_anti")
    trades = silver.join(clearing.select("trade_id"), "trade_id", "left_anti").withColumn("trade_date", utc_date("executed_at"))
    # Counted by what agrees, so that many alike records and trades are never paired one by one.
    trades = trades.groupBy(*agreed).agg(F.count("*").alias("candidates"), F.min("trade_id").alias("candidate"))
    records = orphans.groupBy(*agreed).agg(F.count("*").alias("records"))
    groups = records.join(trades, agreed)
    same = [orphans[c] == groups[c] for c in agreed]
    found = F.when((F.col("candidates") == 1) & (F.col("records") == 1), F.col("candidate"))
    return orphans.join(groups, same, "left").select(
        "clearing_id", F.col("trade_id").alias("recorded_trade_id"), F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), found.alias("matched_trade_id")
    )


def trace_to_landing(curated: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """For every curated row, the landed file that delivered it, or how far the landing supports it.

    ``status`` is the first that applies: TRACED (a landed row is equal in all published
    columns; ``source_file`` and ``landed_at`` are those of the first), VALUES_DIFFER (a
    landed row has its trade and version; ``differs`` names the columns in which the one
    that ``latest`` chooses is different), VERSION_NOT_LANDED, TRADE_NOT_LANDED.
    """
    priced = with_notional(valid_rows)
    # Each distinct landed state once, so that redeliveries don't multiply in the joins.
    deliveries = conform(priced, ["source_file", "landed_at"]).groupBy(*CURATED_COLUMNS).agg(F.min(F.struct("landed_at", "source_file")).alias("first"))
    versions = conform(latest(priced, keys=("trade_id", "version")))
    trades = valid_rows.select("trade_id").distinct()

    def paired(other: DataFrame, columns: list[str], label: str) -> DataFrame:
        """``other`` as one struct column, with the columns it is joined on beside it."""
        return other.select(*(F.col(c).alias(f"{label}_{c}") for c in columns), F.struct(*other.columns).alias(label))

    rows = curated
    for other, columns, label in ((deliveries, CURATED_COLUMNS, "equal"), (versions, ["trade_id", "version"], "chosen"), (trades, ["trade_id"], "known")):
        same = [F.col(c).eqNullSafe(F.col(f"{label}_{c}")) for c in columns]
        rows = rows.join(paired(other, columns, label), same, "left")
    status = F.when(F.col("equal").isNotNull(), "TRACED").when(F.col("chosen").isNotNull(), "VALUES_DIFFER")
    status = status.when(F.col("known").isNotNull(), "VERSION_NOT_LANDED").otherwise("TRADE_NOT_LANDED")
    differs = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"chosen.{c}")), F.lit(c)) for c in CURATED_COLUMNS)))
    return rows.select(
        "trade_id", "version", status.alias("status"), F.col("equal.first.source_file").alias("source_file"), F.col("equal.first.landed_at").alias("landed_at"),
        F.when(status == "VALUES_DIFFER", differs).alias("differs"),
    )
