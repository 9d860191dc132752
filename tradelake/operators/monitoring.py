"""Monitoring of landed data: file manifests, repeats, lateness, amendments and ties.

Every report is an aggregation with partial aggregation before the shuffle;
distinct counts are planned by Spark as two aggregation levels, so a heavy
file, line or trade never sends its raw rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.dates import utc_date
from tradelake.functions.rules import all_rules_pass
from tradelake.operators.refine import latest
from tradelake.schemas import CORRUPT_COLUMN, TIE_ORDER

# Trade payload compared when deciding whether two rows of one version differ.
PAYLOAD = ["symbol", "side", "quantity", "price", "executed_at", "desk"]


def landing_manifest(typed: DataFrame) -> DataFrame:
    """Per landed file: line counts split into corrupt, valid and quarantined lines, and distinct trade ids.

    ``typed`` is the normalized landing with ``source_file``, ``landed_at`` and
    ``corrupt_record`` kept. Valid plus quarantined lines equal all lines.
    """
    ok = all_rules_pass()
    return typed.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(CORRUPT_COLUMN).isNotNull()).alias("corrupt_lines"),
        F.count_if(ok).alias("valid_lines"),
        F.count_if(~ok).alias("quarantined_lines"),
        F.count_distinct("trade_id").alias("distinct_trades"),
    )


def repeated_lines(landing: DataFrame, line: str = "line") -> DataFrame:
    """Line texts landed more than once (byte for byte), with file count and first and last landing.

    Most lines occur once, so a first pass counts 64-bit hashes of the lines, and only
    lines whose hash repeats go on to the exact grouping by text. A hash collision only
    adds a candidate. Spark chooses how to join the repeated hashes by their size.
    """
    hashed = landing.withColumn("_line_hash", F.xxhash64(line))
    repeated = hashed.groupBy("_line_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_line_hash")
    candidates = hashed.join(repeated, "_line_hash", "left_semi")
    return (
        candidates.groupBy(line)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("source_file").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("occurrences") > 1)
    )


def late_landings(valid_rows: DataFrame) -> DataFrame:
    """Per whole-day lateness (landing date minus execution date, UTC): rows, distinct trades, amendments."""
    lateness = F.datediff(utc_date("landed_at"), utc_date("executed_at")).alias("lateness_days")
    return valid_rows.groupBy(lateness).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trade_id").alias("trades"),
        F.count_if(F.col("version") > 1).alias("amendments"),
    )


def amendment_audit(valid_rows: DataFrame) -> DataFrame:
    """Per trade with two or more distinct versions: first and latest version and how the price moved.

    Rows are first reduced to one per (trade, version) with the latest-version
    tie order, then each trade's lowest and highest version rows are picked.
    """
    per_version = latest(valid_rows.where(F.col("version").isNotNull()), ("trade_id", "version"), TIE_ORDER[1:])
    picked = per_version.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("version").alias("first_version"),
        F.max("version").alias("latest_version"),
        F.min_by(F.struct("price", "executed_at"), "version").alias("first"),
        F.max_by(F.struct("price", "executed_at"), "version").alias("last"),
    )
    return picked.where(F.col("versions") >= 2).select(
        "trade_id",
        "versions",
        "first_version",
        "latest_version",
        F.col("first.price").alias("first_price"),
        F.col("last.price").alias("latest_price"),
        (F.col("last.price") - F.col("first.price")).alias("price_change"),
        (utc_date(F.col("first.executed_at")) != utc_date(F.col("last.executed_at"))).alias("moved_date"),
    )


def version_ties(valid_rows: DataFrame) -> DataFrame:
    """Trades whose highest valid version arrives as two or more different payloads.

    Counts are pre-aggregated per (trade, version) first; only that small
    per-version summary is ranked per trade.
    """
    per_version = valid_rows.groupBy("trade_id", "version").agg(
        F.count_distinct(F.struct(*PAYLOAD)).alias("variants"),
        F.count(F.lit(1)).alias("rows"),
    )
    top = latest(per_version, ("trade_id",), ("version",))
    return top.where(F.col("variants") >= 2).select("trade_id", "version", "variants", "rows")


def quarantine_reason_counts(quarantined: DataFrame, reasons: str = "reasons") -> DataFrame:
    """(landing_date, rule, rows): quarantined rows per UTC landing date and failed rule."""
    return (
        quarantined.select(utc_date("landed_at").alias("landing_date"), F.explode(reasons).alias("rule"))
        .groupBy("landing_date", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def quarantine_rate(typed: DataFrame) -> DataFrame:
    """Per UTC landing date: lines, valid and quarantined lines, and the quarantined share of lines."""
    ok = all_rules_pass()
    daily = typed.groupBy(utc_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("valid_lines"),
        F.count_if(~ok).alias("quarantined_lines"),
    )
    return daily.withColumn("quarantined_share", F.col("quarantined_lines") / F.col("lines"))


def approx_trades_by_landing_day(landed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC landing date: exact line count and a HyperLogLog++ estimate of distinct trade id texts."""
    return landed.groupBy(utc_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("trade_id", relative_error).alias("approx_trades"),
    )
