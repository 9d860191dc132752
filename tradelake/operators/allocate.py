"""Assign clearing records to the trades they settle, where several records may add up to one trade.

A record fits a trade if symbol, side, price and trade date are equal; a NULL fits nothing.
Filling trades one after the other with records one after the other comes to laying the
quantities of both end to end: a record and a trade share what their stretches overlap.
The stretches come from running sums and meet by their sorted ends, so the work grows with
trades plus records, not with their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.dates import utc_date

TERMS = ["symbol", "side", "price", "trade_date"]


def _named(trades: DataFrame, records: DataFrame) -> DataFrame:
    """What records give to the trade that they name, in order of clearing."""
    earlier = Window.partitionBy("trade_id").orderBy("cleared_at", "clearing_id").rowsBetween(Window.unboundedPreceding, -1)
    open_then = F.col("size") - F.coalesce(F.sum("quantity").over(earlier), F.lit(0))
    given = records.join(trades.withColumnRenamed("quantity", "size"), ["trade_id", *TERMS])
    return given.withColumn("share", F.least("quantity", open_then)).where("share > 0").select("clearing_id", "trade_id", "share")


def _any_fitting(trades: DataFrame, records: DataFrame) -> DataFrame:
    """What records give to the trades with the same terms, both in order."""

    def stretches(rows: DataFrame, order: list[str], kept: str) -> DataFrame:
        """Where each row's stretch starts, and where the last one of these terms ends."""
        terms = Window.partitionBy(*TERMS)
        start = F.sum("quantity").over(terms.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("quantity")
        return rows.select(*TERMS, kept, start.alias("start"), F.sum("quantity").over(terms).alias(f"{kept}_end"))

    ends = stretches(trades, ["executed_at", "trade_id"], "trade_id").unionByName(
        stretches(records, ["cleared_at", "clearing_id"], "clearing_id"), allowMissingColumns=True
    )
    terms = Window.partitionBy(*TERMS)
    sofar = terms.orderBy("start", F.col("trade_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    following = F.lead("start").over(terms.orderBy("start", F.col("trade_id").isNull()))
    pieces = ends.select(
        "start",
        F.last("trade_id", True).over(sofar).alias("trade_id"),
        F.last("clearing_id", True).over(sofar).alias("clearing_id"),
        F.least(following, F.max("trade_id_end").over(terms), F.max("clearing_id_end").over(terms)).alias("end"),
        (F.count("trade_id_end").over(terms) > 0).alias("traded"),
        (F.count("clearing_id_end").over(terms) > 0).alias("cleared"),
    )
    met = pieces.where("traded and cleared and end > start")
    return met.select("clearing_id", "trade_id", (F.col("end") - F.col("start")).alias("share"))


def allocate(trades: DataFrame, clearing: DataFrame) -> DataFrame:
    """(clearing_id, trade_id, quantity, named): how much of each record goes to which trade.

    ``trades`` has one row per trade, ``clearing`` one per record; quantities of 0 or below
    play no part. Records that name a trade by its exact id go first and to that trade only
    (``named``), and only if they fit it. All others then fill the trades they fit that are
    still open. Records go by clearing time and id, trades by execution time and id; what a
    trade can't take is passed on to the next.
    """
    fit = trades.select("trade_id", "symbol", "side", "price", utc_date("executed_at").alias("trade_date"), "executed_at", "quantity").where("quantity > 0")
    records = clearing.select("clearing_id", "trade_id", *TERMS, "cleared_at", "quantity").where("quantity > 0")
    first = _named(fit, records)
    taken = first.groupBy("trade_id").agg(F.sum("share").alias("taken"))
    still = fit.join(taken, "trade_id", "left").withColumn("quantity", F.col("quantity") - F.coalesce("taken", F.lit(0))).where("quantity > 0")
    others = records.join(trades.select("trade_id"), "trade_id", "left_anti")
    known = " and ".join(f"{term} is not null" for term in TERMS)
    second = _any_fitting(still.where(known), others.where(known))
    both = first.withColumn("named", F.lit(True)).unionByName(second.withColumn("named", F.lit(False)))
    return both.select("clearing_id", "trade_id", F.col("share").cast("decimal(18,4)").alias("quantity"), "named")


def remainder(rows: DataFrame, allocated: DataFrame, key: str) -> DataFrame:
    """(key, quantity): what is left of each trade or record, where anything is."""
    given = allocated.groupBy(key).agg(F.sum("quantity").alias("given"))
    left = F.col("quantity") - F.coalesce("given", F.lit(0))
    return rows.select(key, "quantity").join(given, key, "left").select(key, left.cast("decimal(18,4)").alias("quantity")).where("quantity > 0")
