"""Instrument enrichment and end-of-day reconciliation against a clearing feed.

Reconciliation gives one row per trade id seen on either side with the first
status that applies:

``MISSING_IN_CLEARING`` no clearing record; ``MISSING_IN_TRADES`` no trade row;
``DUPLICATE_IN_CLEARING`` two or more records; ``TERMS_BREAK`` symbol or side
differ; ``QUANTITY_BREAK``; ``PRICE_BREAK`` price differs by more than the
(absolute, inclusive) tolerance; ``MATCHED``.

A NULL against a value counts as a difference. The feed is first aggregated
to one row per trade id (partial aggregation before the shuffle, so a trade id
with very many records costs one partial row per map task), then joined once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.dates import utc_date

STATUSES = [
    "MISSING_IN_CLEARING",
    "MISSING_IN_TRADES",
    "DUPLICATE_IN_CLEARING",
    "TERMS_BREAK",
    "QUANTITY_BREAK",
    "PRICE_BREAK",
    "MATCHED",
]

INSTRUMENT_ATTRIBUTES = ["instrument_name", "sector", "currency"]

# Instrument reference data is a dimension of listed symbols; above this many rows it is joined by shuffle.
BROADCAST_ROW_LIMIT = 100_000


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def enrich(trades: DataFrame, instruments: DataFrame, on: str = "symbol", broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Trades with instrument attributes by exact symbol; unlisted symbols keep NULL attributes.

    The dimension must be unique on the key, otherwise trades would be
    duplicated; this is checked. It is broadcast only when its row count is
    under ``broadcast_limit``, so a growing reference table falls back to a
    shuffle join instead of exhausting executor memory.
    """
    return trades.join(dimension(instruments, on, INSTRUMENT_ATTRIBUTES, broadcast_limit), on, "left")


def dimension(
    reference: DataFrame, key: str, attributes: list[str], broadcast_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """A reference table narrowed to key and attributes, checked unique and non-null on the key.

    Marked for broadcast only when its row count is at most ``broadcast_limit``.
    """
    dim = reference.select(key, *attributes)
    stats = dim.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("k"), F.count(key).alias("nn")).first()
    if stats["k"] != stats["nn"] or stats["nn"] != stats["n"]:
        raise ValueError(f"reference table must be unique and non-null on {key!r}")
    return F.broadcast(dim) if stats["n"] <= broadcast_limit else dim


def lot_size_exceptions(silver: DataFrame, instruments: DataFrame) -> DataFrame:
    """Trades of listed symbols whose quantity is not a whole multiple of the instrument's lot size."""
    lots = dimension(instruments, "symbol", ["lot_size"])
    return (
        silver.join(lots, "symbol")
        .where((F.col("lot_size") > 0) & (F.col("quantity") % F.col("lot_size") != 0))
        .select("trade_id", utc_date("executed_at").alias("trade_date"), "symbol", "desk", "quantity", "lot_size")
    )


def clearing_lag(clearing: DataFrame) -> DataFrame:
    """Per clearing member and whole days from trade date to clearing (UTC): records and distinct trades."""
    lag = F.datediff(utc_date("cleared_at"), F.col("trade_date")).alias("lag_days")
    return clearing.groupBy("clearing_member", lag).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("trade_id").alias("trades")
    )


def unmatched_symbols(silver: DataFrame, instruments: DataFrame) -> DataFrame:
    """Non-null traded symbols with no exact instrument row: trade count and first and last trade date."""
    listed = dimension(instruments, "symbol", [])
    return (
        silver.where(F.col("symbol").isNotNull())
        .join(listed, "symbol", "left_anti")
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.min(utc_date("executed_at")).alias("first_trade_date"),
            F.max(utc_date("executed_at")).alias("last_trade_date"),
        )
    )


def _shortened(symbol: Column) -> Column:
    """A symbol and all it becomes without one of its characters."""
    places = F.when(F.length(symbol) > 0, F.sequence(F.lit(1), F.length(symbol))).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda at: F.concat(F.substring(symbol, F.lit(1), at - 1), F.substring(symbol, at + 1, F.length(symbol))))
    return F.array_union(F.array(symbol), without)


def suggest_symbols(unmatched: DataFrame, instruments: DataFrame) -> DataFrame:
    """(symbol, trades, distance, candidates, suggestion): the listed symbol that each unmatched one probably means.

    Upper-cased and without outer spaces, a symbol may be the listed one (distance 0), differ
    from it by one character added, left out or replaced, or be it with a hyphen and more text
    after it (1). ``candidates`` counts the listed symbols at the smallest distance; only a
    single one is suggested.

    Two symbols that differ by one character have a shortened spelling in common, so they are
    found by an equality join on those spellings, never by comparing all pairs.
    """
    traded, listed = (F.upper(F.trim(F.col(name))) for name in ("symbol", "listed"))
    parts = F.split(traded, "-")
    bases = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "-"))
    ours = unmatched.select("symbol", traded.alias("traded"), F.explode(F.array_union(_shortened(traded), bases)).alias("spelling"))
    names = instruments.select(F.col("symbol").alias("listed")).where("listed is not null")
    theirs = names.select("listed", listed.alias("name"), F.explode(_shortened(listed)).alias("spelling"))
    extended = F.col("traded").startswith(F.concat("name", F.lit("-")))
    distance = F.when(extended, 1).otherwise(F.levenshtein("traded", "name", 1))
    near = ours.join(theirs, "spelling").select("symbol", "listed", distance.alias("distance")).where("distance >= 0").distinct()
    counted = near.groupBy("symbol", "distance").agg(F.count("*").alias("candidates"), F.min("listed").alias("listed"))
    best = counted.groupBy("symbol").agg(F.min(F.struct("distance", "candidates", "listed")).alias("best"))
    return unmatched.select("symbol", "trades").join(best, "symbol", "left").select(
        "symbol", "trades", "best.distance", F.coalesce("best.candidates", F.lit(0).cast("bigint")).alias("candidates"), F.when(F.col("best.candidates") == 1, F.col("best.listed")).alias("suggestion")
    )


def clearing_by_trade(clearing: DataFrame, key: str = "trade_id") -> DataFrame:
    """One row per trade id of the feed: record count and, for a single record, its terms."""
    return (
        clearing.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.first("symbol").alias("c_symbol"),
            F.first("side").alias("c_side"),
            F.first("quantity").alias("c_quantity"),
            F.first("price").alias("c_price"),
        )
    )


def reconcile(
    trades: DataFrame,
    clearing: DataFrame,
    price_tolerance: Decimal | float | str = 0,
    key: str = "trade_id",
) -> DataFrame:
    """Classify every trade id of ``trades`` or ``clearing``.

    Output keeps our side's columns (trade_date, symbol, side, quantity, price,
    desk, notional; NULL for ``MISSING_IN_TRADES``) and adds
    ``clearing_quantity`` and ``clearing_price`` from the single record (NULL
    when there are none or several) and ``status``.
    """
    tolerance = F.lit(Decimal(str(price_tolerance))).cast(T.DecimalType(19, 6))
    ours = trades.select(
        F.col(key).alias("_our_key"),
        utc_date("executed_at").alias("trade_date"),
        "symbol",
        "side",
        "quantity",
        "price",
        "desk",
        "notional",
        F.lit(True).alias("_ours"),
    )
    theirs = clearing_by_trade(clearing, key)
    paired = ours.join(theirs, ours["_our_key"] == theirs[key], "full")
    single = F.col("records") == 1
    price_break = (
        F.when(F.col("price").isNull() & F.col("c_price").isNull(), F.lit(False))
        .when(F.col("price").isNull() | F.col("c_price").isNull(), F.lit(True))
        .otherwise(F.abs(F.col("price") - F.col("c_price")) > tolerance)
    )
    status = (
        F.when(F.col("records").isNull(), F.lit("MISSING_IN_CLEARING"))
        .when(F.col("_ours").isNull(), F.lit("MISSING_IN_TRADES"))
        .when(F.col("records") > 1, F.lit("DUPLICATE_IN_CLEARING"))
        .when(_differs(F.col("symbol"), F.col("c_symbol")) | _differs(F.col("side"), F.col("c_side")), F.lit("TERMS_BREAK"))
        .when(_differs(F.col("quantity"), F.col("c_quantity")), F.lit("QUANTITY_BREAK"))
        .when(price_break, F.lit("PRICE_BREAK"))
        .otherwise(F.lit("MATCHED"))
    )
    return paired.select(
        F.coalesce(F.col("_our_key"), F.col(key)).alias(key),
        "trade_date",
        "symbol",
        "side",
        "quantity",
        "price",
        "desk",
        "notional",
        F.when(single, F.col("c_quantity")).alias("clearing_quantity"),
        F.when(single, F.col("c_price")).alias("clearing_price"),
        status.alias("status"),
    )


def desk_summary(reconciled: DataFrame) -> DataFrame:
    """Per trade date and desk: trades, buy and sell notional, and breaks.

    Rows found only in the feed have NULL date and desk and form that group.
    """
    money = T.DecimalType(38, 10)

    def side_notional(side: str) -> Column:
        total = F.sum(F.when(F.col("side") == side, F.col("notional"))).cast(money)
        return F.coalesce(total, F.lit(0).cast(money))

    return reconciled.groupBy("trade_date", "desk").agg(
        F.count_if(F.col("status") != "MISSING_IN_TRADES").alias("trade_count"),
        side_notional("BUY").alias("buy_notional"),
        side_notional("SELL").alias("sell_notional"),
        F.count_if(F.col("status") != "MATCHED").alias("break_count"),
    )


def break_counts(reconciled: DataFrame) -> DataFrame:
    """(trade_date, status, trades) for monitoring."""
    return reconciled.groupBy("trade_date", "status").agg(F.count(F.lit(1)).alias("trades"))


def breaks_by_member(reconciled: DataFrame, clearing: DataFrame, key: str = "trade_id") -> DataFrame:
    """Per clearing member and reconciliation status: feed records and distinct trades.

    Each feed record (NULL trade ids ignored) takes the status of its trade id,
    so duplicated or mismatched records show which member reported them.
    """
    status = reconciled.select(key, "status")
    records = clearing.where(F.col(key).isNotNull()).select(key, "clearing_member")
    return (
        records.join(status, key)
        .groupBy("clearing_member", "status")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(key).alias("trades"))
    )
