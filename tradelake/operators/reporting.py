"""Rollups and reporting measures over silver, gold and the curated table.

All measures keep exact decimals. Groups on NULL keys (a NULL desk, a NULL
symbol) are groups of their own. Aggregations are plain ``groupBy`` with
partial aggregation before the shuffle, so a heavy symbol sends one partial
row per map task, never its raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.dates import as_date, between_instants, day_bounds, utc_date
from tradelake.schemas import GOLD_COLUMNS

def daily_rollup(silver: DataFrame, *more: Column) -> DataFrame:
    """Gold: per UTC trade date, symbol, desk and side.

    trade_count, total_quantity decimal(28,4), total_notional decimal(38,10)
    (sum of the exact notional) and avg_price decimal(22,10), the plain mean
    of price rounded half up. Sells are not netted against buys. ``more`` are
    further aggregates to add.
    """
    return (
        silver.groupBy(utc_date("executed_at").alias("trade_date"), "symbol", "desk", "side")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("notional").alias("total_notional"),
            F.avg("price").alias("avg_price"),
            *more,
        )
    )


def on_date(trades: DataFrame, day: dt.date | str, ts_column: str = "executed_at") -> DataFrame:
    """Rows executed on one UTC calendar day, as a timestamp range the scan can prune on."""
    start, end = day_bounds(day)
    return trades.where(between_instants(ts_column, start, end))


def by_notional(summary: DataFrame) -> DataFrame:
    """Largest total_notional first, then symbol, desk, side ascending with NULLs first."""
    return summary.orderBy(
        F.col("total_notional").desc_nulls_last(),
        F.col("symbol").asc_nulls_first(),
        F.col("desk").asc_nulls_first(),
        F.col("side").asc_nulls_first(),
    )


def daily_summary(curated: DataFrame, day: dt.date | str) -> DataFrame:
    """Curated trades of one UTC date by symbol, desk and side, largest notional first.

    Sums the stored 6-place notional; avg_price is the plain mean of price
    rounded half up to 6 places.
    """
    summary = (
        on_date(curated, day)
        .groupBy("symbol", "desk", "side")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("notional").alias("total_notional"),
            # One half-up rounding of the exact mean (the quotient carries 16 places), not avg's 10 then 6.
            F.round(F.sum("price") / F.count(F.lit(1)).cast(T.DecimalType(20, 0)), 6)
            .cast(T.DecimalType(22, 6))
            .alias("avg_price"),
        )
    )
    return by_notional(summary)


def layer_counts(layers: dict[str, DataFrame | int]) -> DataFrame:
    """(layer, rows) for named layers, in the given order.

    Values may be DataFrames (counted here, each by one aggregate) or counts
    already observed while writing.
    """
    spark = None
    parts: list[DataFrame] = []
    for name, layer in layers.items():
        if isinstance(layer, DataFrame):
            spark = layer.sparkSession
            parts.append(layer.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows"))
    if spark is None:
        raise ValueError("layer_counts needs at least one DataFrame layer")
    fixed = [(name, int(n)) for name, n in layers.items() if not isinstance(n, DataFrame)]
    if fixed:
        parts.append(spark.createDataFrame(fixed, "layer string, rows bigint"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Reporting model: a daily fact table and date, symbol, desk and side dimensions.


def dim_calendar(gold: DataFrame) -> DataFrame:
    """Every date from the first to the last gold trade date, with calendar attributes.

    The span is generated from the min and max dates by ``sequence``, so its size
    is bounded by the calendar, not by the data; trading days are marked by a
    join with the distinct gold dates.
    """
    bounds = gold.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    traded = gold.select(F.col("trade_date").alias("date")).distinct().withColumn("has_trades", F.lit(True))
    return (
        days.join(traded, "date", "left")
        .select(
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day_of_month"),
            ((F.dayofweek("date") + 5) % 7 + 1).alias("day_of_week"),
            F.coalesce(F.col("has_trades"), F.lit(False)).alias("has_trades"),
        )
    )


def dim_symbol(gold: DataFrame, instruments: DataFrame) -> DataFrame:
    """Distinct gold symbols (a NULL symbol included) with instrument attributes when listed."""
    symbols = gold.select("symbol").distinct()
    attributes = instruments.select("symbol", "instrument_name", "sector", "currency")
    return symbols.join(attributes, symbols["symbol"] == attributes["symbol"], "left").select(
        symbols["symbol"], "instrument_name", "sector", "currency"
    )


def dim_desk(gold: DataFrame) -> DataFrame:
    """Distinct gold desks (NULL its own row) with their first and last trade dates."""
    return gold.groupBy("desk").agg(
        F.min("trade_date").alias("first_trade_date"), F.max("trade_date").alias("last_trade_date")
    )


def dim_side(gold: DataFrame) -> DataFrame:
    """Distinct gold sides."""
    return gold.select("side").distinct()


def star_schema(gold: DataFrame, instruments: DataFrame) -> dict[str, DataFrame]:
    """Fact table and dimensions of the reporting model, keyed by table name."""
    return {
        "fact_daily_trades": gold.select(*GOLD_COLUMNS),
        "dim_calendar": dim_calendar(gold),
        "dim_symbol": dim_symbol(gold, instruments),
        "dim_desk": dim_desk(gold),
        "dim_side": dim_side(gold),
    }


def _weighted_avg_price() -> Column:
    # avg_price x trade_count with the count as decimal(15,0) keeps all 10 places of avg_price.
    weighted = F.sum(F.col("avg_price") * F.col("trade_count").cast(T.DecimalType(15, 0)))
    return (weighted.cast(T.DoubleType()) / F.sum("trade_count").cast(T.DoubleType())).alias("avg_price")


def measures(gold: DataFrame, by: Sequence[str], filters: Column | None = None) -> DataFrame:
    """Total notional, trade count and average price of gold for a slice.

    ``by`` picks any of symbol, side and desk (and trade_date); ``filters`` is an
    optional predicate on gold. avg_price is the trade-count-weighted mean of
    gold's daily means, which is the plain mean of silver prices up to gold's
    rounding.
    """
    rows = gold if filters is None else gold.where(filters)
    return rows.groupBy(*by).agg(
        F.sum("total_notional").alias("total_notional"),
        F.sum("trade_count").alias("trade_count"),
        _weighted_avg_price(),
    )


def measures_cube(gold: DataFrame, by: Sequence[str] = ("symbol", "side", "desk")) -> DataFrame:
    """The measures for every subset of ``by``, with subtotals and a grand total.

    ``grouping_level`` is ``grouping_id()``: bit 2**(n-1-i) is set when column i
    is aggregated away, so a subtotal row is told apart from a real NULL value.
    """
    return gold.cube(*by).agg(
        F.grouping_id(*by).cast(T.IntegerType()).alias("grouping_level"),
        F.sum("total_notional").alias("total_notional"),
        F.sum("trade_count").alias("trade_count"),
        _weighted_avg_price(),
    )


def time_measures(gold: DataFrame, series: str = "symbol") -> DataFrame:
    """Per trade date and series: day notional, month- and year-to-date sums, and change from the previous date.

    Gold is first reduced to one row per (date, series), so each window runs
    over at most one row per calendar day of a series.
    """
    daily = gold.groupBy("trade_date", series).agg(F.sum("total_notional").alias("day_notional"))
    by_series = Window.partitionBy(series).orderBy("trade_date")
    to_date = Window.unboundedPreceding, Window.currentRow
    month = Window.partitionBy(series, F.year("trade_date"), F.month("trade_date")).orderBy("trade_date")
    year = Window.partitionBy(series, F.year("trade_date")).orderBy("trade_date")
    return daily.select(
        "trade_date",
        series,
        "day_notional",
        F.sum("day_notional").over(month.rowsBetween(*to_date)).alias("mtd_notional"),
        F.sum("day_notional").over(year.rowsBetween(*to_date)).alias("ytd_notional"),
        # decimal(38,10) - decimal(38,10) would be rounded to 9 places; at (37,10) the difference stays exact.
        (
            F.col("day_notional").cast(T.DecimalType(37, 10))
            - F.lag("day_notional").over(by_series).cast(T.DecimalType(37, 10))
        )
        .cast(T.DecimalType(38, 10))
        .alias("day_change"),
    )


def notional_quantiles(silver: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate notional quantiles per UTC trade date and desk.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about 1/accuracy) and merges sketches across tasks, so a large group is
    never gathered in one place.
    """
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    grouped = silver.groupBy(utc_date("executed_at").alias("trade_date"), "desk").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.percentile_approx(F.col("notional").cast(T.DoubleType()), list(quantiles), accuracy).alias("_q"),
    )
    return grouped.select("trade_date", "desk", "trade_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sector_daily_notional(enriched: DataFrame) -> DataFrame:
    """Per UTC trade date and instrument sector (NULL for unlisted symbols): counts and notional by side."""
    zero = F.lit(0).cast(T.DecimalType(38, 10))
    return enriched.groupBy(utc_date("executed_at").alias("trade_date"), "sector").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("notional").alias("total_notional"),
        F.coalesce(F.sum(F.when(F.col("side") == "BUY", F.col("notional"))), zero).alias("buy_notional"),
        F.coalesce(F.sum(F.when(F.col("side") == "SELL", F.col("notional"))), zero).alias("sell_notional"),
    )


def gold_between(gold: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Gold rows with ``start <= trade_date <= end``."""
    return gold.where(F.col("trade_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def net_positions(silver: DataFrame) -> DataFrame:
    """Per UTC trade date, desk and symbol: bought, sold and net quantity, and net notional (buys minus sells)."""
    buy = F.col("side") == "BUY"
    qty = T.DecimalType(28, 4)
    return silver.groupBy(utc_date("executed_at").alias("trade_date"), "desk", "symbol").agg(
        F.coalesce(F.sum(F.when(buy, F.col("quantity"))), F.lit(0).cast(qty)).alias("bought_quantity"),
        F.coalesce(F.sum(F.when(~buy, F.col("quantity"))), F.lit(0).cast(qty)).alias("sold_quantity"),
        F.sum(F.when(buy, F.col("quantity")).otherwise(-F.col("quantity"))).alias("net_quantity"),
        F.sum(F.when(buy, F.col("notional")).otherwise(-F.col("notional"))).alias("net_notional"),
        F.count(F.lit(1)).alias("trade_count"),
    )


# Size of a summary: ranks are right to within about half a per cent, however many are combined.
SUMMARY_SIZE = 800


def notional_summaries(silver: DataFrame) -> DataFrame:
    """Per gold group its trade count and a summary of its trades' notionals that can be combined with others."""
    return silver.groupBy(utc_date("executed_at").alias("trade_date"), "symbol", "desk", "side").agg(
        F.count(F.lit(1)).alias("trade_count"), F.kll_sketch_agg_double(F.col("notional").cast("double"), SUMMARY_SIZE).alias("notionals")
    )


def summarized_quantiles(summaries: DataFrame, by: Sequence[str], ranks: Sequence[float] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Trade count and quantiles of notional (``p50`` and so on) for a slice of gold, from ``notional_summaries`` alone."""
    slices = summaries.groupBy(*by).agg(F.sum("trade_count").alias("trade_count"), F.kll_merge_agg_double("notionals", SUMMARY_SIZE).alias("notionals"))
    quantiles = [F.kll_sketch_get_quantile_double("notionals", F.lit(rank)).alias(f"p{rank * 100:g}") for rank in ranks]
    return slices.select(*by, "trade_count", *quantiles)
