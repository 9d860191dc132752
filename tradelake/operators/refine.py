"""Bronze to silver: type, validate, quarantine, keep the latest version, price.

Order matters and is deliberate:

1. Casting precedes validation, so a quantity that rounds to zero at four
   places (``0.00004``) fails the positive-quantity rule.
2. Validation precedes deduplication, so an invalid higher version leaves the
   highest valid version in silver.
3. Invalid rows are split off before the shuffle on ``trade_id``, so rows with
   a NULL id never reach it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.parsing import parse_decimal, parse_instant, parse_int
from tradelake.functions.rules import all_rules_pass, failed_rules
from tradelake.schemas import (
    CURATED_COLUMNS,
    CURATED_MAX_LENGTH,
    CURATED_NOT_NULL,
    SILVER_COLUMNS,
    TIE_ORDER,
    TRADE_FIELDS,
)

LINEAGE_COLUMNS = ("source_file", "landed_at")


def typed_fields() -> list[Column]:
    """The eight trade fields, typed from their landed text."""
    return [
        F.col("trade_id"),
        parse_int("version").alias("version"),
        F.col("symbol"),
        F.upper("side").alias("side"),
        parse_decimal("quantity", 18, 4).alias("quantity"),
        parse_decimal("price", 18, 6).alias("price"),
        parse_instant("executed_at").alias("executed_at"),
        F.col("desk"),
    ]


def normalize(landed: DataFrame, keep: Sequence[str] = LINEAGE_COLUMNS, fields: Sequence[Column] | None = None) -> DataFrame:
    """Type the eight landed text fields; columns named in ``keep`` are copied when present.

    ``version`` becomes an int only for whole-number text; ``quantity`` and
    ``price`` are rounded half up to 4 and 6 places; ``executed_at`` is the UTC
    instant of an ISO-8601 time with offset; ``side`` is upper-cased but not
    trimmed. Anything unreadable becomes NULL. A job that types many small batches builds
    ``typed_fields`` once and passes them as ``fields``.
    """
    typed = typed_fields() if fields is None else fields
    return landed.select(*typed, *[c for c in keep if c in landed.columns and c not in TRADE_FIELDS])


def valid(typed: DataFrame, rules: Mapping[str, Column] | None = None, null_policy: str = "quarantine") -> DataFrame:
    """Rows that pass every rule. Nothing is deduplicated."""
    return typed.where(all_rules_pass(rules, null_policy))


def rejection(rules: Mapping[str, Column] | None = None, null_policy: str = "quarantine") -> tuple[Column, Column]:
    """Whether a typed row fails some rule, and the names of the rules it breaks."""
    return ~all_rules_pass(rules, null_policy), failed_rules(rules)


def rejected(
    typed: DataFrame,
    rules: Mapping[str, Column] | None = None,
    null_policy: str = "quarantine",
    reasons: str = "reasons",
    test: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Rows that fail some rule, with the names of the rules they break.

    With ``null_policy="quarantine"`` (the default) valid and rejected rows
    partition the input. ``"drop"`` reproduces plain three-valued filtering,
    where a row whose only fault is a NULL rule input lands in neither output. A job that
    checks many small batches builds ``rejection`` once and passes it as ``test``.
    """
    condition, broken = rejection(rules, null_policy) if test is None else test
    return typed.where(condition).withColumn(reasons, broken)


def with_notional(trades: DataFrame) -> DataFrame:
    """Exact notional, quantity times price, unrounded: decimal(18,4) x decimal(18,6) is decimal(37,10)."""
    return trades.withColumn("notional", F.col("quantity") * F.col("price"))


def tie_order(columns: Sequence[str] = TIE_ORDER) -> list[Column]:
    """Highest first, NULLs last, column by column."""
    return [F.col(c).desc_nulls_last() for c in columns]


def latest(
    rows: DataFrame, keys: Sequence[str] = ("trade_id",), order: Sequence[str] = TIE_ORDER, rank: str = "_rank"
) -> DataFrame:
    """One row per key: the first in ``order`` (descending, NULLs last).

    Keys compare byte for byte. Spark plans the rank filter with a group limit
    on both sides of the shuffle, so at most one row per key and map task is
    shuffled even when one key has very many rows.
    """
    window = Window.partitionBy(*keys).orderBy(*tie_order(order))
    return rows.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def refine(
    typed: DataFrame, rules: Mapping[str, Column] | None = None, null_policy: str = "quarantine"
) -> tuple[DataFrame, DataFrame]:
    """Silver and quarantine from typed rows.

    Silver: the latest valid row of each trade with its notional, in the silver
    column order. Quarantine: every rejected row with its reasons, repeats kept.
    """
    silver = with_notional(latest(valid(typed, rules, null_policy))).select(*SILVER_COLUMNS)
    return silver, rejected(typed, rules, null_policy)


def conform(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Narrow silver to the nine curated columns and their stored types.

    Notional is rounded half up to 6 places (NULL if it does not fit
    decimal(28,6)); ``executed_at`` is truncated, never rounded, to whole
    milliseconds, so a trade cannot move to the next day. Columns named in ``keep``
    follow unchanged.
    """
    return silver.select(
        *[
            F.col("notional").try_cast("decimal(28,6)").alias("notional")
            if c == "notional"
            else F.date_trunc("millisecond", F.col("executed_at")).alias("executed_at")
            if c == "executed_at"
            else F.col(c)
            for c in CURATED_COLUMNS
        ],
        *keep,
    )


def violations(
    staged: DataFrame,
    not_null: Sequence[str] = CURATED_NOT_NULL,
    max_length: Mapping[str, int] = CURATED_MAX_LENGTH,
    key: str = "trade_id",
    unique_key: bool = False,
) -> DataFrame:
    """(key, column, rule) for each constraint a staged row breaks.

    Rules: ``not_null`` for the required columns, ``too_long`` for texts longer
    than their maximum in characters, and with ``unique_key`` (for a target
    table; a staged batch has no key) ``duplicate_key`` for a key held by
    several rows. Empty means the batch may be published. Only violating rows
    are deduplicated, so the shuffle is as small as the problem.
    """
    checks = [
        F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column"), F.lit("not_null").alias("rule")))
        for c in not_null
    ] + [
        F.when(F.length(F.col(c)) > n, F.struct(F.lit(c).alias("column"), F.lit("too_long").alias("rule")))
        for c, n in max_length.items()
    ]
    broken = F.array_compact(F.array(*checks))
    found = (
        staged.where(F.size(broken) > 0)
        .select(F.col(key), F.explode(broken).alias("v"))
        .select(key, "v.column", "v.rule")
        .dropDuplicates()
    )
    if not unique_key:
        return found
    repeated = (
        staged.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(key, F.lit(key).alias("column"), F.lit("duplicate_key").alias("rule"))
    )
    return found.unionByName(repeated)
