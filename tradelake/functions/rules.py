"""Validation rules for typed trade rows.

A rule set is an ordered mapping from a rule name to a predicate that holds
for a good row. A predicate that evaluates to NULL (a value needed by the rule
is missing) counts as failed, so every row is either valid or quarantined and
none is lost between the two.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the trade rules in reporting order; each is the reason recorded when a row breaks it.
TRADE_RULE_NAMES = [
    "missing_trade_id",
    "missing_executed_at",
    "quantity_not_positive",
    "price_not_positive",
    "side_not_buy_sell",
]


def trade_rules() -> dict[str, Column]:
    """The trade rules: id and time present, positive quantity and price, side BUY or SELL."""
    return {
        "missing_trade_id": F.col("trade_id").isNotNull(),
        "missing_executed_at": F.col("executed_at").isNotNull(),
        "quantity_not_positive": F.col("quantity") > 0,
        "price_not_positive": F.col("price") > 0,
        "side_not_buy_sell": F.col("side").isin("BUY", "SELL"),
    }


def rule_passes(predicate: Column) -> Column:
    """True only when the predicate is decided and true."""
    return F.coalesce(predicate, F.lit(False))


def all_rules_pass(rules: Mapping[str, Column] | None = None, null_policy: str = "quarantine") -> Column:
    """Predicate for a valid row.

    ``null_policy="quarantine"`` treats an undecidable rule as failed. ``"drop"``
    keeps plain three-valued logic, under which a row whose only problem is a
    NULL rule input is neither valid nor rejected.
    """
    if null_policy not in ("quarantine", "drop"):
        raise ValueError(f"unknown null_policy {null_policy!r}")
    rules = trade_rules() if rules is None else rules
    result = None
    for predicate in rules.values():
        term = rule_passes(predicate) if null_policy == "quarantine" else predicate
        result = term if result is None else (result & term)
    return result if result is not None else F.lit(True)


def failed_rules(rules: Mapping[str, Column] | None = None) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    rules = trade_rules() if rules is None else rules
    flagged = [F.when(~rule_passes(predicate), F.lit(name)) for name, predicate in rules.items()]
    return F.array_compact(F.array(*flagged))
