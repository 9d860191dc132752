"""Column expressions: parsing of landed text, trade rules and UTC dates."""

from tradelake.functions.dates import between_instants, day_bounds, utc_date
from tradelake.functions.parsing import parse_decimal, parse_instant, parse_int
from tradelake.functions.rules import TRADE_RULE_NAMES, all_rules_pass, trade_rules, failed_rules, rule_passes

__all__ = [
    "TRADE_RULE_NAMES",
    "all_rules_pass",
    "between_instants",
    "day_bounds",
    "failed_rules",
    "parse_decimal",
    "parse_instant",
    "parse_int",
    "rule_passes",
    "trade_rules",
    "utc_date",
]
