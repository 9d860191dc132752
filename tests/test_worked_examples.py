"""Reports over a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tradelake.operators import monitoring, reconcile, refine, reporting
from tradelake.schemas import CORRUPT_COLUMN
from tradelake.sources.tables import write_partitioned

TRADE = "trade_id string, version int, symbol string, side string, quantity decimal(18,4), price decimal(18,6), executed_at timestamp, desk string"


def at(day, hour=10, minute=0):
    return dt.datetime(2026, 7, day, hour, minute)


def day(number):
    return dt.date(2026, 7, number)


def rows(df):
    return {tuple(r) for r in df.collect()}


def trade(name, version=1, symbol="S1", side="BUY", quantity=1, price=1, when=None, desk="EQ"):
    return name, version, symbol, side, Decimal(quantity), Decimal(price), when or at(1), desk


@pytest.fixture(scope="module")
def landed(spark):
    """Valid rows of three trades: A is amended, late and ambiguous, B lands twice after midnight, C skips a version."""
    return spark.createDataFrame(
        [
            (*trade("A", 1, price=10), at(1, 18)),
            (*trade("A", 2, price=12, when=at(2)), at(3, 18)),
            (*trade("A", 2, price=11, when=at(2)), at(3, 18)),
            (*trade("B", 1, price=5, when=at(1, 23, 59)), at(2, 0, 1)),
            (*trade("B", 1, price=5, when=at(1, 23, 59)), at(2, 0, 1)),
            (*trade("C", 1, price=7), at(1, 18)),
            (*trade("C", 1, price=8), at(1, 18)),
            (*trade("C", 3, price=7), at(1, 18)),
        ],
        f"{TRADE}, landed_at timestamp",
    )


def test_lateness_counts_calendar_days(landed):
    assert rows(monitoring.late_landings(landed)) == {(0, 4, 2, 1), (1, 4, 2, 2)}


def test_amendments_compare_first_and_latest_version(landed):
    assert rows(monitoring.amendment_audit(landed)) == {("A", 2, 1, 2, 10, 12, 2, True), ("C", 2, 1, 3, 8, 7, -1, False)}


def test_only_ties_of_the_highest_version_are_reported(landed):
    assert rows(monitoring.version_ties(landed)) == {("A", 2, 2, 2)}


@pytest.fixture(scope="module")
def typed(spark):
    """Two files: one with two good lines, a free trade and a line that is no JSON, and one with a good line."""
    lines = [
        (*trade("A"), "f1", at(1, 18), None),
        (*trade("A", 2), "f1", at(1, 18), None),
        (*trade("B", price=0), "f1", at(1, 18), None),
        (*[None] * 8, "f1", at(1, 18), "no json"),
        (*trade("C"), "f2", at(2, 18), None),
    ]
    return spark.createDataFrame(lines, f"{TRADE}, source_file string, landed_at timestamp, {CORRUPT_COLUMN} string")


def test_every_line_of_a_file_is_valid_or_quarantined(typed):
    assert rows(monitoring.landing_manifest(typed)) == {("f1", at(1, 18), 4, 1, 2, 2, 2), ("f2", at(2, 18), 1, 0, 1, 0, 1)}
    assert rows(monitoring.quarantine_rate(typed)) == {(day(1), 4, 2, 2, 0.5), (day(2), 1, 1, 0, 0.0)}


def test_a_line_counts_for_every_rule_it_breaks(typed):
    assert rows(monitoring.quarantine_reason_counts(refine.rejected(typed))) == {
        (day(1), "missing_trade_id", 1),
        (day(1), "missing_executed_at", 1),
        (day(1), "quantity_not_positive", 1),
        (day(1), "price_not_positive", 2),
        (day(1), "side_not_buy_sell", 1),
    }


@pytest.fixture(scope="module")
def silver(spark):
    """Five trades: two in a listed symbol, two in its lower-case spelling, which is not listed, and one without symbol."""
    return refine.with_notional(
        spark.createDataFrame(
            [
                trade("A", quantity=10, price=2),
                trade("B", side="SELL", quantity=4, price=3),
                trade("C", symbol="s1", quantity=5, when=at(2)),
                trade("D", symbol="s1", quantity=5, when=at(4), desk=None),
                trade("E", symbol=None, side="SELL", desk="FX"),
            ],
            TRADE,
        )
    )


@pytest.fixture(scope="module")
def instruments(spark):
    listed = [("S1", "First", "Tech", "EUR", 5), ("S2", "Second", "Energy", "USD", 1)]
    return spark.createDataFrame(listed, "symbol string, instrument_name string, sector string, currency string, lot_size int")


def test_symbols_match_instruments_exactly(silver, instruments):
    assert rows(reconcile.unmatched_symbols(silver, instruments)) == {("s1", 2, day(2), day(4))}
    assert rows(reconcile.lot_size_exceptions(silver, instruments)) == {("B", day(1), "S1", "EQ", 4, 5)}


def test_notional_by_sector_keeps_unlisted_symbols(silver, instruments):
    assert rows(reporting.sector_daily_notional(reconcile.enrich(silver, instruments))) == {
        (day(1), "Tech", 2, 32, 20, 12),
        (day(1), None, 1, 1, 0, 1),
        (day(2), None, 1, 5, 5, 0),
        (day(4), None, 1, 5, 5, 0),
    }


def test_net_positions_subtract_sales(silver):
    assert rows(reporting.net_positions(silver)) == {
        (day(1), "EQ", "S1", 10, 4, 6, 8, 2),
        (day(1), "FX", None, 0, 1, -1, -1, 1),
        (day(2), "EQ", "s1", 5, 0, 5, 5, 1),
        (day(4), None, "s1", 5, 0, 5, 5, 1),
    }


@pytest.fixture(scope="module")
def clearing(spark):
    """A agrees, B is reported by two members, C has another quantity, X is unknown, one record has no trade id."""
    return spark.createDataFrame(
        [
            ("A", "M1", day(1), at(1, 20), "S1", "BUY", Decimal(10), Decimal(2)),
            ("B", "M1", day(1), at(3), "S1", "SELL", Decimal(4), Decimal(3)),
            ("B", "M2", day(1), at(3), "S1", "SELL", Decimal(4), Decimal(3)),
            ("C", "M1", day(2), at(2, 20), "s1", "BUY", Decimal(6), Decimal(1)),
            ("X", "M2", day(1), at(2), "S1", "BUY", Decimal(1), Decimal(1)),
            (None, "M2", day(1), at(2), "S1", "BUY", Decimal(1), Decimal(1)),
        ],
        "trade_id string, clearing_member string, trade_date date, cleared_at timestamp, symbol string, side string, quantity decimal(18,4), price decimal(18,6)",
    )


def test_clearing_lag_by_member(clearing):
    assert rows(reconcile.clearing_lag(clearing)) == {("M1", 0, 2, 2), ("M1", 2, 1, 1), ("M2", 2, 1, 1), ("M2", 1, 2, 1)}


def test_breaks_by_date_and_by_member(silver, clearing):
    compared = reconcile.reconcile(silver, clearing)
    assert rows(reconcile.break_counts(compared)) == {
        (day(1), "MATCHED", 1),
        (day(1), "DUPLICATE_IN_CLEARING", 1),
        (day(1), "MISSING_IN_CLEARING", 1),
        (day(2), "QUANTITY_BREAK", 1),
        (day(4), "MISSING_IN_CLEARING", 1),
        (None, "MISSING_IN_TRADES", 1),
    }
    assert rows(reconcile.breaks_by_member(compared, clearing)) == {
        ("M1", "MATCHED", 1, 1),
        ("M1", "DUPLICATE_IN_CLEARING", 1, 1),
        ("M2", "DUPLICATE_IN_CLEARING", 1, 1),
        ("M1", "QUANTITY_BREAK", 1, 1),
        ("M2", "MISSING_IN_TRADES", 1, 1),
    }


def test_layers_are_counted_or_taken_as_counted(silver, clearing):
    assert rows(reporting.layer_counts({"silver": silver, "bronze": 9, "clearing": clearing})) == {("silver", 5), ("bronze", 9), ("clearing", 6)}
