import datetime as dt
from decimal import Decimal

from tradelake import jobs
from tradelake.operators import history
from tradelake.operators.refine import conform, with_notional

ROWS = "trade_id string, version int, symbol string, side string, quantity decimal(18,4), price decimal(18,6), executed_at timestamp, desk string, landed_at timestamp"


def _at(day, hour=10):
    return dt.datetime(2026, 7, day, hour)


def _row(trade, version, price, day, landed, desk="EQ", hour=12):
    return trade, version, "KVX", "BUY", Decimal(10), Decimal(price), _at(day), desk, _at(landed, hour)


# Made-up trades: A is amended on the next day and moves to another desk, B lands late, C has an
# older version after a newer one, and D starts without a version.
TRADES = [
    _row("A", 1, 5, 1, 1), _row("A", 2, 6, 1, 2, desk=None), _row("A", 2, 7, 1, 3),
    _row("B", 1, 3, 1, 2),
    _row("C", 2, 4, 2, 2), _row("C", 1, 9, 1, 3),
    _row("D", None, 1, 2, 2), _row("D", None, 2, 2, 3), _row("D", 1, 3, 2, 4), _row("D", 2, 4, 3, 4),
]


def test_timeline_has_a_state_for_each_higher_version(spark):
    states = history.version_timeline(spark.createDataFrame(TRADES, ROWS))
    got = sorted((r.trade_id, r.known_from.day, r.known_to and r.known_to.day, r.version, int(r.price)) for r in states.collect())
    assert got == [("A", 1, 2, 1, 5), ("A", 2, None, 2, 6), ("B", 2, None, 1, 3), ("C", 2, None, 2, 4), ("D", 2, 4, None, 1), ("D", 4, None, 2, 4)]


def test_restatements_compare_first_and_present_figures(spark):
    got = {(r.trade_date.day, r.desk): tuple(map(int, r[2:])) for r in history.restatements(spark.createDataFrame(TRADES, ROWS)).collect()}
    # A's two second versions tie: the higher price wins, which is the one on desk EQ.
    assert got == {(1, "EQ"): (1, 2, 50, 100), (2, "EQ"): (2, 1, 50, 40), (3, "EQ"): (0, 1, 0, 40)}


def test_orphans_match_only_without_doubt(spark):
    silver = spark.createDataFrame([_row("T1", 1, 5, 1, 1), _row("T2", 1, 6, 1, 1), _row("T3", 1, 6, 1, 1), _row("T4", 1, 7, 1, 1), _row("T5", 1, 8, 1, 1)], ROWS)
    day = dt.date(2026, 7, 1)
    records = [(1, "t1 ", 5), (2, None, 6), (3, "X", 7), (4, "Y", 7), (5, "T5", 8), (6, "Z", 8), (7, None, None)]
    clearing = spark.createDataFrame(
        [(i, t, "KVX", "BUY", Decimal(10), p and Decimal(p), day) for i, t, p in records],
        "clearing_id bigint, trade_id string, symbol string, side string, quantity decimal(18,4), price decimal(18,6), trade_date date",
    )
    got = sorted(map(tuple, history.orphan_matches(silver, clearing).collect()))
    assert got == [(1, "t1 ", 1, "T1"), (2, None, 2, None), (3, "X", 1, None), (4, "Y", 1, None), (6, "Z", 0, None), (7, None, 0, None)]


def test_jobs_follow_a_changed_landing_table(spark, tmp_path):
    line = '{"trade_id": "%s", "version": 1, "symbol": "KVX", "side": "BUY", "quantity": 1, "price": 2, "executed_at": "2026-07-01T10:00:00Z"}'

    def land(*trades):
        rows = [("landing/a.jsonl", _at(1), line % t) for t in trades]
        spark.createDataFrame(rows, "source_file string, landed_at timestamp, line string").write.mode("append").parquet(str(tmp_path / "trade_landing.parquet"))
        return sorted(r.trade_id for r in jobs.valid_trades(spark, str(tmp_path)).collect())

    assert land("A", "B") == ["A", "B"]
    assert land("C") == ["A", "B", "C"]


def test_curated_trades_are_traced_to_the_file_that_delivered_them(spark):
    landed = spark.createDataFrame(
        [
            (*_row("A", 1, 5, 1, 2), "late.jsonl"), (*_row("A", 1, 5, 1, 1), "b.jsonl"), (*_row("A", 1, 5, 1, 1), "a.jsonl"),
            (*_row("B", 2, 5, 1, 1), "a.jsonl"), (*_row("B", 2, 6, 1, 1, desk=None), "a.jsonl"),
            (*_row("C", 1, 5, 1, 1), "a.jsonl"), (*_row("N", 1, 5, 1, 1, desk=None), "a.jsonl"),
        ],
        ROWS + ", source_file string",
    )
    held = [_row("A", 1, 5, 1, 1), _row("B", 2, 7, 1, 1), _row("C", 2, 5, 1, 1), _row("a", 1, 5, 1, 1), _row("N", 1, 5, 1, 1, desk=None)]
    curated = conform(with_notional(spark.createDataFrame(held, ROWS)))
    got = {r.trade_id: tuple(r[2:]) for r in history.trace_to_landing(curated, landed).collect()}
    assert got == {
        "A": ("TRACED", "a.jsonl", _at(1, 12), None),
        "N": ("TRACED", "a.jsonl", _at(1, 12), None),
        # Of B's two rows the dearer one counts.
        "B": ("VALUES_DIFFER", None, None, ["price", "notional", "desk"]),
        "C": ("VERSION_NOT_LANDED", None, None, None),
        "a": ("TRADE_NOT_LANDED", None, None, None),
    }
