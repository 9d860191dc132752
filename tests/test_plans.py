import os

import pytest

from conftest import explained
from tradelake import jobs
from tradelake.plans import daily

LAZY_JOBS = [
    "normalize_trades", "valid_trades", "quarantine_trades", "trade_notional", "latest_version", "daily_rollup",
    "conform_curated", "contract_violations", "merge_updates", "merge_inserts", "merge_outcome_counts",
    "curated_change_feed", "trades_on_date", "daily_summary", "enrich_instruments", "unmatched_symbols",
    "sector_daily_notional", "reconcile_curated_clearing", "reconciliation_break_counts", "dim_calendar",
    "dim_symbol", "dim_desk", "dim_side", "sliced_measures", "sliced_measures_subtotals", "time_intelligence",
    "notional_quantiles_by_desk", "landing_file_manifest", "late_landings", "amendment_audit",
    "version_tie_report", "approx_distinct_trades_by_landing_day", "validate_job_definitions",
    "duplicate_job_names", "run_history", "latest_run_per_job", "job_run_stats", "desk_net_position",
    "lot_size_exceptions", "clearing_lag", "layer_counts", "breaks_by_clearing_member", "quarantine_rate_by_landing_day",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation_in_plans(spark, data_root, name):
    plan = explained(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")), "simple")
    assert "Python" not in plan and "ArrowEval" not in plan


def test_steps_retry_transient_errors_but_not_refusals():
    calls = {"n": 0}

    def flaky():
        calls["n"] += 1
        if calls["n"] == 1:
            raise OSError("executor lost")

    assert daily._run_step(flaky, retries=1) == ("Succeeded", 2, None)

    def refused():
        raise daily.ContractViolation("bad batch")

    status, attempt, message = daily._run_step(refused, retries=3)
    assert (status, attempt) == ("Failed", 1) and "bad batch" in message

    def broken():
        raise OSError("disk gone")

    assert daily._run_step(broken, retries=2)[:2] == ("Failed", 3)


def test_command_line_batch_and_stream(spark, tmp_path, capsys):
    import json

    from conftest import write_lines
    from tradelake.__main__ import main

    # made-up landed lines for the test
    lines = [
        '{"trade_id": "A", "version": 1, "symbol": "S", "side": "BUY", "quantity": 1, "price": 2, '
        '"executed_at": "2026-07-01T10:00:00Z", "desk": "EQ"}',
        '{"trade_id": "B", "version": 1, "side": "HOLD"}',
    ]
    landing = str(tmp_path / "landing")
    write_lines(landing, "landing/trades/2026-07-01/a.jsonl", lines, 1782900000)
    assert main(["batch", "--landing", landing, "--lake", str(tmp_path / "lake"), "--batch-id", "b1"]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["rows"] == {"bronze": 2, "silver": 1, "quarantine": 1, "gold": 1}
    out = str(tmp_path / "stream")
    main(["stream", "ingest", "--landing", landing, "--out", out, "--checkpoint", str(tmp_path / "ck")])
    assert spark.read.parquet(f"{out}/bronze").count() == 2
    seed = str(tmp_path / "seed")
    spark.createDataFrame(
        [("Z", 1, "S", "BUY", 1, 1, 1, "2026-06-01 00:00:00", "EQ", "2024-01-01 00:00:00")],
        "trade_id string, version int, symbol string, side string, quantity int, price int, notional int, "
        "executed_at string, desk string, updated_at string",
    ).selectExpr(
        "trade_id", "version", "symbol", "side", "cast(quantity as decimal(18,4)) quantity",
        "cast(price as decimal(18,6)) price", "cast(notional as decimal(28,6)) notional",
        "cast(executed_at as timestamp) executed_at", "desk", "cast(updated_at as timestamp) updated_at",
    ).write.parquet(seed)
    args = ["publish", "--lake", str(tmp_path / "lake"), "--batch-id", "b1", "--curated", seed, "--now", "2026-08-15T00:00:00Z"]
    assert main(args) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["curated_rows"] == 2
    assert main(args) == 0
    again = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert again["curated_rows"] == 2 and again["snapshot"] == first["snapshot"]
