import datetime as dt
import random

import pytest
from tradelake.operators import runs

NODES = "name string, command string, depends_on array<string>"


def nodes(spark, rows):
    return spark.createDataFrame(rows, NODES)


def test_run_history_latest_and_stats(spark):
    log = spark.createDataFrame(
        [
            ("b", "J", "Succeeded", 1, dt.datetime(2026, 7, 1, 10), dt.datetime(2026, 7, 1, 10, 0, 30), None),
            ("a", "j", "Failed", 0, None, dt.datetime(2026, 7, 2), "upstream failed"),
            ("c", "J", "Failed", 2, dt.datetime(2026, 7, 1, 10), dt.datetime(2026, 7, 1, 9), "x"),
            ("d", "K", "Running", 1, dt.datetime(2026, 7, 3), None, None),
            ("e", "K", "Pending", 0, None, None, None),
        ],
        "run_id string, job_name string, status string, attempt int, started_at timestamp, "
        "completed_at timestamp, error_message string",
    )
    assert [r["run_id"] for r in runs.run_history(log).collect()] == ["d", "b", "c", "a", "e"]
    latest = {r["job_name"]: r["run_id"] for r in runs.latest_runs(log).collect()}
    assert latest == {"j": "b", "k": "d"}
    stats = {r["job_name"]: r for r in runs.run_stats(log).collect()}
    assert (stats["j"]["runs"], stats["j"]["succeeded"], stats["j"]["failed"], stats["j"]["blocked"]) == (3, 1, 2, 1)
    assert stats["j"]["avg_duration_seconds"] == 30.0
    assert stats["k"]["avg_duration_seconds"] is None and stats["k"]["last_success_at"] is None


def test_forecast_starts_a_job_when_its_last_dependency_finishes(spark):
    g = nodes(
        spark,
        [
            ("Ingest", "x", []), ("prices", "x", None), ("load", "x", ["ingest", "ghost"]), ("LOAD", "x", ["PRICES"]),
            ("report", "x", ["load", "ingest"]), ("loop", "x", ["loop", "ingest"]), ("below", "x", ["loop"]),
        ],
    )
    start = dt.datetime(2026, 7, 1)

    def run(run_id, job, seconds):
        return run_id, job, "Succeeded", 1, start, None if seconds is None else start + dt.timedelta(seconds=seconds), None

    log = spark.createDataFrame(
        [run("1", "ingest", 10), run("2", "INGEST", 20), run("3", "prices", 40), run("4", "load", 5), run("5", "report", None), run("6", "loop", 1)],
        "run_id string, job_name string, status string, attempt int, started_at timestamp, completed_at timestamp, error_message string",
    )
    got = {r[0]: tuple(r[1:]) for r in runs.forecast_completion(log, g).collect()}
    assert got == {"ingest": (0.0, 15.0), "prices": (0.0, 40.0), "load": (40.0, 45.0), "report": (45.0, 45.0)}
