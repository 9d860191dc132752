"""One business day's batch: ingest, transform, load, reconcile, report.

The steps run in dependency order, each only after its predecessor
succeeded. Every step gets one run-log row; a step below a failure is not
started and is logged as ``Failed`` with attempt 0 and ``upstream failed``.
Spark already retries failed tasks, so a step is retried only for errors that
may be transient; a batch the curated constraints refuse fails at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradelake.plans.batch import (
    ContractViolation,
    Lake,
    ingest,
    load_gold,
    publish,
    read_staging,
    reconcile_day,
    report_day,
    stage,
    transform,
)
from tradelake.sources.snapshots import SnapshotStore

STEPS = ["ingest", "transform", "load", "reconcile", "report"]
RUN_LOG_SCHEMA = "run_date date, step string, status string, attempt int, error_message string, logged_at timestamp"
NOT_RETRIED = (ContractViolation, ValueError)


def _run_step(action: Callable[[], object], retries: int) -> tuple[str, int, str | None]:
    attempt = 0
    while True:
        attempt += 1
        try:
            action()
            return "Succeeded", attempt, None
        except NOT_RETRIED as err:
            return "Failed", attempt, f"{type(err).__name__}: {err}"
        except Exception as err:
            if attempt > retries:
                return "Failed", attempt, f"{type(err).__name__}: {err}"


def daily_run(
    spark: SparkSession,
    landing_root: str,
    lake: Lake,
    curated: DataFrame,
    clearing: DataFrame,
    run_at: dt.datetime,
    batch_id: str,
    retries: int = 1,
    arrival_folders: bool = False,
) -> DataFrame:
    """Run the day's five steps and return their run-log rows (also appended to ``lake.run_log``).

    ``load`` writes gold and then publishes the staged batch to the curated
    snapshot store (starting from ``curated``); ``reconcile`` and ``report``
    write the reconciliation and desk summary of the run date.
    """
    run_date = run_at.date()
    store = SnapshotStore(spark, lake.curated)

    def load():
        load_gold(spark, lake)
        stage(spark, lake)
        publish(read_staging(spark, lake), store, batch_id, run_at, initial=curated, buckets=lake.buckets)

    actions = {
        "ingest": lambda: ingest(spark, landing_root, lake, run_at, arrival_folders),
        "transform": lambda: transform(spark, lake, batch_id),
        "load": load,
        "reconcile": lambda: reconcile_day(spark, lake, clearing, run_date),
        "report": lambda: report_day(spark, lake, run_date),
    }
    rows: list[tuple] = []
    for step in STEPS:
        blocked = any(status != "Succeeded" for _, _, status, *_ in rows)
        outcome = ("Failed", 0, "upstream failed") if blocked else _run_step(actions[step], retries)
        rows.append((run_date, step, *outcome, dt.datetime.now(dt.timezone.utc)))
        # Logged as the step ends, so a run that dies leaves the rows of what it did.
        spark.createDataFrame(rows[-1:], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(lake.run_log)
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA).select("step", "status", "attempt", "error_message")
