"""Job run logs held as tables: history, latest run, per-job statistics, failure impact.

Jobs are identified by their lower-cased name, so runs logged under another
spelling of a job still count for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.graph import impacted_by_each, schedule
from tradelake.operators.refine import latest

RUN_COLUMNS = ["run_id", "job_name", "status", "attempt", "started_at", "completed_at", "error_message"]


def run_history(runs: DataFrame) -> DataFrame:
    """Every run, newest start first, runs that never started last, ties by run_id."""
    return runs.select(*RUN_COLUMNS).orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").asc_nulls_last())


def latest_runs(runs: DataFrame) -> DataFrame:
    """Each job's most recent run: latest start (unstarted last), then latest completion, then highest run_id."""
    keyed = runs.withColumn("_job", F.lower("job_name"))
    chosen = latest(keyed, ("_job",), ("started_at", "completed_at", "run_id"))
    return chosen.select(
        F.col("_job").alias("job_name"), "run_id", "status", "attempt", "started_at", "completed_at"
    )


def run_stats(runs: DataFrame) -> DataFrame:
    """Per job: runs, successes, failures (blocked included), blocked runs, mean duration, last success.

    A blocked run is a ``Failed`` run with attempt 0 (never started because a
    prerequisite failed). Durations count only runs with both times and a
    completion not before the start.
    """
    duration = (F.unix_micros("completed_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    usable = F.col("started_at").isNotNull() & F.col("completed_at").isNotNull() & (
        F.col("completed_at") >= F.col("started_at")
    )
    return runs.groupBy(F.lower("job_name").alias("job_name")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "Succeeded").alias("succeeded"),
        F.count_if(F.col("status") == "Failed").alias("failed"),
        F.count_if((F.col("status") == "Failed") & (F.col("attempt") == 0)).alias("blocked"),
        F.avg(F.when(usable, duration)).alias("avg_duration_seconds"),
        F.max(F.when(F.col("status") == "Succeeded", F.col("started_at"))).alias("last_success_at"),
    )


def failed_run_impact(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(failed_job, impacted_job, hops) for each defined job whose latest run failed."""
    failed = latest_runs(runs).where(F.col("status") == "Failed").select(F.col("job_name").alias("name"))
    return impacted_by_each(nodes, failed)


def forecast_completion(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(name, start_seconds, finish_seconds) of each job in a full run that begins at second 0.

    A job takes its mean duration in ``run_stats`` (0 if it has none) and starts when the
    last of its dependencies finishes; any number of jobs run at once. Jobs on a
    dependency cycle or below one never start and are left out.
    """
    durations = run_stats(runs).select(F.col("job_name").alias("node"), F.col("avg_duration_seconds").alias("seconds"))
    planned = schedule(nodes, durations)
    return planned.select(F.col("node").alias("name"), F.col("start").alias("start_seconds"), F.col("finish").alias("finish_seconds"))


def _islands(rows: DataFrame, gap_minutes: int, within: list[str]) -> DataFrame:
    """``rows`` with the number of their island in each group: one ends where none begins for the gap after its latest end."""
    order = Window.partitionBy(*within).orderBy("began_at")
    latest_end = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("began_at") >= latest_end + F.expr(f"interval {gap_minutes} minutes"), F.lit(True))
    return rows.withColumn("opens", opens.cast("int")).withColumn("island", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("opens")


def whole_runs(log: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """(began_at, ended_at, runs, jobs, failed): the job runs grouped into whole runs of the scheduler.

    A whole run ends when nothing began for ``gap_minutes`` after the last of its jobs ended. A
    job run that never started counts at its completion; one without either is left out. One
    that is not complete, or completes before its start, ends when it began.

    Job runs are first grouped within each hour, which leaves a few groups per hour; only
    these are put in one order over all time.
    """
    began = F.coalesce("started_at", "completed_at")
    timed = log.where(began.isNotNull()).select(
        began.alias("began_at"), F.greatest(began, "completed_at").alias("ended_at"), F.lower("job_name").alias("job"), (F.col("status") == "Failed").alias("failed")
    )
    hourly = _islands(timed.withColumn("hour", F.date_trunc("hour", "began_at")), gap_minutes, ["hour"])
    groups = hourly.groupBy("hour", "island").agg(F.min("began_at").alias("began_at"), F.max("ended_at").alias("ended_at"))
    whole = _islands(groups.withColumnRenamed("island", "part").withColumn("all", F.lit(0)), gap_minutes, ["all"])
    runs = hourly.withColumnRenamed("island", "part").join(whole.select("hour", "part", "island"), ["hour", "part"])
    return runs.groupBy("island").agg(
        F.min("began_at").alias("began_at"), F.max("ended_at").alias("ended_at"), F.count("*").alias("runs"), F.count_distinct("job").alias("jobs"), F.count_if("failed").alias("failed")
    ).drop("island")
