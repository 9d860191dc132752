"""Job entry points: each runs one job over a folder of input tables.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds the input tables
as ``<name>.parquet`` (``trade_landing``, ``curated_trades``, ``clearing_feed``,
``instruments``, ``job_nodes``, ``job_runs``). The archived landing lines are
first replayed as JSON Lines files into a landing folder (one arrival folder
per delivery), which is what the ingest reads, exactly as it would read the
order system's drops. Intermediate layers go to a fresh folder under the
session's checkpoint folder.

The replayed landing folder and bronze are shared by the jobs that only read
them, until the landing table's files change; jobs whose point is to write layers (ingest,
transform, load, publish) run their writes into a folder of their own.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake import session
from tradelake.operators import allocate, graph, history, merge, monitoring, reconcile, refine, reporting, runs
from tradelake.plans import batch
from tradelake.plans.daily import daily_run
from tradelake.schemas import CORRUPT_COLUMN, GOLD_COLUMNS, SILVER_COLUMNS, TRADE_FIELDS
from tradelake.sources import landing, tables
from tradelake.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)

# Run parameters: the merge clock, the reporting date and range, the lookup, the failed-job
# seeds (names ending in "000") and the batch id the writes are filed under.
MERGE_TIME = dt.datetime(2026, 8, 15, tzinfo=dt.timezone.utc)
SUMMARY_DATE = dt.date(2026, 7, 1)
GOLD_RANGE = (dt.date(2026, 7, 1), dt.date(2026, 7, 15))
LOOKUP_SYMBOL = "KVX"
LOOKUP_RANGE = (dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 7, 8, tzinfo=dt.timezone.utc))
SEED_SUFFIX = "000"
LISTED_IDS = 100
BATCH_ID = "b1"
WITHDRAWN_BATCH = "2026-07-11"

BRONZE_OUTPUT = TRADE_FIELDS + [CORRUPT_COLUMN, "source_file", "ingested_at"]
LANDING_OUTPUT = ["source_file", "landed_at"] + TRADE_FIELDS + [CORRUPT_COLUMN]
TYPED_OUTPUT = TRADE_FIELDS + ["source_file", "landed_at"]


class Workspace:
    """Input tables of one data folder and the layers derived from them in this session."""

    _open: dict[str, Workspace] = {}

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = session.configure(spark)
        self.data_dir = data_dir.rstrip("/")
        self._landed_files: list[tuple] | None = None
        self._root: str | None = None
        self._shared_lake: batch.Lake | None = None

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> Workspace:
        """The workspace of ``data_dir``, bound to the caller's session.

        Its replayed landing and bronze live on shared storage and serve later calls as
        long as the landing table has the same files.
        """
        key = data_dir.rstrip("/")
        ws = cls._open.setdefault(key, cls(spark, key))
        ws.spark = session.configure(spark)
        return ws

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def new_lake(self, label: str) -> batch.Lake:
        return batch.Lake(session.scratch_folder(self.spark, label))

    def lake_on_bronze(self, label: str) -> batch.Lake:
        """A fresh lake whose layers are built from the shared bronze."""
        return batch.Lake(session.scratch_folder(self.spark, label), bronze_path=self.lake().bronze)

    def landing_root(self) -> str:
        """The landing folder: the archived lines replayed as one JSON Lines file per source file.

        It is made when first needed, and anew when the landing table's files have changed.
        Only jobs that read the landing come here; the files are listed, not read.
        """
        listed = self.spark.read.format("binaryFile").load(f"{self.data_dir}/trade_landing.parquet")
        files = sorted(map(tuple, listed.select("path", "length", "modificationTime").collect()))
        if files != self._landed_files:
            root = session.scratch_folder(self.spark, "jobs")
            landing.land_lines(self.table("trade_landing"), f"{root}/landing")
            self._landed_files, self._root, self._shared_lake = files, root, None
        return f"{self._root}/landing"

    def lake(self) -> batch.Lake:
        """A lake whose bronze mirrors the landing folder."""
        landed = self.landing_root()
        if self._shared_lake is None:
            lake = batch.Lake(f"{self._root}/shared")
            rows = batch.ingest(self.spark, landed, lake, arrival_folders=True)
            log.info("bronze rows: %d", rows)
            self._shared_lake = lake
        return self._shared_lake

    def bronze(self) -> DataFrame:
        return batch.read_bronze(self.spark, self.lake())

    def typed(self) -> DataFrame:
        return refine.normalize(self.bronze())

    def valid_rows(self) -> DataFrame:
        return refine.valid(self.typed())

    def rejected_rows(self) -> DataFrame:
        return refine.rejected(self.typed())

    def silver(self) -> DataFrame:
        return refine.refine(self.typed())[0]

    def gold(self) -> DataFrame:
        return reporting.daily_rollup(self.silver())

    def staged(self) -> DataFrame:
        return refine.conform(self.silver())

    def curated(self) -> DataFrame:
        return self.table("curated_trades")

    def reconciled(self) -> DataFrame:
        return reconcile.reconcile(self.silver(), self.table("clearing_feed"))


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.of(spark, data_dir)


# Landing, typing and validation.


def read_landing_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with its eight trade fields as text and unparsable lines kept."""
    ws = _ws(spark, data_dir)
    return landing.read_landing(spark, ws.landing_root(), arrival_folders=True).select(*LANDING_OUTPUT)


def ingest_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace bronze with the landing folder, stamping source file and one load time."""
    ws = _ws(spark, data_dir)
    lake = ws.new_lake("ingest")
    rows = batch.ingest(spark, ws.landing_root(), lake, arrival_folders=True)
    log.info("bronze rows: %d", rows)
    return batch.read_bronze(spark, lake).select(*BRONZE_OUTPUT)


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landed rows: whole-number version, decimals rounded half up, UTC execution time, upper-cased side."""
    return _ws(spark, data_dir).typed().select(*TYPED_OUTPUT)


def valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows that pass the trade rules; nothing deduplicated."""
    return _ws(spark, data_dir).valid_rows().select(*TYPED_OUTPUT)


def quarantine_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows that break a trade rule, with the rules each breaks."""
    return _ws(spark, data_dir).rejected_rows().select(*TYPED_OUTPUT, "reasons")


def trade_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with their exact notional, quantity times price."""
    return refine.with_notional(_ws(spark, data_dir).valid_rows()).select(*TYPED_OUTPUT, "notional")


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid row per trade: highest version, ties broken by the fixed order."""
    return refine.latest(_ws(spark, data_dir).valid_rows()).select(*TYPED_OUTPUT)


def transform_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and this batch's quarantine from a freshly ingested bronze; return silver."""
    ws = _ws(spark, data_dir)
    lake = ws.lake_on_bronze("transform")
    counts = batch.transform(spark, lake, BATCH_ID)
    log.info("silver rows: %d, quarantine rows: %d", counts["silver"], counts["quarantine"])
    return batch.read_silver(spark, lake).select(*SILVER_COLUMNS)


def quarantine_batch_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine written as batch b1, rerun as b1, then as b2: b1 holds one copy, b2 another."""
    ws = _ws(spark, data_dir)
    lake = ws.new_lake("quarantine")
    rejected_rows = ws.rejected_rows()
    for batch_id in ("b1", "b1", "b2"):
        table = batch.write_quarantine(rejected_rows, lake, batch_id)
    return spark.table(table).select("batch_id", *TRADE_FIELDS, "source_file")


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per landing date and failed rule."""
    return monitoring.quarantine_reason_counts(_ws(spark, data_dir).rejected_rows())


# Gold and the batch path.


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC trade date, symbol, desk and side: counts, quantities, exact notional and mean price."""
    return _ws(spark, data_dir).gold()


def load_gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, then gold partitioned by trade date, and read gold back."""
    ws = _ws(spark, data_dir)
    lake = ws.lake_on_bronze("gold")
    batch.refine_and_load(spark, lake, BATCH_ID)
    return batch.read_gold_table(spark, lake)


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch path, landing folder to gold, writing every layer."""
    ws = _ws(spark, data_dir)
    lake = ws.new_lake("batch")
    counts = batch.run_batch(spark, ws.landing_root(), lake, BATCH_ID, arrival_folders=True)
    log.info("layer counts: %s", counts)
    return batch.read_gold_table(spark, lake)


def gold_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored gold read in place for a date range; only those date directories are read."""
    ws = _ws(spark, data_dir)
    lake = ws.lake_on_bronze("gold-range")
    batch.refine_and_load(spark, lake, BATCH_ID)
    return tables.read_gold(spark, lake.gold, *GOLD_RANGE).select(*GOLD_COLUMNS)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of bronze, silver, quarantine, gold and the merged curated table of one batch run.

    The first layers are counted as they are written; the merge reads the silver just stored.
    """
    ws = _ws(spark, data_dir)
    lake = ws.lake_on_bronze("layers")
    counts = batch.refine_and_load(spark, lake, BATCH_ID)
    merged = merge.merge_versioned(ws.curated(), refine.conform(batch.read_silver(spark, lake)), MERGE_TIME)
    return reporting.layer_counts({"bronze": ws.bronze(), **counts, "curated": merged})


# Curated table.


def conform_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver narrowed to the nine curated columns and their stored types."""
    return _ws(spark, data_dir).staged()


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows that break the curated table's not-null and length rules."""
    return refine.violations(_ws(spark, data_dir).staged())


def merge_staging_into_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage conformed silver, upsert it into the curated table, empty staging; return the merged table."""
    ws = _ws(spark, data_dir)
    lake = ws.new_lake("merge")
    batch.write_staging(ws.staged(), lake)
    return batch.merge_staging(spark, lake, ws.curated(), MERGE_TIME, f"{lake.curated}/merged")


def merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trades that would replace curated rows (strictly higher version)."""
    ws = _ws(spark, data_dir)
    return merge.updates(ws.curated(), ws.staged())


def merge_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trades whose key is new to the curated table."""
    ws = _ws(spark, data_dir)
    return merge.inserts(ws.curated(), ws.staged())


def merge_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many keys the merge inserts, updates, ignores or leaves untouched."""
    ws = _ws(spark, data_dir)
    return merge.outcome_counts(ws.curated(), ws.staged())


def curated_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before and after values of the keys the merge inserts or replaces."""
    ws = _ws(spark, data_dir)
    return merge.change_feed(ws.curated(), ws.staged())


def publish_curated_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged batch as the next curated snapshot; refused when it breaks the constraints."""
    ws = _ws(spark, data_dir)
    store = SnapshotStore(spark, ws.new_lake("publish").curated)
    return batch.publish(ws.staged(), store, BATCH_ID, MERGE_TIME, initial=ws.curated())


def _publish_checked_landing(ws: Workspace, label: str) -> SnapshotStore:
    """Land, ingest and publish the checked lines, one batch per landing date, starting from the curated table."""
    lake = ws.new_lake(label)
    root = f"{lake.root}/landing"
    landing.land_lines(ws.table("checked_landing"), root)
    batch.ingest(ws.spark, root, lake, arrival_folders=True)
    for _ in ("delivery", "replay"):  # the replay finds every accepted batch committed
        batch.publish_by_day(ws.spark, lake, MERGE_TIME, ws.curated())
    return SnapshotStore(ws.spark, lake.curated)


def curated_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each landing date's batch was committed to the curated table, and what it changed."""
    return _publish_checked_landing(_ws(spark, data_dir), "snapshot-history").history()


def withdraw_curated_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table after one wrongly delivered batch is taken back out from under the later ones."""
    ws = _ws(spark, data_dir)
    store = _publish_checked_landing(ws, "withdrawal")
    return batch.withdraw(store, WITHDRAWN_BATCH, MERGE_TIME, ws.curated())


def trades_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trades executed on the reporting date (UTC)."""
    return reporting.on_date(_ws(spark, data_dir).curated(), SUMMARY_DATE)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trades of the reporting date by symbol, desk and side, largest notional first."""
    return reporting.daily_summary(_ws(spark, data_dir).curated(), SUMMARY_DATE)


def symbol_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store curated clustered by symbol and time, then look up one symbol and week."""
    ws = _ws(spark, data_dir)
    path = f"{ws.new_lake('lookup').root}/curated_by_symbol"
    tables.write_clustered(ws.curated(), path)
    stored = spark.read.parquet(path)
    return tables.lookup(stored, LOOKUP_SYMBOL, *LOOKUP_RANGE).select("trade_id", "executed_at", "notional")


def curated_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated trades behind the latest clearing records, from the storage clustered by symbol and time."""
    ws = _ws(spark, data_dir)
    path = f"{ws.new_lake('id-lookup').root}/curated_by_symbol"
    tables.write_clustered(ws.curated(), path, looked_up=("trade_id",))
    latest = ws.table("clearing_feed").orderBy(F.desc("cleared_at"), F.desc("clearing_id")).limit(LISTED_IDS)
    return tables.with_ids(spark.read.parquet(path), [row["trade_id"] for row in latest.select("trade_id").collect()])


# Reference data and reconciliation.


def enrich_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trades with instrument name, sector and currency; unlisted symbols kept."""
    ws = _ws(spark, data_dir)
    return reconcile.enrich(ws.silver(), ws.table("instruments")).select(
        *SILVER_COLUMNS, *reconcile.INSTRUMENT_ATTRIBUTES
    )


def unmatched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded symbols with no instrument reference row, for reference-data follow-up."""
    ws = _ws(spark, data_dir)
    return reconcile.unmatched_symbols(ws.silver(), ws.table("instruments"))


def suggest_listed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed symbol that each traded symbol without reference data probably means."""
    instruments = _ws(spark, data_dir).table("instruments")
    return reconcile.suggest_symbols(unmatched_symbols(spark, data_dir), instruments)


def sector_daily_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trade count and notional per instrument sector, split by side."""
    ws = _ws(spark, data_dir)
    return reporting.sector_daily_notional(reconcile.enrich(ws.silver(), ws.table("instruments")))


def eod_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver against the clearing feed and store it for the run date."""
    ws = _ws(spark, data_dir)
    lake = ws.new_lake("reconcile")
    return batch.reconcile_day(spark, lake, ws.table("clearing_feed"), MERGE_TIME.date(), silver=ws.silver())


def reconcile_curated_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored curated table reconciled against the clearing feed."""
    ws = _ws(spark, data_dir)
    return reconcile.reconcile(ws.curated(), ws.table("clearing_feed"))


def allocate_split_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which trades each clearing record settles, and how much of them; what stays open on either side is stored."""
    ws = _ws(spark, data_dir)
    lake = ws.new_lake("allocation")
    trades, clearing = ws.silver(), ws.table("clearing_feed").where("quantity > 0")
    tables.write_table(allocate.allocate(trades, clearing), f"{lake.root}/allocated")
    allocated = spark.read.parquet(f"{lake.root}/allocated")
    tables.write_table(allocate.remainder(trades, allocated, "trade_id"), f"{lake.root}/open_trades")
    tables.write_table(allocate.remainder(clearing, allocated, "clearing_id"), f"{lake.root}/unassigned_records")
    return allocated


def eod_desk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the day's reconciliation, then write and return the desk summary built from it."""
    ws = _ws(spark, data_dir)
    lake = ws.new_lake("eod")
    batch.reconcile_day(spark, lake, ws.table("clearing_feed"), MERGE_TIME.date(), silver=ws.silver())
    return batch.report_day(spark, lake, MERGE_TIME.date())


def reconciliation_break_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation outcomes per trade date and status."""
    return reconcile.break_counts(_ws(spark, data_dir).reconciled())


def daily_trade_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One business day: ingest, transform, load and publish, reconcile, report, with a run-log row per step."""
    ws = _ws(spark, data_dir)
    lake = ws.new_lake("daily")
    return daily_run(
        spark,
        ws.landing_root(),
        lake,
        ws.curated(),
        ws.table("clearing_feed"),
        MERGE_TIME,
        BATCH_ID,
        arrival_folders=True,
    )


def breaks_by_clearing_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation outcomes of the clearing records, per clearing member."""
    ws = _ws(spark, data_dir)
    return reconcile.breaks_by_member(ws.reconciled(), ws.table("clearing_feed"))


def lot_size_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trades whose quantity is not a whole number of lots of the listed instrument."""
    ws = _ws(spark, data_dir)
    return reconcile.lot_size_exceptions(ws.silver(), ws.table("instruments"))


def clearing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after the trade date each clearing member reports its records."""
    return reconcile.clearing_lag(_ws(spark, data_dir).table("clearing_feed"))


# Reporting model.


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension covering every day from the first to the last gold date."""
    return reporting.dim_calendar(_ws(spark, data_dir).gold())


def dim_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol dimension of the reporting model with instrument attributes."""
    ws = _ws(spark, data_dir)
    return reporting.dim_symbol(ws.gold(), ws.table("instruments"))


def dim_desk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Desk dimension with each desk's first and last trade date."""
    return reporting.dim_desk(_ws(spark, data_dir).gold())


def dim_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side dimension of the reporting model."""
    return reporting.dim_side(_ws(spark, data_dir).gold())


def refresh_reporting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gold, then write the fact table and dimensions as one model snapshot; return the fact table."""
    ws = _ws(spark, data_dir)
    lake = ws.lake_on_bronze("model")
    batch.refine_and_load(spark, lake, BATCH_ID)
    paths = batch.refresh_reporting_model(spark, lake, ws.table("instruments"), BATCH_ID)
    return spark.read.parquet(paths["fact_daily_trades"]).select(*GOLD_COLUMNS)


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold measures by symbol and side: total notional, trade count, mean price."""
    return reporting.measures(_ws(spark, data_dir).gold(), ["symbol", "side"])


def sliced_measures_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold measures for every grouping of symbol, side and desk, with subtotals."""
    return reporting.measures_cube(_ws(spark, data_dir).gold()).select(
        "symbol", "side", "desk", "grouping_level", "total_notional", "trade_count", "avg_price"
    )


def time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month- and year-to-date notional per symbol and the change from its previous date."""
    return reporting.time_measures(_ws(spark, data_dir).gold())


def desk_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bought, sold and net quantity and net notional per day, desk and symbol."""
    return reporting.net_positions(_ws(spark, data_dir).silver())


def notional_quantiles_by_desk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail notional per trade date and desk."""
    return reporting.notional_quantiles(_ws(spark, data_dir).silver())


def gold_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail notional per symbol and side, from summaries stored beside gold."""
    lake = _ws(spark, data_dir).lake_on_bronze("summaries")
    batch.refine_and_load(spark, lake, BATCH_ID)
    return reporting.summarized_quantiles(batch.load_summaries(spark, lake), ["symbol", "side"])


# Landing monitoring.


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines split into corrupt, valid and quarantined, and distinct trades."""
    ws = _ws(spark, data_dir)
    typed = refine.normalize(ws.bronze(), keep=("source_file", "landed_at", CORRUPT_COLUMN))
    return monitoring.landing_manifest(typed)


def repeated_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines delivered more than once, within a file or by redelivery."""
    return monitoring.repeated_lines(_ws(spark, data_dir).table("trade_landing"))


def quarantine_rate_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, valid and quarantined lines and the quarantined share per landing day."""
    return monitoring.quarantine_rate(_ws(spark, data_dir).typed())


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after execution valid rows land."""
    return monitoring.late_landings(_ws(spark, data_dir).valid_rows())


def amendment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest valid version of each amended trade and how its price moved."""
    return monitoring.amendment_audit(_ws(spark, data_dir).valid_rows())


def version_tie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose highest valid version arrives as several different rows."""
    return monitoring.version_ties(_ws(spark, data_dir).valid_rows())


def approx_distinct_trades_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and an estimate of distinct trades per landing day."""
    return monitoring.approx_trades_by_landing_day(_ws(spark, data_dir).bronze())


# Job definitions and run logs.


def validate_job_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job definitions with missing commands or dependencies on undefined jobs."""
    return graph.dependency_errors(_ws(spark, data_dir).table("job_nodes"))


def duplicate_job_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job names defined more than once ignoring case, and whether they conflict."""
    return graph.duplicate_names(_ws(spark, data_dir).table("job_nodes"))


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level of each job; fails when names repeat ignoring case or a dependency is undefined."""
    return graph.levels(_ws(spark, data_dir).table("job_nodes"))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs on or below a cycle; fails under the same conditions as ``dependency_levels``."""
    return graph.unresolvable(_ws(spark, data_dir).table("job_nodes"))


def dependency_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The jobs of each dependency loop, apart from those that merely wait below one."""
    return graph.dependency_loops(_ws(spark, data_dir).table("job_nodes"))


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that transitively depend on the jobs whose names end in '000'."""
    nodes = _ws(spark, data_dir).table("job_nodes")
    return graph.impacted(nodes, graph.seeds_by_suffix(nodes, SEED_SUFFIX))


def upstream_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that the jobs whose names end in '000' transitively need."""
    nodes = _ws(spark, data_dir).table("job_nodes")
    return graph.prerequisites(nodes, graph.seeds_by_suffix(nodes, SEED_SUFFIX))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job run, newest first, never-started runs last."""
    return runs.run_history(_ws(spark, data_dir).table("job_runs"))


def latest_run_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's most recent run and its status."""
    return runs.latest_runs(_ws(spark, data_dir).table("job_runs"))


def job_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: runs by outcome, blocked runs, mean duration and last success."""
    return runs.run_stats(_ws(spark, data_dir).table("job_runs"))


def whole_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole runs of the scheduler, each with its start, end, jobs and failures."""
    return runs.whole_runs(_ws(spark, data_dir).table("job_runs"))


def failed_run_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job whose latest run failed, the defined jobs it blocks downstream."""
    ws = _ws(spark, data_dir)
    return runs.failed_run_impact(ws.table("job_runs"), ws.table("job_nodes"))


def forecast_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each job of a full run starts and finishes, by its dependencies and past durations."""
    ws = _ws(spark, data_dir)
    return runs.forecast_completion(ws.table("job_runs"), ws.table("job_nodes"))


# What was known when.


def trade_version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each trade was known in, from when to when."""
    return history.version_timeline(_ws(spark, data_dir).valid_rows()).select(*TRADE_FIELDS, "known_from", "known_to")


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's desk figures as first reported and as they stand now."""
    return history.restatements(_ws(spark, data_dir).valid_rows())


def match_orphan_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that clearing records with a missing or wrong trade id belong to."""
    ws = _ws(spark, data_dir)
    return history.orphan_matches(ws.silver(), ws.table("clearing_feed"))


def trace_curated_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed file that delivered each curated trade, and the trades that the landing doesn't support."""
    ws = _ws(spark, data_dir)
    return history.trace_to_landing(ws.curated(), ws.valid_rows())
