"""Command line: run the batch path, publish a batch, run a business day, or run a stream.

    python -m tradelake batch   --landing PATH --lake PATH --batch-id ID [--arrival-folders]
    python -m tradelake publish --lake PATH --batch-id ID --curated PATH [--now ISO]
    python -m tradelake daily   --landing PATH --lake PATH --batch-id ID --curated PATH --clearing PATH [--now ISO]
    python -m tradelake stream  {ingest,quarantine,curated,rollup} --landing PATH --out PATH --checkpoint PATH
                                [--curated PATH] [--files-per-trigger N]

Each command prints one JSON object with what it wrote. The session comes
from ``spark-submit`` or the local default; intermediate data goes under the
cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from tradelake import session
from tradelake.plans import batch
from tradelake.plans.daily import daily_run
from tradelake.sources.snapshots import SnapshotStore
from tradelake.streaming import curated_stream, ingest_stream, quarantine_stream, rollup_stream


def _now(text: str | None) -> dt.datetime:
    if text is None:
        return dt.datetime.now(dt.timezone.utc)
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tradelake", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser("batch", help="landing folder to bronze, silver, quarantine and gold")
    run.add_argument("--landing", required=True)
    run.add_argument("--lake", required=True)
    run.add_argument("--batch-id", required=True)
    run.add_argument("--buckets", type=int, help="files that the tables stored by trade are divided into")
    run.add_argument("--arrival-folders", action="store_true")

    pub = commands.add_parser("publish", help="merge the lake's silver into the curated snapshot store")
    pub.add_argument("--lake", required=True)
    pub.add_argument("--batch-id", required=True)
    pub.add_argument("--buckets", type=int, help="files that the tables stored by trade are divided into")
    pub.add_argument("--curated", required=True, help="curated table to start from when the store is empty")
    pub.add_argument("--now")

    day = commands.add_parser("daily", help="ingest, transform, load and publish, reconcile, report")
    day.add_argument("--landing", required=True)
    day.add_argument("--lake", required=True)
    day.add_argument("--batch-id", required=True)
    day.add_argument("--buckets", type=int, help="files that the tables stored by trade are divided into")
    day.add_argument("--curated", required=True)
    day.add_argument("--clearing", required=True)
    day.add_argument("--now")
    day.add_argument("--arrival-folders", action="store_true")

    stream = commands.add_parser("stream", help="process newly landed files, then stop")
    stream.add_argument("job", choices=["ingest", "quarantine", "curated", "rollup"])
    stream.add_argument("--landing", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--curated", help="starting curated table (curated job)")
    stream.add_argument("--files-per-trigger", type=int)
    stream.add_argument("--arrival-folders", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = session.configure(SparkSession.builder.appName(f"tradelake-{args.command}").getOrCreate())
    result: dict = {"command": args.command}
    if args.command == "batch":
        lake = batch.Lake(args.lake, buckets=args.buckets)
        result["rows"] = batch.run_batch(spark, args.landing, lake, args.batch_id, arrival_folders=args.arrival_folders)
    elif args.command == "publish":
        lake = batch.Lake(args.lake, buckets=args.buckets)
        batch.stage(spark, lake)
        store = SnapshotStore(spark, lake.curated)
        staged = batch.read_staging(spark, lake)
        published = batch.publish(staged, store, args.batch_id, _now(args.now), initial=spark.read.parquet(args.curated), buckets=lake.buckets)
        result["curated_rows"] = published.count()
        result["snapshot"] = store.current().path
    elif args.command == "daily":
        log = daily_run(
            spark,
            args.landing,
            batch.Lake(args.lake, buckets=args.buckets),
            spark.read.parquet(args.curated),
            spark.read.parquet(args.clearing),
            _now(args.now),
            args.batch_id,
            arrival_folders=args.arrival_folders,
        )
        result["steps"] = [row.asDict() for row in log.collect()]
    else:
        common = dict(max_files_per_trigger=args.files_per_trigger, arrival_folders=args.arrival_folders)
        out, ck = args.out.rstrip("/"), args.checkpoint
        if args.job == "ingest":
            ingest_stream(spark, args.landing, f"{out}/bronze", ck, **common)
        elif args.job == "quarantine":
            quarantine_stream(spark, args.landing, f"{out}/quarantine", ck, **common)
        elif args.job == "curated":
            if not args.curated:
                raise SystemExit("--curated is required for the curated stream")
            initial = spark.read.parquet(args.curated)
            curated_stream(spark, args.landing, f"{out}/curated", f"{out}/quarantine", ck, initial, **common)
        else:
            rollup_stream(spark, args.landing, f"{out}/silver", f"{out}/gold", ck, **common)
        result["out"] = out
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
