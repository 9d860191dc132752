"""Landing folder: JSON Lines trade files as the order system delivers them.

``read_landing`` is the batch reader, ``landing_stream`` its streaming twin.
Both read the files as text and give every line exactly one row, blank lines
included. The line is parsed with an explicit all-text schema (no inference pass
over the data); one that is not a single JSON object stays in ``corrupt_record``.
Each row's ``source_file`` (path relative to the landing root) and ``landed_at``
(the file's arrival time, its modification time) come from Spark's file metadata.

``land_lines`` does the reverse: it writes an archived table of landed lines
back out as files, for replaying a landing history into a fresh folder
(backfills, reprocessing, tests). A replay puts each delivery of a file under
``arrival=<unix microseconds>/source=<escaped name>/``, so a file name delivered
more than once keeps every delivery and its exact arrival time; readers pass
``arrival_folders=True`` for such a folder.
"""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.schemas import CORRUPT_COLUMN, LANDING_SCHEMA, TRADE_FIELDS

# Files this much older than the newest file seen are still read.
MAX_FILE_AGE = "36500d"

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _root_path(root: str) -> str:
    """The path part of a folder given as a plain path or a URI, without a trailing slash."""
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else root
    path = os.path.abspath(path) if not parsed.scheme or parsed.scheme == "file" else path
    return path.rstrip("/")


def relative_source(file_path: Column, root: str) -> Column:
    """Path of a file relative to ``root``, from a ``_metadata.file_path`` URI."""
    path = F.regexp_replace(file_path, _SCHEME, "")
    path = F.when(path.contains("%"), _decoded(path)).otherwise(path)
    prefix = _root_path(root) + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def _decoded(value: Column) -> Column:
    """URL decoding that leaves plus signs alone."""
    return F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))


def _folder(file_path: Column, above: int, name: str) -> Column:
    """What follows ``name=`` in the name of the folder ``above`` levels over a file, or NULL for another folder.

    This is evaluated for every line, so the path is cut at its slashes instead of searched
    with a pattern.
    """
    folder = F.substring_index(F.substring_index(file_path, "/", -1 - above), "/", 1)
    return F.when(folder.startswith(f"{name}="), F.substring(folder, len(name) + 2, 1 << 30))


# A JSON number given for a trade field. Its text is put in quotes before parsing: read as a
# number it would lose digits. Text inside a string has its quotes escaped and never matches.
_NUMBER_FIELD = (
    r'"(?=[' + "".join(sorted({name[0] for name in TRADE_FIELDS})) + "])(" + "|".join(TRADE_FIELDS) + r')"[ \t\r]*:[ \t\r]*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r]*[,}])'
)

# Only strict JSON is a trade.
_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _one_value(line: Column) -> Column:
    """Whether nothing but white space follows the first JSON value of a line.

    Most lines have a single closing brace, at their end. The others are parsed as the only
    item of a list and as the only field of an object: text after the value may end one of
    the two early, but not both.
    """
    ends_at_first_brace = line.rlike(r"^[^}]*+\}[ \t\r]*+\z")
    listed = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    held = F.json_object_keys(F.concat(F.lit('{"line":'), line, F.lit("}"))).isNotNull()
    return F.when(ends_at_first_brace, True).otherwise(F.coalesce(listed & held, F.lit(False)))


def parse_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """``lines`` with the eight trade fields as text and ``corrupt_record``, one row for each line.

    A line that is not exactly one JSON object (cut off, blank, a list, two objects, an object
    with text after it) has its text in ``corrupt_record`` and no fields.
    """
    text = F.col(line)
    found = F.from_json(F.regexp_replace(text, _NUMBER_FIELD, '"$1":"$2"'), LANDING_SCHEMA, _PARSER_OPTIONS)
    whole = text.rlike(r"^[ \t\r]*\{") & _one_value(text)
    parsed = lines.withColumn("_found", F.when(whole, found))
    fine = F.col("_found").isNotNull() & F.col(f"_found.{CORRUPT_COLUMN}").isNull()
    fields = {name: F.when(fine, F.col(f"_found.{name}")) for name in TRADE_FIELDS}
    return parsed.withColumns(fields | {CORRUPT_COLUMN: F.when(~fine, text)}).drop("_found")


def _landed(raw: DataFrame, root: str, arrival_folders: bool) -> DataFrame:
    relative = relative_source(F.col("_metadata.file_path"), root)
    modified = F.col("_metadata.file_modification_time")
    if arrival_folders:
        uri = F.col("_metadata.file_path")
        micros, name = _folder(uri, 2, "arrival"), _folder(uri, 1, "source")
        replayed = micros.rlike("^[0-9]+$") & (name != "")
        # The file URI escapes the partition value's own escapes once more, so decode twice.
        source = F.when(replayed, _decoded(_decoded(name))).otherwise(relative)
        landed = F.when(replayed, F.timestamp_micros(micros.cast("bigint"))).otherwise(modified)
    else:
        source, landed = relative, modified
    placed = raw.select("value", source.alias("source_file"), landed.alias("landed_at"))
    return parse_lines(placed).select(*TRADE_FIELDS, CORRUPT_COLUMN, "source_file", "landed_at")


def _reader_options(glob: str | None) -> dict[str, str]:
    # Only a line feed ends a line.
    options = {"recursiveFileLookup": "true", "lineSep": "\n"}
    if glob:
        options["pathGlobFilter"] = glob
    return options


def read_landing(
    spark: SparkSession, root: str, glob: str | None = None, arrival_folders: bool = False
) -> DataFrame:
    """Read every JSON Lines file under ``root`` with the fixed all-text schema.

    One row per line (see ``parse_lines``); numbers keep their text exactly as
    written. ``source_file`` is the path under ``root``
    and ``landed_at`` the file's modification time; with ``arrival_folders``
    both come from the folders of a replay.
    """
    return _landed(spark.read.options(**_reader_options(glob)).text(root), root, arrival_folders)


def landing_stream(
    spark: SparkSession,
    root: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    arrival_folders: bool = False,
) -> DataFrame:
    """Streaming read of newly landed files under ``root``, oldest first, same columns as ``read_landing``.

    A file is read however much older than the newest one it is: trades may be amended at any time.
    """
    options = _reader_options(glob) | {"maxFileAge": MAX_FILE_AGE}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return _landed(spark.readStream.options(**options).text(root), root, arrival_folders)


def with_lineage(landed: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Stamp one load time on every row of a run.

    ``current_timestamp()`` is evaluated once per query, so without an explicit
    value all rows of one write share the same instant.
    """
    stamp = F.lit(ingested_at) if ingested_at is not None else F.current_timestamp()
    return landed.withColumn("ingested_at", stamp)


def land_lines(lines: DataFrame, root: str) -> None:
    """Write a table of (source_file, landed_at, line) as JSON Lines files under ``root``, beside what is there.

    Each delivery, a (source_file, landed_at) pair, gets a folder of its own; a large one
    is written by several tasks, to a file each. ``root`` may be any folder that Spark writes.
    The files are compressed, as plain text would be most of what a batch run writes. With LZ4
    a file still stands for about three times its size, so that readers get tasks of fair size.
    """
    deliveries = lines.select(F.unix_micros("landed_at").alias("arrival"), F.col("source_file").alias("source"), F.col("line").alias("value"))
    deliveries.hint("rebalance", "arrival", "source").write.mode("append").partitionBy("arrival", "source").text(root, compression="lz4")
