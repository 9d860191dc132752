"""Readers and writers: landing files, Parquet layers, curated snapshots and JDBC export."""

from tradelake.sources.landing import land_lines, landing_stream, read_landing, with_lineage
from tradelake.sources.tables import (
    append_batch,
    lookup,
    read_gold,
    read_parquet,
    read_table,
    write_clustered,
    write_jdbc,
    write_named_table,
    write_partitioned,
    write_table,
)

__all__ = [
    "append_batch",
    "land_lines",
    "landing_stream",
    "lookup",
    "read_gold",
    "read_landing",
    "read_parquet",
    "read_table",
    "with_lineage",
    "write_clustered",
    "write_jdbc",
    "write_named_table",
    "write_partitioned",
    "write_table",
]
