"""tradelake: versioned trade records on Apache Spark.

A library of DataFrame functions for a trade-record pipeline: land JSON Lines
drops, type and validate them, quarantine bad rows, keep the latest version of
each trade, upsert into a curated snapshot, reconcile against a clearing feed,
and report daily rollups with exact decimal arithmetic. A second group of
operators analyses job-definition graphs and run logs held as tables.

Subpackages:

- ``functions``: column expressions (parsing, validation rules, dates).
- ``sources``: readers and writers (landing files, tables, snapshots, JDBC).
- ``operators``: DataFrame-to-DataFrame transformations.
- ``plans``: end-to-end batch compositions that read and write layers.
- ``streaming``: Structured Streaming versions of the landing jobs.
- ``jobs``: entry points that run one job over a folder of input tables.
- ``sql``: DuckDB statements of what many jobs return, used to test them.

``python -m tradelake`` runs the batch path, publishing, the daily run or a
stream from the command line.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
