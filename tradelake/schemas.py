"""Schemas and column sets of the trade layers.

Landed fields are read as text and typed later, so a malformed value never
fails a job: it becomes NULL and is caught by the trade rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight trade fields of a landed JSON line, in landing order.
TRADE_FIELDS = ["trade_id", "version", "symbol", "side", "quantity", "price", "executed_at", "desk"]

CORRUPT_COLUMN = "corrupt_record"

# Explicit all-text reader schema; the last column receives lines that do not parse.
LANDING_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in TRADE_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

# Typed trade columns shared by silver, quarantine and the curated table.
TYPED_COLUMNS = ["trade_id", "version", "symbol", "side", "quantity", "price", "executed_at", "desk"]
SILVER_COLUMNS = TYPED_COLUMNS + ["notional"]

# The nine published curated columns, in table order; updated_at is added by the merge.
CURATED_COLUMNS = [
    "trade_id",
    "version",
    "symbol",
    "side",
    "quantity",
    "price",
    "notional",
    "executed_at",
    "desk",
]
CURATED_TABLE_COLUMNS = CURATED_COLUMNS + ["updated_at"]

# Curated table constraints: columns that may not be NULL, and maximum text lengths.
CURATED_NOT_NULL = ["trade_id", "version", "symbol", "side", "quantity", "price", "notional", "executed_at"]
CURATED_MAX_LENGTH = {"trade_id": 64, "symbol": 24, "side": 4, "desk": 48}

# Column order that decides which of several rows of one trade wins: highest first.
TIE_ORDER = ["version", "executed_at", "price", "quantity", "side", "symbol", "desk"]

GOLD_KEYS = ["trade_date", "symbol", "desk", "side"]
GOLD_COLUMNS = GOLD_KEYS + ["trade_count", "total_quantity", "total_notional", "avg_price"]

# Column types for a relational staging table created by the JDBC export (lengths as in the curated table).
STAGING_COLUMN_TYPES = (
    "trade_id VARCHAR(64), version INT, symbol VARCHAR(24), side VARCHAR(4), "
    "quantity DECIMAL(18,4), price DECIMAL(18,6), notional DECIMAL(28,6), executed_at TIMESTAMP"
)
