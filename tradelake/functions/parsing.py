"""Typing of landed text fields.

Every parser returns NULL for text it cannot read instead of failing the job,
so one malformed value never stops a batch; the trade rules then quarantine
the row. All of them are built-in Spark expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A whole number, optionally signed, with no fraction, exponent or padding.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"

# ISO-8601 date-time with an explicit offset (Z, +hh:mm or -hh:mm) and at most six fraction digits.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text: Column | str) -> Column:
    """Integer value of a whole-number text within int range, else NULL."""
    text = _col(text)
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(T.IntegerType()))


def parse_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Decimal value of a numeric text, rounded half up to ``scale`` places; NULL if not numeric or too wide."""
    return _col(text).try_cast(T.DecimalType(precision, scale))


def parse_instant(text: Column | str) -> Column:
    """UTC instant of an ISO-8601 date-time with offset, to the microsecond; NULL when missing or malformed."""
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))
