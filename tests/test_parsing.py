import datetime as dt
from decimal import Decimal

from tradelake.functions import parse_decimal, parse_instant, parse_int


def parsed(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_parse_int_takes_whole_numbers_in_range(spark):
    values = ["1", "+7", "-3", "007", "2147483647", "2147483648", "1.0", "1e3", " 1", "one", None]
    assert parsed(spark, values, parse_int) == [1, 7, -3, 7, 2147483647, None, None, None, None, None, None]


def test_parse_decimal_rounds_half_up_and_rejects_what_does_not_fit(spark):
    values = ["0.00004", "0.00005", "-0.00005", "100", "1e3", "123456789012345.6789", "12345678901234.5", "abc", None]
    got = parsed(spark, values, lambda c: parse_decimal(c, 18, 4))
    assert got == [
        Decimal("0.0000"), Decimal("0.0001"), Decimal("-0.0001"), Decimal("100.0000"), Decimal("1000.0000"),
        None, Decimal("12345678901234.5000"), None, None,
    ]


def test_parse_instant_needs_an_offset(spark):
    values = [
        "2026-07-01T10:00:00Z",
        "2026-07-01T10:00:00.5+00:00",
        "2026-07-01T23:30:00-04:00",
        "2026-07-01T10:00:00.123456+05:30",
        "2026-07-01T10:00:00.1234567Z",
        "2026-07-01T10:00:00",
        "2026-07-01 10:00:00Z",
        "2026-02-30T10:00:00Z",
        "yesterday-ish",
        None,
    ]
    assert parsed(spark, values, parse_instant) == [
        dt.datetime(2026, 7, 1, 10),
        dt.datetime(2026, 7, 1, 10, 0, 0, 500000),
        dt.datetime(2026, 7, 2, 3, 30),
        dt.datetime(2026, 7, 1, 4, 30, 0, 123456),
        None,
        None,
        None,
        None,
        None,
        None,
    ]
