import datetime as dt

from tradelake.operators import monitoring


def test_repeated_lines_exact_on_both_paths(spark):
    t1, t2, t3 = dt.datetime(2026, 7, 1, 18), dt.datetime(2026, 7, 1, 20), dt.datetime(2026, 7, 2, 18)
    # made-up landed lines: repeats within a file, a redelivered file, and near-duplicates that differ by a space
    landing = spark.createDataFrame(
        [
            ("a.jsonl", t1, '{"trade_id": "A"}'),
            ("a.jsonl", t1, '{"trade_id": "A"}'),
            ("a_redelivered.jsonl", t2, '{"trade_id": "A"}'),
            ("a.jsonl", t1, '{"trade_id": "B"}'),
            ("b.jsonl", t3, '{"trade_id": "B"} '),
            ("b.jsonl", t3, '{"trade_id": "C", "note": "ü"}'),
            ("c.jsonl", t3, '{"trade_id": "C", "note": "ü"}'),
        ],
        "source_file string, landed_at timestamp, line string",
    )
    expected = {
        '{"trade_id": "A"}': (3, 2, t1, t2),
        '{"trade_id": "C", "note": "ü"}': (2, 2, t3, t3),
    }
    got = {
        r["line"]: (r["occurrences"], r["files"], r["first_landed_at"], r["last_landed_at"])
        for r in monitoring.repeated_lines(landing).collect()
    }
    assert got == expected
