"""Raw timesheet feed: typing, quarantine and the merge into timesheets.

All feed lines below are made up for the tests.
"""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from hrlake.operators import feed as ops
from hrlake.plans.feed import load_feed
from hrlake.schema import TIMESHEET_FEED_SCHEMA, TIMESHEETS

D = Decimal
T0 = datetime(2024, 3, 1, 8, 0, 0)
T1 = datetime(2024, 3, 2, 8, 0, 0)


def _feed(spark, rows):
    full = [
        (r[0], r[1], r[2], *r[3:], *([None] * (8 - len(r))))[:8] for r in rows
    ]
    return spark.createDataFrame(full, TIMESHEET_FEED_SCHEMA)


def _conformed(spark, values):
    rows = [("f.csv", i, T0, *v) for i, v in enumerate(values, start=1)]
    out = ops.conform_timesheet_feed(_feed(spark, rows)).orderBy("line_in_file").collect()
    return [(tuple(r)[3:8], list(r["errors"])) for r in out]


def test_clean_values_parse(spark):
    got = _conformed(
        spark,
        [
            (" 007 ", "\t12", "3 ", "2024-02-29", "7.5"),
            ("9223372036854775807", "-1", "1", "2024-01-01", "-8.00"),
            ("5", "6", "7", "2023-12-31", "1.005"),
            ("5", "6", "7", "2023-12-31", "-1.005"),
            ("8", None, "", "2023-12-31", "999.99"),
        ],
    )
    assert got == [
        ((7, 12, 3, date(2024, 2, 29), D("7.50")), []),
        ((9223372036854775807, -1, 1, date(2024, 1, 1), D("-8.00")), []),
        ((5, 6, 7, date(2023, 12, 31), D("1.01")), []),
        ((5, 6, 7, date(2023, 12, 31), D("-1.01")), []),
        ((8, None, None, date(2023, 12, 31), D("999.99")), []),
    ]


def test_bad_values_are_named_in_column_order(spark):
    got = _conformed(
        spark,
        [
            ("TS-1", "emp7", "5023.0", "01/02/2024", "n/a"),
            ("1" + "0" * 39, "1", "1", "2024-02-30", "1000.00"),
            ("2", "1", "1", "2023-13-01", "7,5"),
            (None, "1", "1", "2024-01-01", "8"),
            ("  ", "1", "1", "2024-01-01", "-999.995"),
            ("3", "+4", "1", "2024-1-01", ".5"),
        ],
    )
    assert got == [
        ((None, None, None, None, None),
         ["timesheet_id", "employee_id", "project_id", "work_date", "hours_worked"]),
        ((None, 1, 1, None, None), ["timesheet_id", "work_date", "hours_worked"]),
        ((2, 1, 1, None, None), ["work_date", "hours_worked"]),
        ((None, 1, 1, date(2024, 1, 1), D("8.00")), ["timesheet_id"]),
        ((None, 1, 1, date(2024, 1, 1), None), ["timesheet_id", "hours_worked"]),
        ((3, None, 1, None, None), ["employee_id", "work_date", "hours_worked"]),
    ]


def test_repeated_deliveries_count_once(spark):
    line = ("a.csv", 1, T0, "1", "2", "3", "2024-01-01", "8")
    feed = _feed(spark, [line, line, ("a.csv", 2, T0, None)])
    assert ops.conform_timesheet_feed(feed).count() == 2
    missing = ops.missing_required(feed).collect()
    assert [(r["source_file"], r["line_in_file"]) for r in missing] == [("a.csv", 2)]


def _timesheets(spark):
    return spark.createDataFrame(
        [
            (1, 10, 100, date(2024, 1, 1), D("8.00")),
            (1, 10, 100, date(2024, 1, 1), D("8.00")),
            (2, 11, 100, date(2024, 1, 2), D("4.00")),
            (3, 12, 101, date(2024, 1, 3), D("1.00")),
            (3, 12, 101, date(2024, 1, 3), D("1.00")),
        ],
        TIMESHEETS.schema,
    )


def test_upsert_latest_line_wins_and_is_idempotent(spark, tmp_path):
    feed = _feed(
        spark,
        [
            ("a.csv", 1, T0, "1", "10", "100", "2024-01-01", "6"),
            ("a.csv", 2, T0, "1", "10", "100", "2024-01-01", "5"),
            ("b.csv", 1, T1, "2", "11", "100", "2024-01-02", "3"),
            ("b.csv", 1, T1, "2", "11", "100", "2024-01-02", "3"),
            ("b.csv", 2, T1, "9", "19", "100", "2024-01-09", "2"),
            ("b.csv", 3, T1, "2", "11", "100", "2024-01-02", "bad"),
            ("b.csv", 4, T1, None, "11", "100", "2024-01-02", "1"),
        ],
    )
    clean, quarantine = load_feed(spark, feed, str(tmp_path / "load"))
    assert sorted((r["source_file"], r["line_in_file"]) for r in quarantine.collect()) == [
        ("b.csv", 3),
        ("b.csv", 4),
    ]
    assert quarantine.where(F.col("line_in_file") == 3).first()["hours_worked"] == "bad"
    winners = ops.winning_lines(clean)
    merged = ops.merge_timesheets(_timesheets(spark), winners)
    rows = sorted(tuple(r) for r in merged.collect())
    assert rows == [
        (1, 10, 100, date(2024, 1, 1), D("5.00")),
        (2, 11, 100, date(2024, 1, 2), D("3.00")),
        (3, 12, 101, date(2024, 1, 3), D("1.00")),
        (3, 12, 101, date(2024, 1, 3), D("1.00")),
        (9, 19, 100, date(2024, 1, 9), D("2.00")),
    ]
    again = ops.merge_timesheets(merged, winners)
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_winning_line_does_not_depend_on_batching(spark):
    lines = [
        ("a.csv", 5, T0, "1", "1", "1", "2024-01-01", "1"),
        ("b.csv", 5, T0, "1", "1", "1", "2024-01-01", "2"),
        ("a.csv", 6, T0, "1", "1", "1", "2024-01-01", "3"),
    ]
    conformed = ops.clean_lines(ops.conform_lines(_feed(spark, lines)))
    at_once = ops.winning_lines(conformed).first()["hours_worked"]
    first = ops.winning_lines(conformed.where(F.col("source_file") == "b.csv"))
    rest = conformed.where(F.col("source_file") == "a.csv")
    stepwise = ops.winning_lines(
        first.select(conformed.columns).unionByName(rest)
    ).first()["hours_worked"]
    assert at_once == stepwise == D("3.00")
