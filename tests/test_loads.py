"""Loads into stored tables: accounting for every line, versions of outputs, appended loads."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from hrlake.plans import feed
from hrlake.schema import EMPLOYEES, TIMESHEET_FEED_SCHEMA, TIMESHEETS
from hrlake.sources.tables import append_load, read_table, replace_table
from hrlake.sources.versions import current_version

T0, T1 = datetime(2024, 1, 1), datetime(2024, 1, 2)


def line(source, number, loaded_at, timesheet_id, hours="8"):
    return source, number, loaded_at, timesheet_id, "10", "100", "2024-01-01", hours


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    lines = [
        line("a.csv", 1, T0, "1", "1"),  # beaten by the next file
        line("a.csv", 2, T0, "2", "2"),  # updates
        line("a.csv", 2, T0, "2", "2"),  # delivered again
        line("a.csv", 3, T0, "3", "n/a"),  # quarantined
        line("a.csv", 3, T0, "3", "n/a"),
        line("b.csv", 1, T1, "1", "5"),  # updates
        line("b.csv", 2, T1, "9", "1"),  # beaten by the line below it
        line("b.csv", 3, T1, "9", "3"),  # inserts
        line("B.csv", 1, T1, None),  # another file: names compare exactly
    ]
    held = [(1, 10, 100, date(2024, 1, 1), D("8.00"))] * 2 + [(i, 10, 100, date(2024, 1, 1), D("4.00")) for i in (2, 3)]
    spark.createDataFrame(lines, TIMESHEET_FEED_SCHEMA).write.parquet(f"{folder}/timesheet_feed.parquet")
    spark.createDataFrame(held, TIMESHEETS.schema).write.parquet(f"{folder}/timesheets.parquet")
    return folder


def test_audit_accounts_for_every_line(spark, tables, tmp_path):
    outputs = str(tmp_path / "load")
    audit = feed.timesheet_load_audit(spark, tables, outputs)
    want = [("B.csv", 1, 0, 1, 0, 0, 0), ("a.csv", 5, 2, 1, 1, 1, 0), ("b.csv", 3, 0, 0, 1, 1, 1)]
    assert sorted(map(tuple, audit.collect())) == want
    first = current_version(spark, outputs, "audit")
    assert {r["timesheet_id"]: r["hours_worked"] for r in spark.read.parquet(f"{first}/merged").collect()} == {
        1: D("5.00"), 2: D("2.00"), 3: D("4.00"), 9: D("3.00")
    }
    bad = spark.read.parquet(f"{first}/quarantine")
    assert sorted((r["source_file"], r["hours_worked"]) for r in bad.collect()) == [("B.csv", "8"), ("a.csv", "n/a")]

    again = feed.timesheet_load_audit(spark, tables, outputs)
    assert current_version(spark, outputs, "audit") > first
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, audit.collect())) == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_audit_laws_on_whole_tables(spark, data_root, name):
    root = f"{data_root}/{name}"
    audit = feed.timesheet_load_audit(spark, root).collect()
    parts = ("n_repeats", "n_quarantined", "n_superseded", "n_updated", "n_inserted")
    assert all(r["n_lines"] == sum(r[p] for p in parts) and min(r[p] for p in parts) >= 0 for r in audit)
    assert sum(r["n_lines"] for r in audit) == read_table(spark, root, "timesheet_feed").count()
    ids = feed.load_timesheets_from_feed(spark, root).select("timesheet_id").distinct()
    known = ids.join(read_table(spark, root, "timesheets"), "timesheet_id", "left_semi").count()
    assert sum(r["n_updated"] for r in audit) == known
    assert sum(r["n_inserted"] for r in audit) == ids.count() - known


def test_earlier_results_stay_readable(spark, tables, tmp_path):
    first = feed.load_timesheets_from_feed(spark, tables, str(tmp_path))
    second = feed.load_timesheets_from_feed(spark, tables, str(tmp_path))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert first.inputFiles() != second.inputFiles()
    # A run that broke off before its last part is no current version.
    spark.range(1).write.parquet(f"{tmp_path}/v=99999999999999999999/clean")
    assert current_version(spark, str(tmp_path), "quarantine").split("/")[-1] in second.inputFiles()[0]
    assert current_version(spark, str(tmp_path / "nothing"), "quarantine") is None


def test_appended_loads(spark, tables, tmp_path):
    count = lambda df: Counter((r["timesheet_id"], r["hours_worked"]) for r in df.collect())
    held = count(read_table(spark, tables, "timesheets"))
    clean = Counter({(1, D("1.00")): 1, (2, D("2.00")): 1, (1, D("5.00")): 1, (9, D("1.00")): 1, (9, D("3.00")): 1})
    folder = str(tmp_path / "append")
    assert count(feed.append_timesheet_feed(spark, tables, folder)) == held + clean
    files = set(spark.read.parquet(f"{folder}/added").inputFiles())
    more = spark.createDataFrame([(50, 1, 1, None, D("1.00"))], TIMESHEETS.schema)
    assert append_load(spark, TIMESHEETS, more, f"{folder}/added", "march").count() == 6
    assert files < set(spark.read.parquet(f"{folder}/added").inputFiles())  # the first load's files are untouched
    # The same load again replaces its rows; the other load stays.
    assert count(feed.append_timesheet_feed(spark, tables, folder)) == held + clean + Counter({(50, D("1.00")): 1})
    without_key = more.withColumn("timesheet_id", F.lit(None).cast("long"))
    with pytest.raises(Exception, match="must not be NULL"):
        append_load(spark, TIMESHEETS, without_key, f"{folder}/added", "april")


def test_tables_of_other_folders_are_left_alone(spark, tmp_path):
    row = lambda i: spark.createDataFrame([(i, "A", "B", 1, None)], EMPLOYEES.schema)
    mine = replace_table(spark, EMPLOYEES, f"{tmp_path}/mine", row(1), "owned")
    with pytest.raises(ValueError, match="belongs to another folder"):
        replace_table(spark, EMPLOYEES, f"{tmp_path}/other", row(2), "owned")
    assert replace_table(spark, EMPLOYEES, f"{tmp_path}/mine", row(3), "owned").first()["employee_id"] == 3
    assert mine.first()["employee_id"] == 1  # a result read before the replacement
