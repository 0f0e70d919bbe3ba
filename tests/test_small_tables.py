"""Jobs over a folder of hand-built tables, with known answers."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from hrlake.plans import corpus, feed, hr
from hrlake.schema import SOURCE_SCHEMAS

DAY = date(2024, 1, 2)
TABLES = {
    "departments": [(1, "Eng"), (1, "Eng"), (2, "Ops")],
    "employees": [(10, "Ada", "Li", 1, None), (10, "Ada", "Li", 1, None), (11, "Bo", "Ng", 2, None), (12, "Cy", None, 2, None)],
    "projects": [(100, "Bridge", None), (101, "Tower", D("5.00"))],
    "salary_history": [
        (1, 10, DAY, None, D("100.00")), (1, 10, DAY, None, D("100.00")), (2, 10, DAY, None, D("201.00")), (3, 11, DAY, None, D("7.00")),
    ],
    "timesheets": [
        (1, 10, 100, DAY, D("8.00")), (1, 10, 100, DAY, D("8.00")), (2, 10, 100, DAY, None), (3, 11, 101, DAY, D("1.50")),
        (4, None, 100, DAY, D("1.00")), (5, 12, 100, DAY, D("2.00")),
    ],
    "timesheet_feed": [
        ("a", 1, datetime(2024, 1, 3), "3", "11", "100", "2024-01-05", "4"),
        ("a", 2, datetime(2024, 1, 3), "9", "11", "101", "2024-01-06", None),
        ("a", 3, datetime(2024, 1, 3), "1", "10", "100", "someday", "4"),
    ],
    "catalog_objects": [
        ("DB", "S", "t", "BASE TABLE", None), ("DB", "S", "u", "BASE TABLE", "create table u"), ("DB", "PUBLIC", "v", "VIEW", None),
        ("DB", "S", "f", "FUNCTION", None), ("DB", "S", "p", "PROCEDURE", None),
    ],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_salary_average_without_repeats(spark, root):
    # With the repeats, Eng would have counted 100.00 more often than 201.00.
    assert rows(hr.clean_department_salary_avg(spark, root)) == Counter([("Eng", D("150.50")), ("Ops", D("7.00"))])


def test_hours_per_employee_and_project(spark, root):
    assert rows(hr.employee_project_hours(spark, root)) == Counter(
        [(10, 100, 3, D("16.00")), (11, 101, 1, D("1.50")), (12, 100, 1, D("2.00"))]
    )


def test_repeats_and_whole_tables(spark, root):
    assert rows(hr.deduplicated_timesheets(spark, root)) == Counter(set(TABLES["timesheets"]))
    assert rows(hr.scan_hr_table(spark, root)) == Counter(TABLES["timesheets"])
    assert rows(hr.scan_hr_table(spark, root, "departments")) == Counter(TABLES["departments"])
    with pytest.raises(ValueError, match="unknown HR table"):
        hr.scan_hr_table(spark, root, "payslips")


def test_summary_over_merged_timesheets(spark, root):
    # Entry 3 moves to another project and day, 9 is new, and the line without a date is left out.
    ada = ("Ada Li", "Bridge", DAY)
    assert rows(feed.clean_employee_project_summary(spark, root)) == Counter({
        (*ada, D("8.00")): 4,  # two entries, and an employee listed twice
        (*ada, None): 2,
        ("Bo Ng", "Bridge", date(2024, 1, 5), D("4.00")): 1,
        ("Bo Ng", "Tower", date(2024, 1, 6), None): 1,
        (None, "Bridge", DAY, D("2.00")): 1,
    })


def test_appended_lines_come_on_top(spark, root):
    added = [(3, 11, 100, date(2024, 1, 5), D("4.00")), (9, 11, 101, date(2024, 1, 6), None)]
    assert rows(feed.append_timesheet_feed(spark, root)) == Counter(TABLES["timesheets"] + added)


def test_objects_an_export_skips(spark, root):
    skipped = corpus.skipped_ddl_objects(spark, root).select("object_name", "path")
    assert rows(skipped) == Counter([("t", "DB/S/Tables/T.sql"), ("p", "DB/S/Procedures/P.sql")])
