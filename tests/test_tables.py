"""Stored tables and views: replace, append, views that see current rows,
and the constraint checks."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hrlake.operators import checks
from hrlake.plans import hr
from hrlake.schema import DEPARTMENTS, EMPLOYEES, HR_TABLES, PROJECTS
from hrlake.sources.tables import append_rows, qualified, replace_table, replace_view


def test_replace_append_and_view_round_trip(spark, tmp_path):
    folder = str(tmp_path / "tables")
    rows = [(1, "Ann", "Bo", 1, date(2020, 1, 1)), (2, "Cy", "Di", None, None)]
    first = replace_table(spark, EMPLOYEES, folder, spark.createDataFrame(rows, EMPLOYEES.schema))
    assert sorted(tuple(r) for r in first.collect()) == sorted(rows)
    replace_view(
        spark,
        "employee_names",
        ["employee_id", "full_name"],
        f"SELECT employee_id, first_name || ' ' || last_name FROM {qualified('employees')}",
    )
    assert spark.table("employee_names").count() == 2

    more = [(3, "Ed", "Fa", 2, None)]
    append_rows(spark, EMPLOYEES, spark.createDataFrame(more, EMPLOYEES.schema))
    assert spark.table("employee_names").count() == 3

    empty = replace_table(spark, EMPLOYEES, folder)
    assert empty.count() == 0
    assert spark.table("employee_names").count() == 0
    assert empty.schema == EMPLOYEES.schema


def test_rejected_load_keeps_previous_rows(spark, tmp_path):
    folder = str(tmp_path / "tables")
    good = spark.createDataFrame([(1, "Eng")], DEPARTMENTS.schema)
    replace_table(spark, DEPARTMENTS, folder, good)
    bad = spark.createDataFrame([(2, "x" * 101)], DEPARTMENTS.schema)
    with pytest.raises(Exception):
        replace_table(spark, DEPARTMENTS, folder, bad)
    null_key = spark.createDataFrame([(None, "Ops")], DEPARTMENTS.schema)
    with pytest.raises(Exception):
        replace_table(spark, DEPARTMENTS, folder, null_key)
    assert [tuple(r) for r in spark.table(qualified("departments")).collect()] == [(1, "Eng")]


def test_duplicate_keys_and_orphans(spark):
    employees = spark.createDataFrame(
        [
            (1, "A", "B", 1, None),
            (1, "A", "B", 2, None),
            (2, "C", "D", 404, None),
            (3, "E", "F", None, None),
            (4, "G", "H", 2, None),
        ],
        EMPLOYEES.schema,
    )
    departments = spark.createDataFrame([(1, "Eng"), (2, "Ops"), (2, "Ops2")], DEPARTMENTS.schema)
    dups = {r[0]: r[1] for r in checks.duplicate_keys(employees, "employee_id").collect()}
    assert dups == {1: 2}
    orphans = checks.orphans(employees, departments, "department_id").collect()
    assert [r["employee_id"] for r in orphans] == [2]


def test_conformance_report_counts_every_constraint(spark):
    tables = {n: spark.createDataFrame([], s.schema) for n, s in HR_TABLES.items()}
    tables["employees"] = spark.createDataFrame(
        [(1, "x" * 51, "B", 7, None), (1, "A", "B", None, None)], EMPLOYEES.schema
    )
    report = checks.conformance_report(tables)
    got = {(r[0], r[1], r[2]): r[3] for r in report.collect()}
    assert len(got) == 18
    assert got[("employees", "duplicate_key", "employee_id")] == 1
    assert got[("employees", "too_long", "first_name")] == 1
    assert got[("employees", "orphan", "department_id")] == 1
    assert sum(got.values()) == 3


def test_refresh_views_read_current_rows(spark, small_dir):
    counts = {r[0]: r[1] for r in hr.refresh_hr_views(spark, small_dir).collect()}
    assert counts["department_salary_avg"] == hr.department_salary_avg(spark, small_dir).count()
    assert counts["employee_project_summary"] == hr.employee_project_summary(
        spark, small_dir
    ).count()
    view = spark.table("department_salary_avg")
    assert view.columns == ["department_name", "avg_salary"]
    direct = hr.department_salary_avg(spark, small_dir)
    assert sorted(map(tuple, view.collect()), key=str) == sorted(
        map(tuple, direct.collect()), key=str
    )
    assert spark.table("employee_project_summary").where(F.col("hours_worked").isNull()).count() >= 0


def test_conform_types_names_failing_columns(spark):
    raw = spark.createDataFrame(
        [
            ("1", "Bridge", "100.50"),
            ("x2", "y" * 101, "1e30"),
            ("3", None, "12.345"),
            (None, "", None),
        ],
        "project_id string, project_name string, budget string",
    )
    rows = checks.conform_types(raw, PROJECTS).collect()
    assert [tuple(r)[:3] for r in rows] == [
        (1, "Bridge", Decimal("100.50")),
        (None, None, None),
        (3, None, Decimal("12.35")),
        (None, "", None),
    ]
    assert [list(r["errors"]) for r in rows] == [
        [], ["project_id", "project_name", "budget"], [], []
    ]


def test_hours_out_of_range_and_changes_before_join(spark):
    from hrlake.schema import SALARY_HISTORY, TIMESHEETS

    ts = spark.createDataFrame(
        [(1, 1, 1, None, Decimal("-8.00")), (2, 1, 1, None, Decimal("0.00")),
         (3, 1, 1, None, Decimal("24.00")), (4, 1, 1, None, Decimal("24.01")),
         (5, 1, 1, None, None)],
        TIMESHEETS.schema,
    )
    assert sorted(r[0] for r in checks.hours_out_of_range(ts).collect()) == [1, 4]
    employees = spark.createDataFrame(
        [(7, "A", "B", 1, date(2020, 1, 1)), (7, "A", "B", 2, date(2022, 1, 1)),
         (8, "C", "D", 1, None)],
        EMPLOYEES.schema,
    )
    salary = spark.createDataFrame(
        [(1, 7, date(2019, 12, 31), None, Decimal("1.00")),
         (2, 7, date(2021, 1, 1), None, Decimal("1.00")),
         (3, 8, date(2000, 1, 1), None, Decimal("1.00")),
         (4, 7, None, None, Decimal("1.00"))],
        SALARY_HISTORY.schema,
    )
    got = [(r["entry_id"], r["first_join_date"]) for r in
           checks.changes_before_join(salary, employees).collect()]
    assert got == [(1, date(2020, 1, 1))]
