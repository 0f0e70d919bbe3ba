"""Salaries over time on hand-sized tables."""

from datetime import date
from decimal import Decimal as D

import pytest

from hrlake.operators import hr, salaries
from hrlake.operators.ordering import with_previous, with_total_before
from hrlake.schema import DEPARTMENTS, EMPLOYEES, PROJECTS, SALARY_HISTORY, TIMESHEETS


def day(n, month=1, year=2024):
    return date(year, month, n)


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        (1, 7, day(10), None, D("20800.00")),
        (2, 7, day(20), D("20800.00"), D("41600.00")),
        (3, 7, day(20), D("20800.00"), D("62400.00")),  # same day, larger entry
        (3, 7, day(20), D("20800.00"), D("60000.00")),  # same entry, smaller salary
        (4, 7, None, None, D("1.00")),  # undated
        (5, 7, day(25), D("62400.00"), None),  # sets no salary
        (6, 8, day(1), None, D("0.01")),
        (7, None, day(1), None, D("5.00")),
    ]
    return spark.createDataFrame(rows, SALARY_HISTORY.schema)


def test_labor_cost_follows_the_salary_in_force(spark, history):
    timesheets = [
        (1, 7, 100, day(9), D("8.00")),  # before the first change: unpriced
        (2, 7, 100, day(10), D("8.00")),  # 8 hours at 10 an hour
        (3, 7, 100, day(19), D("1.00")),
        (3, 7, 100, day(19), D("1.00")),  # repeated rows count each
        (4, 7, 100, day(30), D("-1.00")),  # 30 an hour, taken back
        (5, 7, 100, day(11), None),
        (6, None, 100, day(11), D("1.00")),
        (7, 7, 100, None, D("1.00")),
        (8, 99, 200, day(11), D("1.00")),  # an employee without salaries
        (9, 7, None, day(11), D("1.00")),
        (10, 8, 300, day(11), D("999.99")),  # 0.0048 in all
        (11, 7, 400, day(12), D("0.00")),
    ]
    projects = [(100, "a", D("5.00")), (100, "b", D("100.00")), (100, "c", None), (300, "d", None), (500, "e", D("1.00"))]
    got = salaries.project_labor_cost(
        spark.createDataFrame(timesheets, TIMESHEETS.schema), history, spark.createDataFrame(projects, PROJECTS.schema)
    )
    assert sorted(map(tuple, got.collect())) == [
        (100, D("70.00"), 4, D("100.00"), D("30.00")),
        (200, None, 1, None, None),
        (300, D("0.00"), 0, None, None),
        (400, D("0.00"), 0, None, None),
    ]


def test_amounts_are_rounded_once_away_from_zero(spark):
    df = spark.createDataFrame([(D("20.8000"),), (D("10.4000"),), (D("-10.4000"),), (D("10.3999"),), (None,)], "x decimal(38,4)")
    got = [r[0] for r in df.select(salaries.divided_amount(df.x, 4, 2080)).collect()]
    assert got == [D("0.01"), D("0.01"), D("-0.01"), D("0.00"), None]


def test_chain_breaks(spark):
    rows = [
        (1, 7, day(1), None, D("10.00")),
        (2, 7, day(2), D("10.00"), D("20.00")),
        (2, 7, day(2), D("10.00"), D("20.00")),  # exact repeat
        (3, 7, day(3), D("15.00"), D("30.00")),  # starts from another salary
        (4, 7, None, D("99.00"), D("99.00")),
        (6, 7, day(4), D("40.00"), None),  # same day: ordered by entry_id
        (5, 7, day(4), D("30.00"), D("40.00")),
        (7, 7, day(5), None, D("50.00")),  # NULL follows NULL
        (8, 8, day(1), D("50.00"), D("60.00")),  # an employee's first change
        (9, 8, day(2), None, D("70.00")),
        (10, None, day(3), D("1.00"), D("1.00")),
    ]
    got = salaries.salary_chain_breaks(spark.createDataFrame(rows[::-1], SALARY_HISTORY.schema))
    assert sorted(map(tuple, got.collect())) == [
        (3, 7, day(3), D("15.00"), D("30.00"), 2, D("20.00")),
        (9, 8, day(2), None, D("70.00"), 8, D("60.00")),
    ]


def test_payroll_by_month(spark):
    history = [
        (1, 7, day(31), None, D("1200.00")),  # the last day counts
        (2, 7, day(1, 3), D("1200.00"), D("2400.05")),
        (3, 7, day(15, 3), D("2400.05"), D("2400.06")),
        (4, 8, day(2, 3), None, D("12.00")),
        (5, 9, day(1, 5), None, None),  # sets nothing, but the months go on until May
    ]
    employees = [(7, "A", "B", 1, None), (7, "A", "B", 2, None), (8, "C", "D", 1, None), (8, "C", "D", 3, None), (9, "E", "F", 1, None)]
    departments = [(1, "Eng"), (2, "Eng"), (3, None), (4, "Empty")]
    got = salaries.department_payroll_by_month(
        spark.createDataFrame(history, SALARY_HISTORY.schema),
        spark.createDataFrame(employees, EMPLOYEES.schema),
        spark.createDataFrame(departments, DEPARTMENTS.schema),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(day(1, 1), "Eng", 1, D("100.00")), (day(1, 2), "Eng", 1, D("100.00"))]
        + [(day(1, m), "Eng", 2, D("201.01")) for m in (3, 4, 5)]
        + [(day(1, m), None, 1, D("1.00")) for m in (3, 4, 5)],
        key=str,
    )


def test_work_streaks(spark):
    days = [1, 2, 2, 3, 6, 7, 8, 12]
    rows = [(i, 7, 1, day(d), D("8.00")) for i, d in enumerate(days)]
    rows += [(20, 7, 1, day(4), D("0.00")), (21, 7, 1, day(9), None), (22, 7, 1, day(3), D("-8.00")), (23, 7, 1, None, D("8.00"))]
    rows += [(30, 8, 1, day(31), D("0.25")), (31, 8, 1, day(1, 2), D("1.00")), (32, None, 1, day(1), D("1.00")), (33, 9, 1, day(1), D("0.00"))]
    got = hr.employee_work_streaks(spark.createDataFrame(rows, TIMESHEETS.schema)).collect()
    assert sorted(map(tuple, got)) == [(7, day(6), day(8), 3, 3), (8, day(31), day(1, 2), 2, 1)]


def test_order_is_kept_across_ranges(spark):
    # One key holds nearly all rows, so its rows lie in many ranges.
    rows = spark.range(1000).selectExpr("int(id >= 990) AS k", "999 - id AS id", "id % 3 AS n")
    got = with_previous(rows, ["k", "id"], ["id"], "previous")
    ordered = sorted(map(tuple, got.select("k", "id", "previous.id").collect()))
    assert [r[2] for r in ordered] == [None] + [r[1] for r in ordered[:-1]]
    totals = sorted(map(tuple, with_total_before(rows, ["k", "id"], rows.n, "before").select("k", "id", "n", "before").collect()))
    assert [r[3] for r in totals] == [sum(r[2] for r in totals[:i]) for i in range(1000)]
    assert with_previous(rows.limit(0), ["k", "id"], ["id"], "previous").count() == 0
