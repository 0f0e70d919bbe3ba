"""HR reports on hand-sized tables that pin join, grouping, NULL and
rounding behaviour."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from hrlake.operators import hr
from hrlake.operators.aggregates import rounded_mean
from hrlake.schema import DEPARTMENTS, EMPLOYEES, PROJECTS, SALARY_HISTORY, TIMESHEETS

D = Decimal


def _frames(spark):
    departments = spark.createDataFrame(
        [(1, "Eng"), (2, "Eng"), (3, "Ops"), (4, None), (5, "Empty"), (6, "Unpaid")],
        DEPARTMENTS.schema,
    )
    employees = spark.createDataFrame(
        [
            (10, "Ada", "Li", 1, None),
            (11, "Bo", None, 2, None),
            (12, "Cy", "Ng", 3, None),
            (13, "Di", "Oz", 4, None),
            (14, "Ed", "Py", None, None),
            (15, "Flo", "Qi", 6, None),
        ],
        EMPLOYEES.schema,
    )
    salary = spark.createDataFrame(
        [
            (1, 10, None, None, D("100.00")),
            (2, 10, None, None, D("200.00")),
            (3, 11, None, None, D("600.00")),
            (4, 12, None, None, D("2.66")),
            (5, 12, None, None, D("2.67")),
            (6, 12, None, None, None),
            (7, 13, None, None, D("50.00")),
            (8, 14, None, None, D("999.00")),
            (9, 99, None, None, D("999.00")),
            (10, 15, None, None, None),
        ],
        SALARY_HISTORY.schema,
    )
    projects = spark.createDataFrame([(100, "Bridge", None), (101, None, None)], PROJECTS.schema)
    timesheets = spark.createDataFrame(
        [
            (1, 10, 100, date(2024, 1, 2), D("8.00")),
            (2, 10, 100, date(2024, 1, 2), D("8.00")),
            (3, 11, 101, date(2024, 1, 3), D("7.25")),
            (4, 14, 100, None, None),
            (5, 99, 100, date(2024, 1, 4), D("1.00")),
            (6, 10, None, date(2024, 1, 4), D("1.00")),
            (7, 10, 999, date(2024, 1, 4), D("1.00")),
        ],
        TIMESHEETS.schema,
    )
    return departments, employees, salary, projects, timesheets


def test_department_salary_avg_edges(spark):
    d, e, s, _, _ = _frames(spark)
    got = {r[0]: r[1] for r in hr.department_salary_avg(s, e, d).collect()}
    # Namesakes merge and all history counts; NULL salaries are ignored and
    # 2.665 rounds up; a NULL name is a group; an all-NULL group stays.
    assert got == {"Eng": D("300.00"), "Ops": D("2.67"), None: D("50.00"), "Unpaid": None}


def test_duplicate_department_key_multiplies_history(spark):
    d, e, s, _, _ = _frames(spark)
    d2 = d.unionByName(spark.createDataFrame([(3, "Ops")], DEPARTMENTS.schema))
    got = {r[0]: r[1] for r in hr.department_salary_avg(s, e, d2).collect()}
    assert got["Ops"] == D("2.67")


def test_employee_project_summary_edges(spark):
    _, e, _, p, t = _frames(spark)
    rows = sorted(
        (tuple(r) for r in hr.employee_project_summary(t, e, p).collect()),
        key=lambda r: (str(r[0]), str(r[2])),
    )
    assert rows == sorted(
        [
            ("Ada Li", "Bridge", date(2024, 1, 2), D("8.00")),
            ("Ada Li", "Bridge", date(2024, 1, 2), D("8.00")),
            (None, None, date(2024, 1, 3), D("7.25")),
            ("Ed Py", "Bridge", None, None),
        ],
        key=lambda r: (str(r[0]), str(r[2])),
    )


def test_mean_is_rounded_once(spark):
    # 10,000 salaries of 0.01 and 10,001 of 0.00: the mean is 0.00499975...
    df = spark.range(20001).select(
        F.when(F.col("id") < 10000, F.lit(D("0.01"))).otherwise(F.lit(D("0.00")))
        .cast("decimal(18,2)").alias("x")
    )
    got = df.agg(rounded_mean(F.sum("x"), F.count("x"))).first()[0]
    assert got == D("0.00")


def test_rounded_mean_halves_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1, D("-2.66")), (1, D("-2.67")), (2, D("0.01")), (2, D("0.00")), (3, None)],
        "g int, x decimal(18,2)",
    )
    got = {
        r[0]: r[1]
        for r in df.groupBy("g").agg(rounded_mean(F.sum("x"), F.count("x"))).collect()
    }
    assert got == {1: D("-2.67"), 2: D("0.01"), 3: None}


def test_latest_salary_per_employee(spark):
    rows = [
        (1, 7, date(2020, 1, 1), None, D("10.00")),
        (2, 7, date(2021, 1, 1), D("10.00"), D("20.00")),
        (3, 7, None, D("20.00"), D("99.00")),
        (4, 8, None, None, D("5.00")),
        (5, 8, None, None, D("6.00")),
        (6, 9, date(2022, 5, 5), None, D("1.00")),
        (7, 9, date(2022, 5, 5), None, D("2.00")),
        (8, None, date(2023, 1, 1), None, D("3.00")),
    ]
    s = spark.createDataFrame(rows, SALARY_HISTORY.schema)
    got = {r["employee_id"]: r["entry_id"] for r in hr.latest_salary_per_employee(s).collect()}
    # Dated rows beat undated ones; ties on the date go to the larger entry.
    assert got == {7: 2, 8: 5, 9: 7}


def test_project_hours_total_counts_distinct_employees(spark):
    rows = [(i, i % 3 if i % 5 else None, 1, None, D("1.50")) for i in range(1, 31)]
    rows += [(100, 4, 2, None, None), (101, None, None, None, D("2.00"))]
    t = spark.createDataFrame(rows, TIMESHEETS.schema)
    got = {r["project_id"]: tuple(r)[1:] for r in hr.project_hours_total(t).collect()}
    assert got == {1: (30, 3, D("45.00")), 2: (1, 1, None)}
    approx = {
        r["project_id"]: r["n_employees"]
        for r in hr.approx_distinct_employees_per_project(t).collect()
    }
    assert approx == {1: 3, 2: 1}


def test_department_hours_follow_present_department(spark):
    d, e, _, _, t = _frames(spark)
    got = {r[0]: tuple(r)[1:] for r in hr.department_hours(t, e, d).collect()}
    assert got == {"Eng": (5, D("25.25"))}


def test_salary_quantiles(spark):
    d, e, _, _, _ = _frames(spark)
    s = spark.createDataFrame(
        [(i, 10, None, None, D(i)) for i in range(1, 101)], SALARY_HISTORY.schema
    )
    row = hr.salary_quantiles_by_department(s, e, d).collect()
    assert [(r["department_name"], r["n_salaries"], r["p50"], r["p90"]) for r in row] == [
        ("Eng", 100, D("50.00"), D("90.00"))
    ]


def test_summary_has_one_row_per_timesheet_when_keys_hold(spark, small_dir):
    from pyspark.sql import Window

    from hrlake.sources.tables import read_table

    def one_per_key(df, key):
        w = Window.partitionBy(key).orderBy(*df.columns)
        return df.where(F.col(key).isNotNull()).withColumn("_r", F.row_number().over(w)).where(
            "_r = 1"
        ).drop("_r")

    e = one_per_key(read_table(spark, small_dir, "employees"), "employee_id")
    p = one_per_key(read_table(spark, small_dir, "projects"), "project_id")
    t = (
        read_table(spark, small_dir, "timesheets")
        .join(e.select("employee_id"), "employee_id", "left_semi")
        .join(p.select("project_id"), "project_id", "left_semi")
    )
    assert hr.employee_project_summary(t, e, p).count() == t.count()
