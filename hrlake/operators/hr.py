"""HR reports as functions of DataFrames.

Joins keep the inner-join semantics of the warehouse views: NULL or orphan
keys drop a row and a parent key present several times multiplies it.
Wherever a report aggregates, the fact table is first reduced to one row
per join key (a partial aggregate with map-side combine), so only that
reduced set is shuffled and joined; a department or project that holds a
large share of the rows then costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from hrlake.functions.text import sql_concat
from hrlake.operators.aggregates import rounded_mean
from hrlake.session import dealt_by

HOURS_TOTAL = DecimalType(15, 2)


def _salary_by_employee(salary_history: DataFrame) -> DataFrame:
    return (
        salary_history.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.sum("new_salary").alias("salary_sum"),
            F.count("new_salary").alias("salary_n"),
        )
    )


def department_salary_avg(
    salary_history: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Mean of every recorded new salary per department name, to cents.

    Every history row counts, assigned to the employee's present
    department(s); groups are exact department names, NULL included.
    """
    per_emp = _salary_by_employee(salary_history)
    emp = employees.select("employee_id", "department_id").where(
        F.col("department_id").isNotNull()
    )
    dept = departments.select("department_id", "department_name")
    joined = per_emp.join(emp, "employee_id").join(dept, "department_id")
    return joined.groupBy("department_name").agg(
        rounded_mean(F.sum("salary_sum"), F.sum("salary_n")).alias("avg_salary")
    )


def employee_project_summary(
    timesheets: DataFrame, employees: DataFrame, projects: DataFrame
) -> DataFrame:
    """Each timesheet row with its employee's full name and project name."""
    emp = employees.select(
        "employee_id",
        sql_concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("employee_name"),
    )
    proj = projects.select("project_id", "project_name")
    t = timesheets.select("employee_id", "project_id", "work_date", "hours_worked")
    return t.join(emp, "employee_id").join(proj, "project_id").select(
        "employee_name", "project_name", "work_date", "hours_worked"
    )


def employee_project_hours(timesheets: DataFrame) -> DataFrame:
    """Entries and exact total hours per (employee, project) pair."""
    return (
        timesheets.where(F.col("employee_id").isNotNull() & F.col("project_id").isNotNull())
        .groupBy("employee_id", "project_id")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.sum("hours_worked").cast(HOURS_TOTAL).alias("total_hours"),
        )
    )


def project_hours_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per-project totals from per-(project, employee) partial totals.

    ``pairs`` has one row per distinct (project_id, employee_id), employee
    possibly NULL, with n_entries and total_hours; counting the non-NULL
    employees of a project is then a plain count.
    """
    return pairs.groupBy("project_id").agg(
        F.sum("n_entries").cast(LongType()).alias("n_entries"),
        F.count("employee_id").alias("n_employees"),
        F.sum("total_hours").cast(HOURS_TOTAL).alias("total_hours"),
    )


def project_pairs(timesheets: DataFrame) -> DataFrame:
    """Partial totals per (project_id, employee_id) for non-NULL projects."""
    return (
        timesheets.where(F.col("project_id").isNotNull())
        .groupBy("project_id", "employee_id")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.sum("hours_worked").alias("total_hours"),
        )
    )


def project_hours_total(timesheets: DataFrame) -> DataFrame:
    """Hours, entries and distinct employees per project.

    Distinct employees are counted in two aggregation steps, first per
    (project, employee) and then per project, so the hot project's rows
    spread over its employees instead of landing in one task.
    """
    return project_hours_from_pairs(project_pairs(timesheets))


def department_hours(
    timesheets: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Entries and exact total hours per department name, through the
    employee's present department(s)."""
    per_emp = (
        timesheets.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("hours_worked").alias("h"))
    )
    emp = employees.select("employee_id", "department_id").where(
        F.col("department_id").isNotNull()
    )
    dept = departments.select("department_id", "department_name")
    joined = per_emp.join(emp, "employee_id").join(dept, "department_id")
    return joined.groupBy("department_name").agg(
        F.sum("n").cast(LongType()).alias("n_entries"),
        F.sum("h").cast(HOURS_TOTAL).alias("total_hours"),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULLs equal) count once."""
    return df.distinct()


def latest_salary_per_employee(salary_history: DataFrame) -> DataFrame:
    """The most recent salary change of each employee.

    Latest non-NULL change_date wins (undated rows only when nothing is
    dated), then the larger entry_id, then the larger new_salary. The pick
    is a max over an ordered struct: a partial aggregate, with no sort of
    an employee's rows and no group gathered into one task.
    """
    pick = F.struct(
        F.col("change_date").isNotNull().alias("dated"),
        F.col("change_date"),
        F.col("entry_id"),
        F.col("new_salary").isNotNull().alias("has_salary"),
        F.col("new_salary"),
        F.col("old_salary"),
    )
    return (
        salary_history.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.max(pick).alias("p"))
        .select(
            "employee_id",
            F.col("p.entry_id").alias("entry_id"),
            F.col("p.change_date").alias("change_date"),
            F.col("p.old_salary").alias("old_salary"),
            F.col("p.new_salary").alias("new_salary"),
        )
    )


def salary_quantiles_by_department(
    salary_history: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate median and 90th percentile of new salaries per
    department name, with the exact count.

    percentile_approx keeps a mergeable sketch per group, so a department
    with a third of all rows is combined map-side like any other; with the
    default accuracy the rank error is at most 1/10000 of the group.
    """
    sal = salary_history.where(
        F.col("employee_id").isNotNull() & F.col("new_salary").isNotNull()
    ).select("employee_id", "new_salary")
    emp = employees.select("employee_id", "department_id").where(
        F.col("department_id").isNotNull()
    )
    dept = departments.select("department_id", "department_name")
    joined = sal.join(emp, "employee_id").join(dept, "department_id")
    q = F.percentile_approx("new_salary", [0.5, 0.9], accuracy)
    return (
        joined.groupBy("department_name")
        .agg(F.count(F.lit(1)).alias("n_salaries"), q.alias("q"))
        .select(
            "department_name",
            "n_salaries",
            F.col("q")[0].cast(DecimalType(18, 2)).alias("p50"),
            F.col("q")[1].cast(DecimalType(18, 2)).alias("p90"),
        )
    )


def approx_distinct_employees_per_project(
    timesheets: DataFrame,
) -> DataFrame:
    """Estimated distinct employees per project, by theta sketches.

    A sketch keeps up to 4,096 hashes, so smaller counts are exact and larger
    ones within a few percent. Sketches merge map-side, so the hot project is
    not gathered into one task.
    """
    return (
        timesheets.where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("employee_id")).alias("n_employees"))
    )



def employee_work_streaks(timesheets: DataFrame) -> DataFrame:
    """The longest run of days each employee worked without a day off.

    A day counts once if any of its rows has hours above 0. Of equally long runs
    the latest is given. Rows are first reduced to one per employee and day, so the
    window over an employee's days is as long as the calendar at most. The number of
    tasks follows the table's rows, so each needs the same memory however large it is.
    """
    days = (
        timesheets.where("employee_id IS NOT NULL AND work_date IS NOT NULL AND hours_worked > 0")
        .select("employee_id", "work_date")
        .distinct()
    )
    days = dealt_by(days, "employee_id", timesheets.count())
    nth = F.row_number().over(Window.partitionBy("employee_id").orderBy("work_date"))
    # Consecutive days keep the same distance to their number.
    runs = (
        days.withColumn("run", F.date_sub("work_date", nth))
        .groupBy("employee_id", "run")
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.max("work_date").alias("end_date"),
            F.min("work_date").alias("start_date"),
        )
    )
    return (
        runs.groupBy("employee_id")
        .agg(F.max(F.struct("n_days", "end_date", "start_date")).alias("longest"), F.count("*").alias("n_streaks"))
        .select("employee_id", "longest.start_date", "longest.end_date", "longest.n_days", "n_streaks")
    )
