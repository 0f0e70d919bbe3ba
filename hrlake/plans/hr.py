"""HR reports and checks over a folder of source tables.

Each function takes a SparkSession and the folder holding the tables (one
Parquet dataset per table) and returns the report as a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.operators import checks
from hrlake.operators import hr as ops
from hrlake.operators import salaries
from hrlake.schema import HR_TABLES
from hrlake.session import job_folder, stored
from hrlake.sources.tables import read_table, register_sources, replace_view
from hrlake.sources.versions import next_version


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def department_salary_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean recorded new salary per department name."""
    return ops.department_salary_avg(
        *_tables(spark, root, "salary_history", "employees", "departments")
    )


def employee_project_summary(spark: SparkSession, root: str) -> DataFrame:
    """Timesheet rows with employee and project names."""
    return ops.employee_project_summary(
        *_tables(spark, root, "timesheets", "employees", "projects")
    )


def clean_department_salary_avg(spark: SparkSession, root: str) -> DataFrame:
    """department_salary_avg after exact repeated rows are removed."""
    sh, e, d = _tables(spark, root, "salary_history", "employees", "departments")
    return ops.department_salary_avg(
        ops.distinct_rows(sh), ops.distinct_rows(e), ops.distinct_rows(d)
    )


def employee_project_hours(spark: SparkSession, root: str) -> DataFrame:
    return ops.employee_project_hours(read_table(spark, root, "timesheets"))


def project_hours_total(spark: SparkSession, root: str) -> DataFrame:
    return ops.project_hours_total(read_table(spark, root, "timesheets"))


def department_hours(spark: SparkSession, root: str) -> DataFrame:
    return ops.department_hours(*_tables(spark, root, "timesheets", "employees", "departments"))


def deduplicated_timesheets(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_rows(read_table(spark, root, "timesheets"))


def latest_salary_per_employee(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_salary_per_employee(read_table(spark, root, "salary_history"))


def salary_quantiles_by_department(spark: SparkSession, root: str) -> DataFrame:
    return ops.salary_quantiles_by_department(
        *_tables(spark, root, "salary_history", "employees", "departments")
    )


def approx_distinct_employees_per_project(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_employees_per_project(read_table(spark, root, "timesheets"))


def _duplicate_keys(spark: SparkSession, root: str, table: str) -> DataFrame:
    return checks.duplicate_keys(read_table(spark, root, table), HR_TABLES[table].key)


def timesheet_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return _duplicate_keys(spark, root, "timesheets")


def employee_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return _duplicate_keys(spark, root, "employees")


def salary_entry_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return _duplicate_keys(spark, root, "salary_history")


def project_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return _duplicate_keys(spark, root, "projects")


def department_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return _duplicate_keys(spark, root, "departments")


def _orphans(spark: SparkSession, root: str, child: str, parent: str, fk: str) -> DataFrame:
    c, p = _tables(spark, root, child, parent)
    return checks.orphans(c, p, fk)


def employee_department_orphans(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "employees", "departments", "department_id")


def salary_employee_orphans(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "salary_history", "employees", "employee_id")


def timesheet_employee_orphans(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "timesheets", "employees", "employee_id")


def timesheet_project_orphans(spark: SparkSession, root: str) -> DataFrame:
    return _orphans(spark, root, "timesheets", "projects", "project_id")


def timesheet_hours_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    return checks.hours_out_of_range(read_table(spark, root, "timesheets"))


def salary_changes_before_join(spark: SparkSession, root: str) -> DataFrame:
    return checks.changes_before_join(*_tables(spark, root, "salary_history", "employees"))


def project_labor_cost(spark: SparkSession, root: str) -> DataFrame:
    """What the hours booked on each project cost, against its budget."""
    return salaries.project_labor_cost(*_tables(spark, root, "timesheets", "salary_history", "projects"))


def salary_chain_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Salary changes that do not start from the salary set before."""
    return salaries.salary_chain_breaks(read_table(spark, root, "salary_history"))


def department_payroll_by_month(spark: SparkSession, root: str) -> DataFrame:
    """What each department's staff costs per month."""
    return salaries.department_payroll_by_month(
        *_tables(spark, root, "salary_history", "employees", "departments")
    )


def employee_work_streaks(spark: SparkSession, root: str) -> DataFrame:
    """The longest run of days each employee worked without a day off."""
    return ops.employee_work_streaks(read_table(spark, root, "timesheets"))


def hr_conformance_report(spark: SparkSession, root: str) -> DataFrame:
    return checks.conformance_report({n: read_table(spark, root, n) for n in HR_TABLES})


def hr_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """The rows that break a declared constraint, one per check and column."""
    return checks.constraint_violations(dict(zip(HR_TABLES, _tables(spark, root, *HR_TABLES))))


def consistent_hr_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Copy the HR tables so that every declared constraint holds; returns the rows left out.

    Parents come first, so rows that refer to a row left out follow it. Each run
    writes a new version under ``folder``: the tables as <name>.parquet, then left_out.
    """
    version = next_version(folder or job_folder(spark, "consistent_hr_tables"))
    kept: dict[str, DataFrame] = {}
    left_out = []
    for name in ("departments", "employees", "projects", "salary_history", "timesheets"):
        spec = HR_TABLES[name]
        judged = stored(checks.reasons_to_leave_out(read_table(spark, root, name), spec, kept), "judged-rows")
        judged.where("reason IS NULL").drop("reason").write.parquet(f"{version}/{name}.parquet")
        kept[name] = read_table(spark, version, name)
        left_out.append(
            judged.where("reason IS NOT NULL").select(
                F.lit(name).alias("table_name"),
                "reason",
                F.col(spec.key).alias("row_key"),
                F.array(*(F.col(c).cast("string") for c in spec.columns)).alias("row_values"),
            )
        )
    reduce(DataFrame.unionByName, left_out).write.parquet(f"{version}/left_out")
    return spark.read.parquet(f"{version}/left_out")


def scan_hr_table(spark: SparkSession, root: str, name: str = "timesheets") -> DataFrame:
    """Every row of a named HR table, read through the session catalog."""
    if name not in HR_TABLES:
        raise ValueError(f"unknown HR table {name!r}")
    register_sources(spark, root, [name])
    return spark.table(name)


def _rounded_mean_sql(total: str, count: str) -> str:
    units = f"CAST({total} * 100 AS DECIMAL(38,0))"
    return (
        f"CAST(CASE WHEN {count} > 0 THEN "
        f"CAST(sign({units}) * ((2 * abs({units}) + {count}) div (2 * {count})) AS DECIMAL(38,0)) / 100 "
        f"END AS DECIMAL(18,2))"
    )


# The two warehouse views as Spark SQL over the table names, so that every
# read re-resolves the tables and sees their current rows. Salaries are
# summed per employee before the joins.
DEPARTMENT_SALARY_AVG_VIEW = f"""
SELECT d.department_name, {_rounded_mean_sql('sum(s.salary_sum)', 'sum(s.salary_n)')}
FROM (SELECT employee_id, sum(new_salary) AS salary_sum, count(new_salary) AS salary_n
      FROM salary_history WHERE employee_id IS NOT NULL GROUP BY employee_id) s
JOIN employees e ON s.employee_id = e.employee_id
JOIN departments d ON e.department_id = d.department_id
GROUP BY d.department_name
"""

EMPLOYEE_PROJECT_SUMMARY_VIEW = """
SELECT concat(e.first_name, ' ', e.last_name), p.project_name, t.work_date, t.hours_worked
FROM timesheets t
JOIN employees e ON t.employee_id = e.employee_id
JOIN projects p ON t.project_id = p.project_id
"""


def create_hr_views(spark: SparkSession) -> None:
    """Create or replace the two views over the tables named in the catalog."""
    replace_view(
        spark, "department_salary_avg", ["department_name", "avg_salary"], DEPARTMENT_SALARY_AVG_VIEW
    )
    replace_view(
        spark,
        "employee_project_summary",
        ["employee_name", "project_name", "work_date", "hours_worked"],
        EMPLOYEE_PROJECT_SUMMARY_VIEW,
    )


def refresh_hr_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the HR tables of ``root`` and (re)create both views.

    Returns each view's name with the number of rows it reads now.
    """
    register_sources(spark, root, list(HR_TABLES))
    create_hr_views(spark)
    counts = [
        spark.table(v).agg(F.lit(v).alias("view_name"), F.count(F.lit(1)).alias("n_rows"))
        for v in ("department_salary_avg", "employee_project_summary")
    ]
    return counts[0].unionByName(counts[1])
