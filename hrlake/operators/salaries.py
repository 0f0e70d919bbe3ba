"""Salaries over time: what was in force on a date, and what it cost.

A change holds from its date until the employee's next one. Changes without date or new
salary set nothing. Of several on one day the larger entry_id counts, then the larger
new salary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hrlake.operators.ordering import with_previous

HOURS_PER_YEAR = 2080
AMOUNT = DecimalType(30, 2)
WHOLE = DecimalType(38, 0)


def divided_amount(total: Column, scale: int, divisor: int) -> Column:
    """total / divisor, rounded once to cents with halves away from zero.

    ``total`` is a decimal of at most ``scale`` >= 2 places. The work is done on whole
    numbers, so no rounding before the last one can move the result.
    """
    units = F.abs(total * F.lit(10**scale)).cast(WHOLE)
    per_cent = F.lit(divisor * 10 ** (scale - 2)).cast(WHOLE)
    twice = units * 2 + per_cent
    cents = ((twice - F.pmod(twice, per_cent * 2)) / (per_cent * 2)).cast(WHOLE)
    return (F.when(total < 0, -cents).otherwise(cents) / 100).cast(AMOUNT)


def _effective(salary_history: DataFrame) -> DataFrame:
    return salary_history.where("employee_id IS NOT NULL AND change_date IS NOT NULL AND new_salary IS NOT NULL")


def salary_on_days(salary_history: DataFrame, days: DataFrame) -> DataFrame:
    """(employee_id, day, salary) in force on each given (employee_id, day).

    Pairs without a salary by then are left out. Both sides are first reduced to one
    row per employee and day. So the window over an employee's days is as long as the
    calendar at most, no matter how many rows the employee has.
    """
    changes = (
        _effective(salary_history)
        .groupBy("employee_id", F.col("change_date").alias("day"))
        .agg(F.max(F.struct("entry_id", "new_salary")).alias("change"))
    )
    asked = days.select("employee_id", "day").dropna().distinct().withColumn("asked", F.lit(True))
    events = (
        changes.select("employee_id", "day", F.col("change.new_salary").alias("salary"))
        .unionByName(asked, allowMissingColumns=True)
        .groupBy("employee_id", "day")
        .agg(F.max("salary").alias("salary"), F.max("asked").alias("asked"))
    )
    until_day = Window.partitionBy("employee_id").orderBy("day")
    return (
        events.withColumn("salary", F.last("salary", ignorenulls=True).over(until_day))
        .where("asked AND salary IS NOT NULL")
        .drop("asked")
    )


def project_labor_cost(
    timesheets: DataFrame,
    salary_history: DataFrame,
    projects: DataFrame,
    hours_per_year: int = HOURS_PER_YEAR,
) -> DataFrame:
    """Cost of the hours booked on each project, against its budget.

    An hour costs the yearly salary in force on its work date, divided by
    ``hours_per_year``. Rows without employee, date, hours or salary are counted as
    unpriced. A project listed several times has the largest of its budgets.
    """
    booked = (
        timesheets.where("project_id IS NOT NULL")
        .groupBy("project_id", "employee_id", F.col("work_date").alias("day"))
        .agg(
            F.sum("hours_worked").alias("hours"),
            F.count("*").alias("n"),
            F.count("hours_worked").alias("n_with_hours"),
        )
    )
    worked = timesheets.select("employee_id", F.col("work_date").alias("day"))
    priced = booked.join(salary_on_days(salary_history, worked), ["employee_id", "day"], "left")
    n_priced = F.when(F.col("salary").isNotNull(), F.col("n_with_hours")).otherwise(0)
    costs = priced.groupBy("project_id").agg(
        F.sum(F.col("hours") * F.col("salary")).alias("total"),
        F.sum(F.col("n") - n_priced).alias("n_unpriced"),
    )
    budgets = projects.groupBy("project_id").agg(F.max("budget").alias("budget"))
    return (
        costs.withColumn("cost", divided_amount(F.col("total"), 4, hours_per_year))
        .join(budgets, "project_id", "left")
        .select(
            "project_id", "cost", "n_unpriced", "budget", (F.col("budget") - F.col("cost")).cast(AMOUNT).alias("remaining")
        )
    )


def salary_chain_breaks(salary_history: DataFrame) -> DataFrame:
    """Changes whose old salary is not what the employee's previous change set.

    Changes follow each other by date, then entry_id, new and old salary, NULL lowest.
    Exact repeats count once, and changes without employee or date take no part. NULL
    equals NULL. An employee's first change has nothing to continue.
    """
    changes = salary_history.where("employee_id IS NOT NULL AND change_date IS NOT NULL").distinct()
    order = ["employee_id", "change_date", "entry_id", "new_salary", "old_salary"]
    return (
        with_previous(changes, order, ["employee_id", "entry_id", "new_salary"], "previous")
        .where("previous.employee_id = employee_id AND NOT old_salary <=> previous.new_salary")
        .select(
            "entry_id", "employee_id", "change_date", "old_salary", "new_salary",
            F.col("previous.entry_id").alias("previous_entry_id"),
            F.col("previous.new_salary").alias("previous_salary"),
        )
    )


def department_payroll_by_month(
    salary_history: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Monthly payroll and paid employees of each department name.

    The salary in force on a month's last day counts for that month, for every present
    department name of the employee. Only what changes from month to month is
    aggregated. A running sum over a department's months gives the totals, so an
    employee costs as many rows as changes and not as months.
    """
    month = F.trunc("change_date", "month")
    by_month = (
        _effective(salary_history)
        .groupBy("employee_id", month.alias("month"))
        .agg(F.max(F.struct("change_date", "entry_id", "new_salary")).alias("change"))
        .select("employee_id", "month", F.col("change.new_salary").alias("salary"))
    )
    earlier = F.lag("salary").over(Window.partitionBy("employee_id").orderBy("month"))
    steps = by_month.select(
        "employee_id", "month", earlier.isNull().cast("long").alias("joined"),
        (F.col("salary") - F.coalesce(earlier, F.lit(0).cast("decimal(18,2)"))).alias("rise"),
    )
    names = (
        employees.select("employee_id", "department_id")
        .join(departments.select("department_id", "department_name"), "department_id")
        .select("employee_id", "department_name")
        .distinct()
    )
    changed = steps.join(names, "employee_id").groupBy("department_name", "month").agg(
        F.sum("joined").alias("joined"), F.sum("rise").alias("rise")
    )
    last_month = salary_history.agg(F.max(month)).scalar()
    ahead = F.lead("month").over(Window.partitionBy("department_name").orderBy("month"))
    so_far = Window.partitionBy("department_name").orderBy("month")
    return (
        changed.select(
            "department_name", "month", F.add_months(ahead, -1).alias("until"),
            F.sum("joined").over(so_far).alias("n_employees"), F.sum("rise").over(so_far).alias("yearly"),
        )
        .withColumn("until", F.coalesce("until", last_month))
        .select(
            F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("month"),
            "department_name",
            "n_employees",
            divided_amount(F.col("yearly"), 2, 12).alias("payroll"),
        )
    )
