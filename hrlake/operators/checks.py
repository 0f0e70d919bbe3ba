"""Declared constraints of the HR tables, checked as Spark jobs.

Parquet tables keep no keys or NOT NULL flags, so each constraint becomes a
query returning (or counting) the rows that break it. None of the reports
assumes the checks pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.schema import HR_TABLES, TableSpec


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values held by two or more rows, with the row count."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def orphans(child: DataFrame, parent: DataFrame, fk: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent row.

    A left anti join on the key: only the parent's distinct keys are
    needed, and the planner broadcasts them when they are small.
    """
    pk = parent_key or fk
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti").select(child.columns)


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns of ``spec`` typed, plus ``errors``.

    Each value is read as text and cast to the declared type with
    try_cast; a non-NULL value that does not parse, overflows its
    precision or exceeds the declared length becomes NULL and its column
    name is added to ``errors`` (in column order). Rows are never dropped.
    """
    typed, failed = [], []
    for field in spec.schema.fields:
        text = F.col(field.name).cast("string")
        value = text.try_cast(field.dataType)
        bad = text.isNotNull() & value.isNull()
        if field.name in spec.lengths:
            bad = bad | (F.char_length(text) > spec.lengths[field.name])
        typed.append(F.when(~bad, value).alias(field.name))
        failed.append(F.when(bad, F.lit(field.name)))
    return df.select(*typed, F.array_compact(F.array(*failed)).alias("errors"))


def null_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.where(F.col(spec.key).isNull())


def too_long(df: DataFrame, column: str, limit: int) -> DataFrame:
    return df.where(F.char_length(column) > limit)


def conformance_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared constraint with its number of violations.

    Per table, NULL keys and over-long names are counted in one pass;
    duplicate keys and orphans are one aggregation or anti join each.
    """
    parts: list[DataFrame] = []
    for name, spec in HR_TABLES.items():
        df = tables[name]
        counts = [F.count_if(F.col(spec.key).isNull()).alias(f"null_key|{spec.key}")]
        for col, limit in spec.lengths.items():
            counts.append(F.count_if(F.char_length(col) > limit).alias(f"too_long|{col}"))
        row = df.agg(*counts)
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c.split("|")[0]).alias("check_name"),
                        F.lit(c.split("|")[1]).alias("column_name"),
                        F.col(f"`{c}`").alias("n_violations"),
                    )
                    for c in row.columns
                ]
            )
        )
        parts.append(row.select(F.lit(name).alias("table_name"), stack.alias("s")).select(
            "table_name", "s.*"
        ))
        parts.append(
            duplicate_keys(df, spec.key).agg(
                F.lit(name).alias("table_name"),
                F.lit("duplicate_key").alias("check_name"),
                F.lit(spec.key).alias("column_name"),
                F.count(F.lit(1)).alias("n_violations"),
            )
        )
        for fk in spec.foreign_keys:
            parts.append(
                orphans(df, tables[fk.parent], fk.column, fk.parent_column).agg(
                    F.lit(name).alias("table_name"),
                    F.lit("orphan").alias("check_name"),
                    F.lit(fk.column).alias("column_name"),
                    F.count(F.lit(1)).alias("n_violations"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows behind every count of the conformance report.

    One row per violating table row, check and column, with the row's key and
    its columns as text. A duplicate key gives all its rows.
    """
    parts: list[DataFrame] = []
    for name, spec in HR_TABLES.items():
        df = tables[name]

        def found(rows: DataFrame, check: str, column: str, name=name, spec=spec) -> DataFrame:
            values = F.array(*(F.col(f.name).cast("string") for f in spec.schema.fields))
            return rows.select(
                F.lit(name).alias("table_name"),
                F.lit(check).alias("check_name"),
                F.lit(column).alias("column_name"),
                F.col(spec.key).alias("row_key"),
                values.alias("row_values"),
            )

        parts.append(found(null_keys(df, spec), "null_key", spec.key))
        repeated = df.join(duplicate_keys(df, spec.key).select(spec.key), spec.key, "left_semi")
        parts.append(found(repeated, "duplicate_key", spec.key))
        parts += [found(too_long(df, c, limit), "too_long", c) for c, limit in spec.lengths.items()]
        for fk in spec.foreign_keys:
            lost = orphans(df, tables[fk.parent], fk.column, fk.parent_column)
            parts.append(found(lost, "orphan", fk.column))
    return reduce(DataFrame.unionByName, parts)


def reasons_to_leave_out(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows with ``reason``: the first constraint that keeps a row out, or NULL.

    A key that different rows share keeps out all of them, since nothing tells which is
    right. ``parents`` holds the rows kept of the tables that foreign keys refer to.
    """
    rows = df.select(spec.columns).distinct()
    shared = duplicate_keys(rows, spec.key).select(F.col(spec.key).alias("_shared"))
    judged = rows.join(shared, F.col(spec.key) == F.col("_shared"), "left")
    long = reduce(lambda a, c: a | (F.char_length(c) > spec.lengths[c]), spec.lengths, F.lit(False))
    reason = (
        F.when(F.col(spec.key).isNull(), "null_key")
        .when(long, "too_long")
        .when(F.col("_shared").isNotNull(), "duplicate_key")
    )
    for i, fk in enumerate(spec.foreign_keys):
        kept = parents[fk.parent].select(F.col(fk.parent_column).alias(f"_parent{i}"))
        judged = judged.join(kept, F.col(fk.column) == F.col(f"_parent{i}"), "left")
        reason = reason.when(F.col(fk.column).isNotNull() & F.col(f"_parent{i}").isNull(), "orphan")
    return judged.select(*spec.columns, reason.alias("reason"))


def hours_out_of_range(timesheets: DataFrame, low: float = 0.0, high: float = 24.0) -> DataFrame:
    """Timesheet rows whose hours are negative or more than a day holds.

    NULL hours are not judged here (the NOT NULL checks cover them).
    Zero hours pass: an entry may record no time.
    """
    h, kind = F.col("hours_worked"), timesheets.schema["hours_worked"].dataType
    # Limits of the column's own type, so that the filter reaches the scan.
    return timesheets.where(
        h.isNotNull() & ((h < F.lit(low).cast(kind)) | (h > F.lit(high).cast(kind)))
    )


def changes_before_join(salary_history: DataFrame, employees: DataFrame) -> DataFrame:
    """Salary changes dated before the employee first joined.

    An employee listed several times (re-hires) is compared with the
    earliest of their join dates, reduced to one row per employee before
    the join, so a repeated key neither multiplies nor drops history rows.
    Rows without a change date, employee or known join date are not judged.
    """
    first_join = (
        employees.where(F.col("employee_id").isNotNull() & F.col("join_date").isNotNull())
        .groupBy("employee_id")
        .agg(F.min("join_date").alias("first_join_date"))
    )
    dated = salary_history.where(
        F.col("employee_id").isNotNull() & F.col("change_date").isNotNull()
    )
    return (
        dated.join(first_join, "employee_id")
        .where(F.col("change_date") < F.col("first_join_date"))
        .select(*salary_history.columns, "first_join_date")
    )
