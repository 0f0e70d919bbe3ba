"""Declared schemas of the HR warehouse and its raw inputs.

One TableSpec per table drives typed reads, table replacement and the
conformance checks: the Spark schema, the primary key, the declared text
lengths and the foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: str
    lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


MONEY = DecimalType(18, 2)
HOURS = DecimalType(5, 2)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


DEPARTMENTS = TableSpec(
    "departments",
    _struct(("department_id", LongType()), ("department_name", StringType())),
    key="department_id",
    lengths={"department_name": 100},
)

EMPLOYEES = TableSpec(
    "employees",
    _struct(
        ("employee_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("department_id", LongType()),
        ("join_date", DateType()),
    ),
    key="employee_id",
    lengths={"first_name": 50, "last_name": 50},
    foreign_keys=(ForeignKey("department_id", "departments", "department_id"),),
)

PROJECTS = TableSpec(
    "projects",
    _struct(("project_id", LongType()), ("project_name", StringType()), ("budget", MONEY)),
    key="project_id",
    lengths={"project_name": 100},
)

SALARY_HISTORY = TableSpec(
    "salary_history",
    _struct(
        ("entry_id", LongType()),
        ("employee_id", LongType()),
        ("change_date", DateType()),
        ("old_salary", MONEY),
        ("new_salary", MONEY),
    ),
    key="entry_id",
    foreign_keys=(ForeignKey("employee_id", "employees", "employee_id"),),
)

TIMESHEETS = TableSpec(
    "timesheets",
    _struct(
        ("timesheet_id", LongType()),
        ("employee_id", LongType()),
        ("project_id", LongType()),
        ("work_date", DateType()),
        ("hours_worked", HOURS),
    ),
    key="timesheet_id",
    foreign_keys=(
        ForeignKey("employee_id", "employees", "employee_id"),
        ForeignKey("project_id", "projects", "project_id"),
    ),
)

HR_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (DEPARTMENTS, EMPLOYEES, PROJECTS, SALARY_HISTORY, TIMESHEETS)
}

# Raw timesheet export: every value is text as delivered.
TIMESHEET_FEED_SCHEMA = StructType(
    [
        StructField("source_file", StringType(), True),
        StructField("line_in_file", LongType(), True),
        StructField("loaded_at", TimestampType(), True),
        StructField("timesheet_id", StringType(), True),
        StructField("employee_id", StringType(), True),
        StructField("project_id", StringType(), True),
        StructField("work_date", StringType(), True),
        StructField("hours_worked", StringType(), True),
    ]
)

RELEASE_LINES_SCHEMA = _struct(("line_no", LongType()), ("line", StringType()))

SCRIPT_FILES_SCHEMA = _struct(("path", StringType()), ("sql_text", StringType()))

CATALOG_OBJECTS_SCHEMA = _struct(
    ("database_name", StringType()),
    ("schema_name", StringType()),
    ("object_name", StringType()),
    ("object_type", StringType()),
    ("ddl", StringType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    **{name: spec.schema for name, spec in HR_TABLES.items()},
    "timesheet_feed": TIMESHEET_FEED_SCHEMA,
    "release_lines": RELEASE_LINES_SCHEMA,
    "script_files": SCRIPT_FILES_SCHEMA,
    "view_scripts": SCRIPT_FILES_SCHEMA,
    "catalog_objects": CATALOG_OBJECTS_SCHEMA,
}
