"""The data dictionary on table definitions made up for the tests."""

import pytest

from hrlake.operators.columns import declared_columns
from hrlake.plans import corpus

SCHEMA = "database_name string, schema_name string, object_name string, object_type string, ddl string"


@pytest.fixture
def declared(spark):
    def columns_of(*ddls, schema="STAFF", kind="BASE TABLE"):
        rows = [("HRDB", schema, f"T{i}", kind, ddl) for i, ddl in enumerate(ddls)]
        found = declared_columns(spark.createDataFrame(rows, SCHEMA)).collect()
        return sorted(tuple(r)[1:] if len(ddls) == 1 else tuple(r) for r in found)

    return columns_of


def test_constraints_with_columns_and_apart(declared):
    assert declared(
        """create or replace table hrdb.staff.t (
            id number(38, 0) not null, -- a comment, with a comma
            Dept varchar (50) /* NOT NULL */ default 'a, (b' not null,
            boss number references hrdb.staff."Boss List" (id),
            note string comment 'not null primary key',
            hours number(5,2) check (hours is not null),
            constraint pk primary key (ID, dept),
            foreign key (dept) references Hrdb . staff.departments(department_id),
            unique (note), check (hours > 0)
        ) comment = 'x, y' cluster by (id, dept);"""
    ) == [
        (1, "ID", "NUMBER(38,0)", True, True, None),
        (2, "DEPT", "VARCHAR(50)", True, True, "HRDB . STAFF.DEPARTMENTS"),
        (3, "BOSS", "NUMBER", False, False, "HRDB.STAFF.Boss List"),
        (4, "NOTE", "STRING", False, False, None),
        (5, "HOURS", "NUMBER(5,2)", False, False, None),
    ]


def test_quoted_names_and_quotes_within_names(declared):
    assert declared(
        'CREATE TABLE "a(b".t ("Net, (pay)" date NOT NULL, in"ch int, "say ""hi""" int primary key, "primary" date,'
        ' k double precision, at timestamp(3) with time zone, foreign key ("Net, (pay)", in"ch) references "P.q")'
    ) == [
        (1, "Net, (pay)", "DATE", True, False, "P.q"),
        (2, 'IN"CH', "INT", False, False, "P.q"),
        (3, 'say "hi"', "INT", False, True, None),
        (4, "primary", "DATE", False, False, None),
        (5, "K", "DOUBLEPRECISION", False, False, None),
        (6, "AT", "TIMESTAMP(3)WITHTIMEZONE", False, False, None),
    ]


def test_names_with_spaces(declared):
    assert declared(
        "-- made; up\nCreate Table Hrdb.Hr Ops.odd\"name_1 (a int references Hrdb.Hr Ops.Boss not null, b int,"
        " foreign key (b) references hrdb.Hr Ops.odd\"name_2 (id) on delete cascade)"
    ) == [(1, "A", "INT", True, False, "HRDB.HR OPS.BOSS"), (2, "B", "INT", False, False, 'HRDB.HR OPS.ODD"NAME_2')]


def test_tables_without_a_column_list(declared):
    assert declared(None, "", "create table t as select f(a, b) from x", "create table t cluster by (a) as select 1") == []
    assert declared("create table t (a int)", schema="PUBLIC") == declared("create table t (a int)", kind="VIEW") == []
    wide = "create table t (" + ", ".join(f"c{i} number(5,2) not null" for i in range(3000)) + ")"
    assert len(declared(wide)) == 3000


def test_case_of_the_text_does_not_matter(spark, small_dir):
    objects = spark.read.parquet(f"{small_dir}/catalog_objects.parquet").where("ddl NOT LIKE '%\"%'")
    as_written, lowered = (declared_columns(o).collect() for o in (objects, objects.selectExpr("* EXCEPT (ddl)", "lower(ddl) ddl")))
    assert as_written and sorted(as_written, key=str) == sorted(lowered, key=str)
    assert corpus.warehouse_columns(spark, small_dir).count() >= len(as_written)
