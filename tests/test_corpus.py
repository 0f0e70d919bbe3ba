"""Release lists, script corpora and catalog listings on rows built here.

The SQL texts and catalog rows are made up for the tests.
"""

from pyspark.sql import functions as F

from hrlake.operators import ddl, statements
from hrlake.schema import CATALOG_OBJECTS_SCHEMA, RELEASE_LINES_SCHEMA, SCRIPT_FILES_SCHEMA


def _corpus(spark):
    lines = spark.createDataFrame(
        [
            (1, "db/Views/v1.sql"),
            (2, "  "),
            (3, "\tdb/Tables/t1.sql \r"),
            (4, "db/misc/m.sql"),
            (5, "db/Tables/gone.sql"),
            (6, "db/Procedures/p.sql"),
            (7, "db/Tables/t1.sql"),
            (8, "db/tables/T1.SQL"),
        ],
        RELEASE_LINES_SCHEMA,
    )
    scripts = spark.createDataFrame(
        [
            ("db/Views/v1.sql", "create view v1 as select 1;\r\n"),
            ("db/Tables/t1.sql", "use db;\ncreate table t1 (i int);\ninsert into t1 values (1)"),
            ("db/misc/m.sql", "select 1;\n"),
            ("db/Procedures/p.sql", "create or replace procedure p() as $$ a;\n b; $$;\n"),
        ],
        SCRIPT_FILES_SCHEMA,
    )
    return lines, scripts


def test_statement_catalog_in_deploy_order(spark):
    lines, scripts = _corpus(spark)
    rows = statements.statement_catalog(lines, scripts).collect()
    got = [(r["category"], r["line_no"], r["stmt_no"], r["stmt"], r["is_block"]) for r in rows]
    assert got == [
        ("TABLES", 3, 1, "use db", False),
        ("TABLES", 3, 2, "create table t1 (i int)", False),
        ("TABLES", 3, 3, "insert into t1 values (1)", False),
        ("TABLES", 7, 1, "use db", False),
        ("TABLES", 7, 2, "create table t1 (i int)", False),
        ("TABLES", 7, 3, "insert into t1 values (1)", False),
        ("VIEWS", 1, 1, "create view v1 as select 1", False),
        ("PROCEDURES", 6, 1, "create or replace procedure p() as $$ a;\n b; $$;\n", True),
    ]


def test_release_report_and_missing_paths(spark):
    lines, scripts = _corpus(spark)
    report = {r["line_no"]: (r["status"], r["n_statements"]) for r in
              statements.release_deploy_report(lines, scripts).collect()}
    assert report == {
        1: ("found", 1), 2: ("blank", None), 3: ("found", 3), 4: ("uncategorized", None),
        5: ("missing", None), 6: ("found", 1), 7: ("found", 3), 8: ("missing", None),
    }
    missing = [r["line_no"] for r in
               statements.missing_release_paths(lines, scripts).orderBy("line_no").collect()]
    assert missing == [5, 8]
    dups = statements.duplicate_release_lines(lines).collect()
    assert [(r["path"], r["n_lines"]) for r in dups] == [("db/Tables/t1.sql", 2)]


def test_deploy_order_numbers_rows_without_gaps(spark):
    lines = spark.createDataFrame(
        [(i, f"db/{['Tables', 'Views', 'Procedures'][i % 3]}/s{i % 50}.sql") for i in range(1, 3001)],
        RELEASE_LINES_SCHEMA,
    )
    scripts = spark.createDataFrame(
        [(f"db/{f}/s{i}.sql", "select 1;\n") for f in ("Tables", "Views", "Procedures")
         for i in range(50)],
        SCRIPT_FILES_SCHEMA,
    )
    out = statements.deploy_order_by_category(lines, scripts).collect()
    assert sorted(r["seq"] for r in out) == list(range(1, 3001))
    by_seq = [(r["category"], r["line_no"]) for r in sorted(out, key=lambda r: r["seq"])]
    rank = {"TABLES": 1, "VIEWS": 2, "PROCEDURES": 3}
    assert by_seq == sorted(by_seq, key=lambda x: (rank[x[0]], x[1]))


def test_category_counts(spark):
    _, scripts = _corpus(spark)
    got = {r["category"]: (r["n_files"], r["n_statements"], r["n_blocks"])
           for r in statements.script_category_counts(scripts).collect()}
    assert got == {"TABLES": (1, 3, 0), "VIEWS": (1, 1, 0), "PROCEDURES": (1, 1, 1),
                   None: (1, 1, 0)}


def _objects(spark):
    return spark.createDataFrame(
        [
            ("HRDB", "STAFF", "Employees", "BASE TABLE", " create table x (a int);;\n"),
            ("HRDB", "STAFF", "EMPLOYEES", "BASE TABLE", "create table y (a int)"),
            ("HRDB", "STAFF", "v", "VIEW", "create view v as select 'from' from t ;"),
            ("HRDB", "STAFF", "p", "PROCEDURE", None),
            ("HRDB", "STAFF", "f", "FUNCTION", "create function f()"),
            ("HRDB", "PUBLIC", "t", "BASE TABLE", "create table t (a int)"),
            ("HRDB", "public", "t", "BASE TABLE", "create table t (a int)"),
            ("HRDB", "INFORMATION_SCHEMA", "c", "VIEW", "create view c as select 1"),
        ],
        CATALOG_OBJECTS_SCHEMA,
    )


def test_ddl_snapshot_and_collisions(spark):
    snap = ddl.ddl_snapshot(_objects(spark))
    got = {r["qualified_name"]: (r["path"], r["ddl"]) for r in snap.collect()}
    assert got == {
        'HRDB.STAFF."Employees"': ("HRDB/STAFF/Tables/EMPLOYEES.sql", "CREATE TABLE x (a int);\n"),
        'HRDB.STAFF."EMPLOYEES"': ("HRDB/STAFF/Tables/EMPLOYEES.sql", "CREATE TABLE y (a int);\n"),
        'HRDB.STAFF."v"': ("HRDB/STAFF/Views/V.sql", "CREATE VIEW v AS SELECT 'from' FROM t ;\n"),
        'HRDB.public."t"': ("HRDB/PUBLIC/Tables/T.sql", "CREATE TABLE t (a int);\n"),
    }
    coll = ddl.ddl_path_collisions(snap).collect()
    assert [(r["path"], r["n_objects"]) for r in coll] == [("HRDB/STAFF/Tables/EMPLOYEES.sql", 2)]
    paths = {r["qualified_name"] for r in ddl.object_paths(_objects(spark)).collect()}
    assert 'HRDB.STAFF."p"()' in paths


def test_schema_and_kind_selection(spark):
    objs = _objects(spark)
    schemas = {(r[0], r[1]) for r in ddl.user_schemas(objs).collect()}
    assert schemas == {("HRDB", "STAFF"), ("HRDB", "public")}
    views = [r["object_name"] for r in ddl.objects_by_type(objs, "VIEWS", "STAFF").collect()]
    assert views == ["v"]
    here = spark.catalog.currentDatabase()
    local = spark.createDataFrame(
        [("HRDB", here, "t1", "BASE TABLE", None), ("HRDB", "elsewhere", "t2", "BASE TABLE", None)],
        CATALOG_OBJECTS_SCHEMA,
    )
    assert [r["object_name"] for r in ddl.objects_by_type(local, "TABLES", None).collect()] == ["t1"]
    try:
        ddl.objects_by_type(objs, "FUNCTIONS", "STAFF")
    except ValueError:
        pass
    else:
        raise AssertionError("unknown kinds must be rejected")
    drops = [r["stmt"] for r in ddl.drop_table_statements(objs, "HRDB", "STAFF").collect()]
    assert sorted(drops) == ['DROP TABLE IF EXISTS "STAFF"."EMPLOYEES";',
                             'DROP TABLE IF EXISTS "STAFF"."Employees";']
    assert objs.where(F.col("ddl").isNull()).count() == 1
