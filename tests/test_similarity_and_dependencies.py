"""Near-duplicate scripts against a brute-force Jaccard, view depths on
made-up scripts, and the stored DDL snapshot read back."""

import itertools
from collections import Counter

import duckdb
import regex

from hrlake.operators import ddl, similarity
from hrlake.operators.dependencies import view_dependency_order
from hrlake.operators.similarity import near_duplicate_pairs
from hrlake.plans import corpus
from hrlake.schema import CATALOG_OBJECTS_SCHEMA, SCRIPT_FILES_SCHEMA
from hrlake.sources.snapshot import read_ddl_snapshot, write_ddl_snapshot


def _brute_force(rows, threshold=0.8):
    sets = {}
    for path, text in rows:
        toks = regex.findall(r"[\p{L}\p{N}_]+", text.lower())
        if len(toks) >= 3:
            sets[path] = {tuple(toks[i : i + 3]) for i in range(len(toks) - 2)}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_near_duplicates_match_brute_force(spark, small_dir):
    got = {(r[0], r[1]): r[2] for r in corpus.near_duplicate_scripts(spark, small_dir).collect()}
    rows = duckdb.sql(
        f"SELECT path, sql_text FROM read_parquet('{small_dir}/script_files.parquet')"
    ).fetchall()
    want = _brute_force(rows)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_near_duplicates_on_built_texts(spark):
    base = " ".join(f"w{i}" for i in range(40))
    rows = [
        ("a", base),
        ("b", base),
        ("c", base + " extra"),
        ("d", base.replace("w20", "changed")),
        ("e", "Ünïcode wörds Ünïcode wörds again and again"),
        ("f", "ünïcode WÖRDS ünïcode wörds again and again"),
        ("g", "too short"),
        ("h", ""),
        ("z", " ".join(f"v{i}" for i in range(40))),
    ]
    df = spark.createDataFrame(rows, SCRIPT_FILES_SCHEMA)
    got = {(r[0], r[1]): round(r[2], 6) for r in near_duplicate_pairs(df).collect()}
    want = {k: round(v, 6) for k, v in _brute_force(rows).items()}
    assert got == want
    assert ("a", "b") in got and ("e", "f") in got


def test_scripts_of_one_template_are_compared_once(spark, monkeypatch):
    # Made-up scripts: two templates that differ in a word, a table name in each script
    # that no other has, and copies.
    monkeypatch.setattr(similarity, "PART_SIZE", 3)
    columns = " ".join(f"column{i}" for i in range(40))
    rows = [(f"{i:02}", f"create view name{i} as select {columns}") for i in range(12)]
    rows += [(f"{i:02}", f"create view name{i} as select {columns} limit") for i in range(12, 20)]
    rows += [("copy1", rows[0][1]), ("copy2", rows[0][1]), ("other", "drop table nothing like it")]
    df = spark.createDataFrame(rows, SCRIPT_FILES_SCHEMA)
    classes = similarity.similarity_classes(similarity.shingle_sets(df, "path", "sql_text"))
    assert classes.select("class_id").distinct().count() == 3
    got = {(r[0], r[1]): round(r[2], 9) for r in near_duplicate_pairs(df).collect()}
    assert got == {k: round(v, 9) for k, v in _brute_force(rows).items()}
    assert len(got) == near_duplicate_pairs(df).count() == 22 * 21 // 2


def test_view_depths_follow_reads(spark):
    # Made-up scripts: a chain of views, a cycle, a table and a comment
    # that mentions a view.
    rows = [
        ("t.sql", "create table base (i int);"),
        ("v1.sql", "create or replace view db.s.v1 as select * from db.s.base;"),
        ("v2.sql", 'CREATE VIEW "V2" AS SELECT * FROM v1 JOIN base ON 1=1;'),
        ("v3.sql", "create view v3 as select * from V2 -- from v9\nwhere x = 'join v9';"),
        ("c1.sql", "create view c1 as select * from c2;"),
        ("c2.sql", "create view c2 as select * from c1;"),
        ("v9.sql", "create view v9 as select 1;"),
    ]
    df = spark.createDataFrame(rows, SCRIPT_FILES_SCHEMA)
    got = {r["path"]: (r["view_name"], r["n_view_reads"], r["depth"])
           for r in view_dependency_order(spark, df).collect()}
    assert got == {
        "v1.sql": ("V1", 0, 1),
        "v2.sql": ("V2", 1, 2),
        "v3.sql": ("V3", 1, 3),
        "c1.sql": ("C1", 1, None),
        "c2.sql": ("C2", 1, None),
        "v9.sql": ("V9", 0, 1),
    }


def test_view_levels_are_not_broadcast(spark, capsys):
    # Made-up scripts. The levels of all views would add up in the driver's memory.
    rows = [("v1.sql", "create view v1 as select 1;"), ("v2.sql", "create view v2 as select * from v1;")]
    view_dependency_order(spark, spark.createDataFrame(rows, SCRIPT_FILES_SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_ddl_snapshot_store_reads_back(spark, tmp_path):
    objects = spark.createDataFrame(
        [
            ("HRDB", "2024", "Employees", "BASE TABLE", "create table x (a int);"),
            ("HRDB", "2024", "EMPLOYEES", "BASE TABLE", "create table y (a int)"),
            ("HRDB", "HR Ops", 'odd"name', "VIEW", "create view v as select 1"),
            ("HRDB", "HR Ops", "p", "PROCEDURE", "create procedure p() as $$ x $$"),
        ],
        CATALOG_OBJECTS_SCHEMA,
    )
    snap = ddl.ddl_snapshot(objects)
    location = str(tmp_path / "snapshot")
    write_ddl_snapshot(snap, location)
    back = read_ddl_snapshot(spark, location)
    assert Counter(tuple(r)[:4] for r in back.collect()) == Counter(map(tuple, snap.collect()))
    dirs = {(r["database_dir"], r["schema_dir"], r["folder"]) for r in back.collect()}
    assert dirs == {("HRDB", "2024", "Tables"), ("HRDB", "HR OPS", "Views"),
                    ("HRDB", "HR OPS", "Procedures")}
    assert back.where("schema_dir = '2024' AND folder = 'Tables'").count() == 2
