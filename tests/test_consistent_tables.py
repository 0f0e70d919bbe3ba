"""Copies of the HR tables in which every declared constraint holds."""

from datetime import date

import pytest

from hrlake.plans import hr
from hrlake.schema import HR_TABLES, SOURCE_SCHEMAS
from hrlake.sources.tables import read_table
from hrlake.sources.versions import current_version

TABLES = {
    "departments": [(1, "Eng"), (1, "Eng"), (2, "Ops"), (2, "Operations"), (3, "x" * 101), (None, "Lost"), (4, None)],
    "employees": [(10, "A", "B", 1, None), (11, "C", "D", 2, None), (12, "E", "F", None, None), (13, "y" * 51, "G", 99, None)],
    "projects": [(100, "P", None)],
    "salary_history": [(1, 10, None, None, None), (2, 11, None, None, None), (3, None, None, None, None)],
    "timesheets": [(1, 12, 100, date(2024, 1, 1), None), (2, 10, 101, None, None), (3, 13, None, None, None), (4, None, None, None, None)],
}


def test_rows_left_out_and_why(spark, tmp_path):
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = hr.consistent_hr_tables(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted((r["table_name"], str(r["row_key"]), r["reason"]) for r in got) == [
        ("departments", "2", "duplicate_key"), ("departments", "2", "duplicate_key"), ("departments", "3", "too_long"),
        ("departments", "None", "null_key"), ("employees", "11", "orphan"), ("employees", "13", "too_long"),
        ("salary_history", "2", "orphan"), ("timesheets", "2", "orphan"), ("timesheets", "3", "orphan"),
    ]
    assert ["2", "10", "101", None, None] in [r["row_values"] for r in got]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_copies_hold_every_constraint(spark, data_root, tmp_path, name):
    root = f"{data_root}/{name}"
    left_out = hr.consistent_hr_tables(spark, root, str(tmp_path))
    copies = current_version(spark, str(tmp_path), "left_out")
    assert hr.hr_conformance_report(spark, copies).where("n_violations > 0").isEmpty()
    lost = {r["table_name"]: r["count"] for r in left_out.groupBy("table_name").count().collect()}
    for table in HR_TABLES:
        assert read_table(spark, copies, table).count() + lost.get(table, 0) == read_table(spark, root, table).distinct().count()
