"""Tasks that need the same memory however large the tables are."""

from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from hrlake import session
from hrlake.operators import feed, hr
from hrlake.schema import TIMESHEETS


def _timesheets(spark):
    day = date(2024, 1, 1)
    rows = [(i, i % 3, 1, day + timedelta(i // 3 + (i >= 9)), 8) for i in range(20)]
    hours = "timesheet_id long, employee_id long, project_id long, work_date date, hours_worked int"
    df = spark.createDataFrame(rows, hours)
    return df.select(*(df[f.name].cast(f.dataType) for f in TIMESHEETS.schema))


def test_tasks_of_work_streaks_follow_the_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    streaks = hr.employee_work_streaks(_timesheets(spark))
    streaks.explain()
    assert ", 5), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted((r["employee_id"], r["n_days"], r["n_streaks"]) for r in streaks.collect()) == [(0, 4, 2), (1, 4, 2), (2, 3, 2)]


def test_tasks_of_load_audit_follow_the_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    at = datetime(2024, 2, 1)
    lines = [("a", 1, at, "19"), ("a", 2, at, "20"), ("a", 2, at, "20"), ("b", 1, at, "5"), ("b", 2, at, "x"), ("c", 1, at, "5")]
    line = "source_file string, line_in_file long, loaded_at timestamp, timesheet_id string"
    delivered = spark.createDataFrame(lines, line).selectExpr(
        "*", "'1' AS employee_id", "'1' AS project_id", "'2024-01-01' AS work_date", "'8' AS hours_worked"
    )
    conformed = feed.conform_lines(feed.distinct_lines(delivered))
    winners = session.stored(feed.winning_lines(feed.clean_lines(conformed)), "winning-lines")
    audit = feed.load_audit(delivered, conformed, winners, _timesheets(spark))
    audit.explain()
    assert ", 24), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(map(tuple, audit.collect())) == [("a", 3, 1, 0, 0, 1, 1), ("b", 2, 0, 1, 1, 0, 0), ("c", 1, 0, 0, 0, 1, 0)]


def test_small_files_are_read_after_a_second_session_setup(spark):
    again = SparkSession.builder.config("spark.executor.memory", "2g").config("spark.made.up", "kept").getOrCreate()
    settings = session.session_for_small_files(again).conf
    assert settings.get("spark.made.up") == "kept"
    assert {k: settings.get(k) for k in session.SMALL_FILES_CONF} == session.SMALL_FILES_CONF
