"""Streaming jobs: several micro-batches, a stop and a restart, and the
same final answer as the batch reports.

Input tables are cut into several files that arrive in two rounds; the
second round restarts each query from its checkpoint.
"""

from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal as D

from pyspark.sql import functions as F

from hrlake.operators import feed as feed_ops
from hrlake.schema import EMPLOYEES, PROJECTS, TIMESHEET_FEED_SCHEMA, TIMESHEETS
from hrlake.sources.streams import read_stream
from hrlake.sources.tables import read_table
from hrlake.streaming import waiting_entries, weekly_hours
from hrlake.streaming.feed_upsert import FeedUpsert


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def _deliver(df, folder, key, parts, which):
    """Append the rows whose ``key`` falls in the given parts, one file each."""
    for part in which:
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part).coalesce(1).write.mode(
            "append"
        ).parquet(folder)


def _feed_rounds(spark, small_dir):
    feed = read_table(spark, small_dir, "timesheet_feed")
    # Every line once more in a later delivery, to check that re-delivered
    # lines across batches are applied once.
    return feed, feed.where(F.col("line_in_file") % 3 == 0)


def test_feed_upsert_stream_equals_batch_merge(spark, small_dir, tmp_path):
    feed, again = _feed_rounds(spark, small_dir)
    ts = read_table(spark, small_dir, "timesheets")
    src = str(tmp_path / "feed")
    upsert = FeedUpsert(spark, str(tmp_path / "upsert"), n_buckets=8)
    upsert.initialize(ts)
    _deliver(feed, src, F.col("source_file"), 3, [2])
    upsert.start(read_stream(spark, src, TIMESHEET_FEED_SCHEMA, 1)).awaitTermination()

    # Restart over the same folder: progress resumes, with the stored bucket count.
    upsert = FeedUpsert(spark, str(tmp_path / "upsert"), n_buckets=5)
    upsert.initialize(ts)
    _deliver(feed, src, F.col("source_file"), 3, [0, 1])
    again.coalesce(1).write.mode("append").parquet(src)
    upsert.start(read_stream(spark, src, TIMESHEET_FEED_SCHEMA, 1)).awaitTermination()

    conformed = feed_ops.conform_lines(feed_ops.distinct_lines(feed))
    want = feed_ops.merge_timesheets(ts, feed_ops.winning_lines(feed_ops.clean_lines(conformed)))
    assert _rows(upsert.merged()) == _rows(want)
    want = feed_ops.quarantined_lines(conformed)
    assert want.where(F.col("line_in_file") % 3 == 0).count()  # some failing lines came twice
    assert _rows(upsert.quarantine().select(want.columns)) == _rows(want)


def test_feed_upsert_rewrites_only_the_buckets_of_a_batch(spark, small_dir, tmp_path):
    ts = read_table(spark, small_dir, "timesheets")
    upsert = FeedUpsert(spark, str(tmp_path / "upsert"), n_buckets=8)
    upsert.initialize(ts)
    line = read_table(spark, small_dir, "timesheet_feed").where("timesheet_id rlike '^[0-9]+$'").limit(1)
    files = lambda: {f.relative_to(tmp_path) for f in (tmp_path / "upsert" / "target").rglob("*.parquet")}
    before = files()
    upsert.apply_batch(line, 0)
    assert len({f.parent for f in before ^ files()}) <= 1


def test_feed_upsert_batch_replay_is_harmless(spark, small_dir, tmp_path):
    """A batch run again (after a failure before its progress was saved)
    leaves the same table, whether its staged output survived or not."""
    feed = read_table(spark, small_dir, "timesheet_feed")
    ts = read_table(spark, small_dir, "timesheets")
    upsert = FeedUpsert(spark, str(tmp_path / "upsert"), n_buckets=4)
    upsert.initialize(ts)
    first = feed.where(F.col("line_in_file") % 2 == 0)
    second = feed.where(F.col("line_in_file") % 2 == 1)
    upsert.apply_batch(first, 0)
    upsert.apply_batch(second, 1)
    once = _rows(upsert.merged())
    upsert.apply_batch(second, 1)
    assert _rows(upsert.merged()) == once
    # A staged batch whose swap was cut short is finished from its stage.
    stage = str(tmp_path / "upsert" / "stage" / "batch_id=1")
    upsert._stage(second, 1, stage)
    upsert.apply_batch(second, 1)
    assert _rows(upsert.merged()) == once
    conformed = feed_ops.conform_lines(feed_ops.distinct_lines(feed))
    want = feed_ops.merge_timesheets(ts, feed_ops.winning_lines(feed_ops.clean_lines(conformed)))
    assert once == _rows(want)


def test_weekly_hours_stand_as_of_the_close(spark, tmp_path):
    # The week of Monday 2024-01-01 ends with 2024-01-07 and closes with 2024-01-21.
    at = lambda day, hour=0: datetime(2024, 1, day, hour, tzinfo=timezone.utc)
    line = lambda n, loaded, ts, emp, day, hours, file="a": (file, n, loaded, ts, emp, "1", day, hours)
    lines = [
        line(1, at(8), "1", "7", "2024-01-01", "8"),
        line(2, at(8), "1", "7", "2024-01-07", "6"),  # same load, later line
        line(3, at(21, 23), "2", "7", "2024-01-02", "1.5"),  # in time by an hour
        line(4, at(22), "2", "7", "2024-01-02", "9"),  # late: changes nothing
        line(5, at(22), "3", "7", "2024-01-03", "9"),  # late and new
        line(6, at(9), "4", "7", "2024-01-04", "4"),
        line(7, at(10), "4", "8", "2024-01-04", "4"),  # moved to another employee in time
        line(8, at(9), "5", "7", "2024-01-05", None),
        line(9, at(9), "6", "7", "2024-01-08", "2"),  # the next week
        line(10, at(23), "1", "7", "2024-01-09", "3"),  # leaves its week after the close
        line(11, at(9), "7", None, "2024-01-01", "3"),
        line(12, at(9), "8", "7", "2024-01-01", "bad"),
    ]
    want = {
        (7, date(2024, 1, 1)): (3, D("7.50"), 2),
        (8, date(2024, 1, 1)): (1, D("4.00"), 0),
        (7, date(2024, 1, 8)): (2, D("5.00"), 0),
    }
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for part in (lines[6:], lines[2:9], lines[:6]):  # out of order, some lines delivered again
        spark.createDataFrame(part, TIMESHEET_FEED_SCHEMA).coalesce(2).write.mode("append").parquet(src)
        weekly_hours.start_weekly_hours(read_stream(spark, src, TIMESHEET_FEED_SCHEMA, 1), out).awaitTermination()
    got = weekly_hours.weekly_hours(weekly_hours.stored_lines(spark, out)).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want
    late = spark.read.parquet(f"{out}/late").collect()
    assert sorted((r["line_in_file"], r["hours_worked"]) for r in late) == [(4, D("9.00")), (5, D("9.00"))]


def test_entries_wait_until_their_records_arrive(spark, tmp_path):
    rows = [(1, 7, 1, None, D("1.00")), (2, 7, 2, None, None), (2, 7, 2, None, None), (3, 8, 1, None, None)]
    rows += [(4, None, 1, None, None), (5, 9, 3, None, None)]
    entries = spark.createDataFrame(rows, TIMESHEETS.schema)
    people = lambda *ids: spark.createDataFrame([(i, "A", "B", 1, None) for i in ids], EMPLOYEES.schema)
    projects = lambda *ids: spark.createDataFrame([(i, "P", None) for i in ids], PROJECTS.schema)
    tables = {"timesheets": TIMESHEETS, "employees": EMPLOYEES, "projects": PROJECTS}
    out = str(tmp_path / "out")

    def deliver(**frames):
        for name, df in frames.items():
            df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        streams = [read_stream(spark, f"{tmp_path}/{n}", t.schema, 1) for n, t in tables.items()]
        waiting_entries.start_waiting_entries(waiting_entries.arrivals(*streams), out).awaitTermination()
        found = waiting_entries.waiting_entries(spark, out).collect()
        return sorted((r["timesheet_id"], tuple(r["missing"])) for r in found)

    none = (4, ("employee_id",))
    # Projects 1 comes before the entries, employee 7 after them, project 2 later still.
    assert deliver(timesheets=entries.limit(0), employees=people(8), projects=projects(1)) == []
    assert deliver(timesheets=entries) == [
        (1, ("employee_id",)), (2, ("employee_id", "project_id")), (2, ("employee_id", "project_id")), none,
        (5, ("employee_id", "project_id")),
    ]
    assert deliver(employees=people(7, 7, 9)) == [(2, ("project_id",)), (2, ("project_id",)), none, (5, ("project_id",))]
    assert deliver(projects=projects(2, 2)) == [none, (5, ("project_id",))]


def test_every_timesheet_is_summarized_or_waits(spark, small_dir):
    from hrlake.plans import streams

    ts, emp, proj = (read_table(spark, small_dir, n) for n in ("timesheets", "employees", "projects"))
    known = ts.join(emp, "employee_id", "left_semi").join(proj, "project_id", "left_semi").select(ts.columns)
    waiting = streams.unmatched_timesheets_stream(spark, small_dir)
    assert waiting.where("size(missing) = 0").isEmpty()
    assert _rows(waiting.drop("missing")) + _rows(known) == _rows(ts)
