"""Streaming jobs over a folder of source tables.

Each function starts its query over the given tables read as streams,
runs it until no input is left, and returns the output table as stored.
Outputs and checkpoints go to a fresh folder under the session's shared
work folder unless ``folder`` is given; passing the same folder again
resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrlake.session import job_folder
from hrlake.sources.streams import read_table_stream
from hrlake.sources.tables import read_table
from hrlake.streaming import jobs, waiting_entries, weekly_hours
from hrlake.streaming.feed_upsert import FeedUpsert


def _folder(spark: SparkSession, job: str, folder: str | None) -> str:
    return (folder or job_folder(spark, job, fresh=True)).rstrip("/")


def salary_avg_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = _folder(spark, "salary_avg_stream", folder)
    q = jobs.start_salary_avg(
        read_table_stream(spark, root, "salary_history"),
        read_table(spark, root, "employees"),
        read_table(spark, root, "departments"),
        out=f"{folder}/result",
        checkpoint=f"{folder}/checkpoint",
    )
    q.awaitTermination()
    return spark.read.schema("department_name string, avg_salary decimal(18,2)").parquet(
        f"{folder}/result"
    )


def employee_project_summary_stream(
    spark: SparkSession, root: str, folder: str | None = None
) -> DataFrame:
    folder = _folder(spark, "employee_project_summary_stream", folder)
    q = jobs.start_employee_project_summary(
        read_table_stream(spark, root, "timesheets"),
        read_table(spark, root, "employees"),
        read_table(spark, root, "projects"),
        out=f"{folder}/result",
        checkpoint=f"{folder}/checkpoint",
    )
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/result")


def project_hours_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = _folder(spark, "project_hours_stream", folder)
    q = jobs.start_project_hours(
        read_table_stream(spark, root, "timesheets"),
        out=f"{folder}/pairs",
        checkpoint=f"{folder}/checkpoint",
    )
    q.awaitTermination()
    return jobs.project_hours_from_deltas(spark, f"{folder}/pairs")


def feed_quarantine_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = _folder(spark, "feed_quarantine_stream", folder)
    q = jobs.start_feed_quarantine(
        read_table_stream(spark, root, "timesheet_feed"),
        out=f"{folder}/quarantine",
        checkpoint=f"{folder}/checkpoint",
    )
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/quarantine")


def timesheet_feed_stream_upsert(
    spark: SparkSession, root: str, folder: str | None = None, n_buckets: int = 64
) -> DataFrame:
    """The timesheets table merged with the feed read as a stream."""
    upsert = FeedUpsert(spark, _folder(spark, "timesheet_feed_stream_upsert", folder), n_buckets)
    upsert.initialize(read_table(spark, root, "timesheets"))
    upsert.start(read_table_stream(spark, root, "timesheet_feed")).awaitTermination()
    return upsert.merged()


def weekly_hours_stream(
    spark: SparkSession, root: str, folder: str | None = None, close_after_days: int = 14
) -> DataFrame:
    """Weekly hours per employee as they stood when the week was closed, and its late lines."""
    folder = _folder(spark, "weekly_hours_stream", folder)
    feed = read_table_stream(spark, root, "timesheet_feed")
    weekly_hours.start_weekly_hours(feed, folder, close_after_days).awaitTermination()
    return weekly_hours.weekly_hours(weekly_hours.stored_lines(spark, folder), close_after_days)


def unmatched_timesheets_stream(
    spark: SparkSession, root: str, folder: str | None = None
) -> DataFrame:
    """Time entries still waiting for their employee or project record."""
    folder = _folder(spark, "unmatched_timesheets_stream", folder)
    streams = [read_table_stream(spark, root, name) for name in ("timesheets", "employees", "projects")]
    waiting_entries.start_waiting_entries(waiting_entries.arrivals(*streams), folder).awaitTermination()
    return waiting_entries.waiting_entries(spark, folder)
