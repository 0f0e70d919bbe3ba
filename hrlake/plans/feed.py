"""Loading the raw timesheet export into the warehouse.

Jobs that write keep their tables under the session's shared work folder
(spark.checkpoint.dir), so every executor can reach them, and return the
written rows read back from storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hrlake.operators import feed as ops
from hrlake.operators import hr
from hrlake.schema import EMPLOYEES, TIMESHEETS
from hrlake.session import job_folder, stored
from hrlake.sources.tables import append_load, read_table, replace_table
from hrlake.sources.versions import next_version


def conform_timesheet_feed(spark: SparkSession, root: str) -> DataFrame:
    return ops.conform_timesheet_feed(read_table(spark, root, "timesheet_feed"))


def feed_missing_required(spark: SparkSession, root: str) -> DataFrame:
    return ops.missing_required(read_table(spark, root, "timesheet_feed"))


def load_feed(spark: SparkSession, feed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Conform ``feed`` and write its clean and quarantined lines to a new ``folder``.

    The conformed lines are computed once and cut from the source by writing
    them, so both outputs come from one read of the feed. Returns the (clean,
    quarantine) tables as stored.
    """
    conformed_path = f"{folder}/conformed"
    ops.conform_lines(ops.distinct_lines(feed)).write.parquet(conformed_path)
    conformed = spark.read.parquet(conformed_path)
    ops.clean_lines(conformed).write.parquet(f"{folder}/clean")
    ops.quarantined_lines(conformed).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/clean"), spark.read.parquet(f"{folder}/quarantine")


def load_timesheets_from_feed(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Typed clean lines of the feed; bad lines go to a quarantine table.

    Every run writes a new version under ``folder``; ``current_version(spark, folder,
    "quarantine")`` names the newest one.
    """
    folder = folder or job_folder(spark, "timesheet_feed_load")
    clean, _ = load_feed(spark, read_table(spark, root, "timesheet_feed"), next_version(folder))
    return clean


def timesheet_feed_quarantine(
    spark: SparkSession, root: str, folder: str | None = None
) -> DataFrame:
    """Feed lines that fail conformance, with their original text and the
    failing columns, as written to the quarantine table by a batch load."""
    folder = folder or job_folder(spark, "timesheet_feed_load", fresh=True)
    _, quarantine = load_feed(spark, read_table(spark, root, "timesheet_feed"), next_version(folder))
    return quarantine


def merge_feed(spark: SparkSession, root: str, version: str) -> tuple[DataFrame, DataFrame]:
    """Load the feed, merge it into timesheets and write both to the folder ``version``.

    Returns the merged table as stored and the line that won each timesheet_id.
    """
    clean, _ = load_feed(spark, read_table(spark, root, "timesheet_feed"), version)
    winners = stored(ops.winning_lines(clean), "winning-lines")
    merged = ops.merge_timesheets(read_table(spark, root, "timesheets"), winners)
    merged.write.parquet(f"{version}/merged")
    return spark.read.schema(TIMESHEETS.schema).parquet(f"{version}/merged"), winners


def timesheet_feed_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Timesheets merged with the clean feed, the latest line per id winning.

    Every run writes the merged table as a new version under ``folder`` and returns it
    as stored.
    """
    folder = folder or job_folder(spark, "timesheet_feed_upsert", fresh=True)
    merged, _ = merge_feed(spark, root, next_version(folder))
    return merged


def timesheet_load_audit(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load the feed into timesheets and account for every delivered line per export file.

    The merged table, the quarantine and the audit are written side by side as a new
    version under ``folder``, the audit last: a version that has one is complete.
    """
    version = next_version(folder or job_folder(spark, "timesheet_load"))
    _, winners = merge_feed(spark, root, version)
    audit = ops.load_audit(
        read_table(spark, root, "timesheet_feed"),
        spark.read.parquet(f"{version}/conformed"),
        winners,
        read_table(spark, root, "timesheets"),
    )
    audit.write.parquet(f"{version}/audit")
    return spark.read.parquet(f"{version}/audit")


def append_timesheet_feed(
    spark: SparkSession, root: str, folder: str | None = None, load: str = "feed"
) -> DataFrame:
    """The timesheets table with every clean feed line appended.

    Stored rows stay where they are. What a load adds goes to a partition of its own under
    ``folder``, so a load writes only its own rows, and running the same ``load`` again
    replaces what it had added.
    """
    folder = folder or job_folder(spark, "timesheet_feed_append", fresh=True)
    clean, _ = load_feed(spark, read_table(spark, root, "timesheet_feed"), next_version(f"{folder}/lines"))
    added = append_load(spark, TIMESHEETS, clean, f"{folder}/added", load)
    return read_table(spark, root, "timesheets").unionByName(added)


def clean_employee_project_summary(spark: SparkSession, root: str) -> DataFrame:
    """employee_project_summary over the timesheets merged with the feed."""
    merged = timesheet_feed_upsert(spark, root)
    return hr.employee_project_summary(
        merged, read_table(spark, root, "employees"), read_table(spark, root, "projects")
    )


def replace_hr_table(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Create or replace the employees table from the given rows and read
    it back through the catalog.

    The table's database belongs to ``folder``, so the job only ever replaces a
    table that it created itself.
    """
    folder = folder or job_folder(spark, "hr_tables")
    database = f"hr_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
    return replace_table(spark, EMPLOYEES, folder, read_table(spark, root, "employees"), database)
