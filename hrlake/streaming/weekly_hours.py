"""Weekly hours for payroll over the timesheet export, read as a stream.

Whether a line came in time depends on when its file was loaded, not on when the stream gets
to it. So no watermark drops anything here: each batch stores its new clean lines, and those
that missed the close of their week once more as late. The weekly table is worked out from
the stored lines, and comes out the same for every order and batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hrlake.operators import feed as ops

CLOSE_AFTER_DAYS = 14
LINE_SCHEMA = (
    "source_file string, line_in_file bigint, loaded_at timestamp, timesheet_id bigint, employee_id bigint, "
    "project_id bigint, work_date date, hours_worked decimal(5,2)"
)


def week_of(day: Column) -> Column:
    """The Monday of the day's week."""
    return F.trunc(day, "week")


def close_of(week: Column, close_after_days: int) -> Column:
    """When a week is closed: so many days after its Sunday ends, in UTC."""
    closing = F.date_add(week, 7 + close_after_days).cast("string")
    return F.to_timestamp(F.concat(closing, F.lit(" 00:00:00+00:00")), "yyyy-MM-dd HH:mm:ssXXX")


def _with_week(lines: DataFrame, close_after_days: int) -> DataFrame:
    lines = lines.withColumn("week_start", week_of(F.col("work_date")))
    return lines.withColumn("close", close_of(F.col("week_start"), close_after_days))


def late_lines(lines: DataFrame, close_after_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Lines for a week of an employee that were loaded once the week was closed."""
    named = lines.where("employee_id IS NOT NULL AND work_date IS NOT NULL")
    return _with_week(named, close_after_days).where("loaded_at >= close").drop("week_start", "close")


def weekly_hours(lines: DataFrame, close_after_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Entries, hours and late lines of every employee and week that a line names.

    An entry stands as its last line before the week's close says. Of the lines loaded at
    one time only the last can be that one, so an entry is first reduced to one line per load.
    It counts for a week if the entry's next load came after that week's close.
    """
    key = ["employee_id", "week_start"]
    by_load = lines.groupBy("timesheet_id", "loaded_at").agg(
        F.max(F.struct("line_in_file", "source_file", "employee_id", "work_date", "hours_worked")).alias("line")
    )
    replaced_at = F.lead("loaded_at").over(Window.partitionBy("timesheet_id").orderBy("loaded_at"))
    standing = _with_week(
        by_load.select(
            "loaded_at", replaced_at.alias("replaced_at"), "line.employee_id", "line.work_date", "line.hours_worked"
        ),
        close_after_days,
    ).where("loaded_at < close AND (replaced_at IS NULL OR replaced_at >= close)")
    entries = standing.groupBy(*key).agg(F.count("*").alias("n"), F.sum("hours_worked").alias("hours"))

    named = _with_week(lines.where("employee_id IS NOT NULL AND work_date IS NOT NULL"), close_after_days)
    weeks = named.groupBy(*key).agg(F.count_if(F.col("loaded_at") >= F.col("close")).alias("n_late"))
    return weeks.join(entries, key, "left").select(
        *key,
        F.coalesce("n", F.lit(0)).alias("n_entries"),
        F.coalesce("hours", F.lit(0)).cast("decimal(15,2)").alias("total_hours"),
        "n_late",
    )


def stored_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{LINE_SCHEMA}, batch_id bigint").parquet(f"{folder}/lines")


def start_weekly_hours(
    feed_stream: DataFrame, folder: str, close_after_days: int = CLOSE_AFTER_DAYS, trigger: dict | None = None
) -> StreamingQuery:
    """Store each batch's new clean lines under ``folder``/lines, late ones also in /late.

    A batch has partitions of its own and leaves out lines that earlier batches stored.
    So a batch that is run again replaces its own output and doubles nothing.
    """
    spark = feed_stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        clean = ops.clean_lines(ops.conform_lines(ops.distinct_lines(batch)))
        if batch_id:
            earlier = stored_lines(spark, folder).where(F.col("batch_id") < batch_id)
            clean = clean.join(earlier.select(ops.FEED_KEY), ops.FEED_KEY, "left_anti").select(clean.columns)
        clean.write.mode("overwrite").parquet(f"{folder}/lines/batch_id={batch_id}")
        new = spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/lines/batch_id={batch_id}")
        late_lines(new, close_after_days).write.mode("overwrite").parquet(f"{folder}/late/batch_id={batch_id}")

    writer = feed_stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
