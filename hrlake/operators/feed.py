"""The raw timesheet export: typing, quarantine and merge.

A feed line is text as delivered. Conforming types every value by strict
rules (built-in regex tests and try_cast, all JVM-side) and names the
columns that fail; clean lines load, the rest go to quarantine with their
original text. The merge picks one winning line per timesheet_id by
(loaded_at, line_in_file, source_file), a max over an ordered struct, so
the result does not depend on how the feed was batched or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from hrlake.functions.text import blank_to_null
from hrlake.session import dealt_by

TIMESHEET_COLUMNS = ["timesheet_id", "employee_id", "project_id", "work_date", "hours_worked"]
ID_COLUMNS = ["timesheet_id", "employee_id", "project_id"]
FEED_KEY = ["source_file", "line_in_file"]
FEED_TEXT_COLUMNS = ["source_file", "line_in_file", "loaded_at", *TIMESHEET_COLUMNS]

_ID_RE = r"^-?[0-9]+$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_HOURS_RE = r"^-?[0-9]+(\.[0-9]+)?$"
_HOURS_LIMIT = 999.99


def _parse_id(text: Column) -> Column:
    return F.when(text.rlike(_ID_RE), text.try_cast(LongType()))


def _parse_date(text: Column) -> Column:
    ok = text.rlike(_DATE_RE) & (F.substring(text, 1, 4) != "0000")
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def _parse_hours(text: Column) -> Column:
    # Casting the text straight to 2 places rounds once, halves away from zero.
    value = F.when(text.rlike(_HOURS_RE), text.try_cast(DecimalType(38, 2)))
    in_range = F.abs(value) <= F.lit(_HOURS_LIMIT)
    return F.when(in_range, value.cast(DecimalType(5, 2)))


_PARSERS = {
    "timesheet_id": _parse_id,
    "employee_id": _parse_id,
    "project_id": _parse_id,
    "work_date": _parse_date,
    "hours_worked": _parse_hours,
}


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (source_file, line_in_file); repeated deliveries of a
    line are identical copies, so any one of them stands for all."""
    return feed.dropDuplicates(FEED_KEY)


def conform_lines(feed: DataFrame) -> DataFrame:
    """Typed timesheet columns plus ``errors``, keeping the raw text in
    ``raw_<column>`` columns. Works on a batch or a streaming DataFrame.

    Values are stripped, typed and judged in one select each, so that no
    step is worked out again for every place that uses it."""
    line = ["source_file", "line_in_file", "loaded_at"]
    raw = [f"raw_{c}" for c in TIMESHEET_COLUMNS]
    stripped = feed.select(
        *line,
        *[F.col(c).alias(r) for c, r in zip(TIMESHEET_COLUMNS, raw)],
        *[blank_to_null(F.col(c)).alias(f"text_{c}") for c in TIMESHEET_COLUMNS],
    )
    typed = stripped.select(
        "*", *[_PARSERS[c](F.col(f"text_{c}")).alias(c) for c in TIMESHEET_COLUMNS]
    )
    failed = [
        F.when(
            (F.col(f"text_{c}").isNotNull() & F.col(c).isNull())
            | (F.lit(c == "timesheet_id") & F.col(f"text_{c}").isNull()),
            F.lit(c),
        )
        for c in TIMESHEET_COLUMNS
    ]
    return typed.select(
        *line, *TIMESHEET_COLUMNS, F.array_compact(F.array(*failed)).alias("errors"), *raw
    )


def conform_timesheet_feed(feed: DataFrame) -> DataFrame:
    """Every distinct feed line, typed, with the names of failing columns."""
    return conform_lines(distinct_lines(feed)).drop(*[f"raw_{c}" for c in TIMESHEET_COLUMNS])


def clean_lines(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.size("errors") == 0).select(
        "source_file", "line_in_file", "loaded_at", *TIMESHEET_COLUMNS
    )


def quarantined_lines(conformed: DataFrame) -> DataFrame:
    """Failing lines with their original text values and errors."""
    return conformed.where(F.size("errors") > 0).select(
        "source_file",
        "line_in_file",
        "loaded_at",
        *[F.col(f"raw_{c}").alias(c) for c in TIMESHEET_COLUMNS],
        "errors",
    )


def missing_required(feed: DataFrame) -> DataFrame:
    """Distinct feed lines with no timesheet_id after stripping."""
    return (
        distinct_lines(feed)
        .where(blank_to_null(F.col("timesheet_id")).isNull())
        .select("source_file", "line_in_file", "loaded_at", "timesheet_id")
    )


def winning_lines(clean: DataFrame) -> DataFrame:
    """One row per timesheet_id: the line with the latest loaded_at, then
    the larger line_in_file, then the larger source_file.

    Also merges earlier winners with new lines, since the pick is
    associative: max(max(a), b) = max(a, b).
    """
    pick = F.struct(
        "loaded_at",
        "line_in_file",
        "source_file",
        "employee_id",
        "project_id",
        "work_date",
        "hours_worked",
    )
    return (
        clean.groupBy("timesheet_id")
        .agg(F.max(pick).alias("w"))
        .select("timesheet_id", "w.*")
    )


def merge_timesheets(timesheets: DataFrame, winners: DataFrame) -> DataFrame:
    """Timesheets with every row of a fed id replaced by its winning line.

    Rows of other ids stay unchanged, repeats included. Applying the same
    winners again gives the same table.
    """
    kept = timesheets.join(winners.select("timesheet_id"), "timesheet_id", "left_anti")
    return kept.select(TIMESHEET_COLUMNS).unionByName(winners.select(TIMESHEET_COLUMNS))


def load_audit(
    feed: DataFrame, conformed: DataFrame, winners: DataFrame, timesheets: DataFrame
) -> DataFrame:
    """What became of every delivered line, counted per export file.

    ``conformed`` has the feed's distinct lines with their errors, ``winners`` the line that
    each timesheet_id takes, and ``timesheets`` the rows before the load. A line was delivered
    again, has errors, lost to another line, or updated or inserted an entry. Every
    table is counted on its own, so only counts per file are joined. Entries are looked up in as
    many tasks as both tables' rows need.
    """
    delivered = feed.groupBy("source_file").agg(F.count("*").alias("n_lines"))
    distinct = conformed.groupBy("source_file").agg(
        F.count("*").alias("n_distinct"), F.count_if(F.size("errors") > 0).alias("n_quarantined")
    )
    n = timesheets.count() + winners.count()
    before = dealt_by(timesheets.select("timesheet_id"), "timesheet_id", n)
    updates = winners.join(before.hint("merge"), "timesheet_id", "left_semi")
    won = winners.groupBy("source_file").agg(F.count("*").alias("n_won"))
    updated = updates.groupBy("source_file").agg(F.count("*").alias("n_updated"))
    won = won.join(updated, "source_file", "left").fillna(0, "n_updated")
    updated, inserted = (F.coalesce(c, F.lit(0)) for c in (F.col("n_updated"), F.col("n_won") - F.col("n_updated")))
    return (
        delivered.join(distinct, "source_file")
        .join(won, "source_file", "left")
        .select(
            "source_file",
            "n_lines",
            (F.col("n_lines") - F.col("n_distinct")).alias("n_repeats"),
            "n_quarantined",
            (F.col("n_distinct") - F.col("n_quarantined") - updated - inserted).alias("n_superseded"),
            updated.alias("n_updated"),
            inserted.alias("n_inserted"),
        )
    )
