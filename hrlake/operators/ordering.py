"""Running totals and neighbours over a whole table, without gathering it in one task.

A window without partitions, or with one very large one, puts all its rows into a single
task. Here rows are cut into ranges of the order instead, so each task works on its own
range, however many rows share a key. What a range needs from those before it is one
row per range. The ranges are stored first, since a second sort may cut them elsewhere.

``order`` names columns whose values together tell the rows apart. NULL comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.session import stored


def _ranges(df: DataFrame, order: list[str]) -> DataFrame:
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranges.withColumn("_range", F.spark_partition_id()), "ordered-ranges")


def with_total_before(df: DataFrame, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows that come earlier in the order."""
    rows = _ranges(df.withColumn("_amount", amount), order)
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_range").agg(F.sum("_amount").alias("_total"))
    totals = totals.select("_range", F.sum("_total").over(before(Window.orderBy("_range"))).alias("_earlier"))
    here = F.sum("_amount").over(before(Window.partitionBy("_range").orderBy(*order)))
    total = F.coalesce("_earlier", F.lit(0)) + F.coalesce(here, F.lit(0))
    return rows.join(F.broadcast(totals), "_range").withColumn(name, total).drop("_range", "_amount", "_earlier")


def with_previous(df: DataFrame, order: list[str], columns: list[str], name: str) -> DataFrame:
    """Add the given columns of the row just before, as a struct; NULL for the very first."""
    rows = _ranges(df.withColumn("_row", F.struct(*columns)), order)
    last = rows.groupBy("_range").agg(F.max_by("_row", F.struct(*order)).alias("_last"))
    last = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_last"))
    here = F.lag("_row").over(Window.partitionBy("_range").orderBy(*order))
    return (
        rows.join(F.broadcast(last), "_range")
        .withColumn(name, F.coalesce(here, F.col("_last")))
        .drop("_range", "_row", "_last")
    )


def number_by_order(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number the rows from 1 without gaps."""
    numbered = with_total_before(df, order, F.lit(1), name)
    return numbered.withColumn(name, F.col(name) + 1)
