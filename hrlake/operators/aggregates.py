"""Exact decimal aggregation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType


def rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """The exact mean total / count, rounded once to ``scale`` places with
    halves away from zero; NULL when count is 0 or NULL.

    ``total`` must be a decimal with at most ``scale`` places. The division
    is done on whole numbers of 10^-scale units, so no intermediate rounding
    can move a value across a half, however many rows a group holds.
    """
    units = (total * F.lit(10**scale)).cast(DecimalType(38, 0))
    n = count.cast(DecimalType(38, 0))
    num = F.abs(units) * 2 + n
    den = n * 2
    whole = ((num - F.pmod(num, den)) / den).cast(LongType())
    signed = F.when(units < 0, -whole).otherwise(whole)
    return F.when(count > 0, (signed.cast(DecimalType(38, 0)) / F.lit(10**scale)).cast(
        DecimalType(18, scale)
    ))
