"""Running totals inside groups of any size, in a seeded random order.

A source can hold a third of all rows, so no task ever orders a whole group. Rows are cut
into ranges of their hash; the totals of the ranges, a small table, give each range its
offset, and only the rows of one range are ordered together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 20_000


def range_bits(n_rows: int) -> int:
    """So many leading hash bits that a range holds about ``ROWS_PER_RANGE`` rows; at least 8."""
    return max(8, math.ceil(math.log2(max(1, n_rows / ROWS_PER_RANGE))))


def group_key(source: Column) -> Column:
    """A never-null text for a group that sorts by code point, with null after all others."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null")).alias("group")


def range_totals(df: DataFrame, value: str, bits: int) -> DataFrame:
    """The sum of ``value`` for each ``group`` and range of its ``hash``."""
    return df.groupBy("group", F.shiftright("hash", 64 - bits).alias("range")).agg(F.sum(value).alias("sum"))


def group_totals(df: DataFrame, value: str, bits: int, name: str) -> DataFrame:
    """The sum of ``value`` for each ``group``, from the range totals that ``running_totals`` also needs."""
    return range_totals(df, value, bits).groupBy("group").agg(F.sum("sum").alias(name))


def running_totals(df: DataFrame, value: str, ties: list[str], bits: int) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over the rows ahead in the same ``group``.

    ``df`` has the columns ``group`` and ``hash`` (long); rows are ordered by hash, then by
    ``ties``. Rows equal in all of these are interchangeable.
    """
    ahead = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_totals(df, value, bits).select(
        "group", "range", F.coalesce(F.sum("sum").over(ahead), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("group", "range").orderBy("hash", *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("range", F.shiftright("hash", 64 - bits))
        .join(offsets, ["group", "range"])
        .withColumn("before", F.col("offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("range", "offset")
    )
