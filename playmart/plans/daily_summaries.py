"""Audience figures for any run of days from one small stored summary per day.

A summary holds a set sketch of the day's listeners and a quantile sketch of its play lengths. Both
have a largest size however many plays the day had, and both merge: new rows, late ones too, are
summarised by themselves and merged into the stored days, without reading earlier log rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.timefns import millis_to_date
from playmart.plans.reports import is_play, signed_in
from playmart.plans.versions import VersionedWarehouse
from playmart.tables import Col, TableSpec

SUMMARIES = TableSpec("summaries", (Col("day", "date"), Col("listeners", "binary"), Col("lengths", "binary")))
DELIVERIES = TableSpec("deliveries", (Col("delivery", "string"),))

LISTENER_BITS = 14  # 2^14 hashes, 128 KB a day: standard error 0.8 %
LENGTH_K = 1000  # some 10 KB a day: a quantile's rank is off by 0.3 %
WEEKS_4 = 28


def summarised(log: DataFrame) -> DataFrame:
    """``day, listeners, lengths`` of the plays of signed-in users; ``lengths`` is NULL without any length."""
    plays = log.where(is_play() & signed_in() & F.col("ts").isNotNull())
    return plays.groupBy(millis_to_date("ts").alias("day")).agg(
        F.theta_sketch_agg("userId", LISTENER_BITS).alias("listeners"),
        F.when(F.count("length") > 0, F.kll_sketch_agg_double(F.col("length").cast("double"), LENGTH_K)).alias("lengths"),
    )


def _merged_listeners(wanted: Column) -> Column:
    return F.theta_union_agg(F.when(wanted, F.col("listeners")), LISTENER_BITS)


def _merged_lengths(wanted: Column) -> Column:
    given = wanted & F.col("lengths").isNotNull()
    return F.when(F.count_if(given) > 0, F.kll_merge_agg_double(F.when(given, F.col("lengths")), LENGTH_K))


class DailySummaries:
    """The stored summaries under ``root``, a row per day with a play."""

    def __init__(self, spark: SparkSession, root: str):
        self.versions = VersionedWarehouse(spark, root, (SUMMARIES, DELIVERIES))
        if not self.versions.versions():
            self.versions.reset()

    def read(self) -> DataFrame:
        return self.versions.open().read("summaries")

    def add(self, delivery: str, log: DataFrame) -> bool:
        """Merges the rows of one delivery into the summaries of their days, late ones included.

        A delivery whose name was taken in before changes nothing, so a load can be repeated after any
        stop. Returns whether it was new.
        """
        stored = self.versions.open()
        known = stored.read("deliveries")
        if not known.where(F.col("delivery") == delivery).isEmpty():
            return False
        both = stored.read("summaries").unionByName(summarised(log))
        merged = both.groupBy("day").agg(_merged_listeners(F.lit(True)).alias("listeners"), _merged_lengths(F.lit(True)).alias("lengths"))
        name = known.sparkSession.createDataFrame([(delivery,)], DELIVERIES.schema)

        def fill(build) -> None:
            build.write(merged, SUMMARIES)
            build.write(known.unionByName(name).coalesce(1), DELIVERIES)

        self.versions.build(fill)
        return True


def rolling_audience(summaries: DataFrame, days: int = WEEKS_4) -> DataFrame:
    """``day, listeners, returning, median_length`` over the ``days`` that end with each day with a play.

    ``returning`` are the listeners who also played in as many days before. All three are estimates.
    """
    # A day counts for itself and the days after it, first as a recent one, then as an earlier one.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("ahead")
    seen = summaries.select("day", "listeners", "lengths", ahead).withColumn("day", F.date_add("day", F.col("ahead")))
    seen = seen.join(summaries.select("day"), "day", "left_semi")
    recent = F.col("ahead") < days
    merged = seen.groupBy("day").agg(
        _merged_listeners(recent).alias("now"), _merged_listeners(~recent).alias("before"), _merged_lengths(recent).alias("lengths")
    )
    return merged.select(
        "day",
        F.theta_sketch_estimate("now").cast("double").alias("listeners"),
        F.theta_sketch_estimate(F.theta_intersection("now", "before")).cast("double").alias("returning"),
        F.kll_sketch_get_quantile_double("lengths", F.lit(0.5)).alias("median_length"),
    )
