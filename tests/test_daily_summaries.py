"""Figures from stored daily summaries against the whole log."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from playmart.plans import jobs
from playmart.plans.daily_summaries import DailySummaries, rolling_audience
from playmart.runtime import new_run_dir
from playmart.sources.tables import read_table


def _check(result, log):
    users, lengths = defaultdict(set), defaultdict(list)
    for r in log.where("page = 'NextSong' and userId != '' and ts is not null").select("ts", "userId", "length").collect():
        day = dt.datetime.fromtimestamp(r["ts"] / 1000, dt.UTC).date()
        users[day].add(r["userId"])
        lengths[day] += [] if r["length"] is None else [r["length"]]
    rows = {r["day"]: r for r in result.collect()}
    assert set(rows) == set(users)
    for day, r in rows.items():
        recent = [day - dt.timedelta(i) for i in range(28)]
        now = set().union(*(users.get(d, set()) for d in recent))
        before = set().union(*(users.get(d - dt.timedelta(28), set()) for d in recent))
        assert abs(r["listeners"] - len(now)) <= 0.05 * len(now)
        assert abs(r["returning"] - len(now & before)) <= 0.1 * len(now | before)
        played = [x for d in recent for x in lengths.get(d, [])]
        if not played:
            assert r["median_length"] is None
        else:
            assert sum(x <= r["median_length"] for x in played) >= 0.48 * len(played)
            assert sum(x < r["median_length"] for x in played) <= 0.52 * len(played)


def test_whole_log(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        _check(jobs.audience_from_daily_summaries(spark, folder), read_table(spark, folder, "listen_log"))


def test_many_listeners_late_rows_and_a_repeated_delivery(spark):
    """More listeners than a sketch keeps; every delivery has rows of the same days."""
    n = 120_000
    log = spark.range(n).select(
        F.lit("NextSong").alias("page"), F.pmod(F.xxhash64("id"), F.lit(60_000)).cast("string").alias("userId"),
        (F.pmod(F.col("id"), F.lit(40)) * 86_400_000).alias("ts"), F.when(F.col("id") % 40 > 0, F.col("id") % 997 + 0.5).alias("length"),
    )
    store = DailySummaries(spark, new_run_dir(spark, "summaries_test"))
    assert store.read().count() == 0 and rolling_audience(store.read()).count() == 0
    half = F.pmod(F.xxhash64("ts", "userId"), F.lit(2))
    assert store.add("first", log.where(half == 0)) and store.add("late", log.where(half == 1))
    assert store.add("empty", log.limit(0)) and not store.add("empty", log)
    before = {tuple(r) for r in store.read().collect()}
    assert not DailySummaries(spark, store.versions.root).add("late", log)
    assert {tuple(r) for r in store.read().collect()} == before
    assert store.read().count() == 40
    assert store.read().agg(F.max(F.length("listeners") + F.length("lengths"))).first()[0] < 200_000
    _check(rolling_audience(store.read()), log)
