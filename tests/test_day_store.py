"""Replacing delivered days, against a recount of the whole log."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.operators import star
from playmart.plans import day_store, jobs, staging
from playmart.plans.warehouse import Warehouse
from playmart.runtime import new_run_dir
from playmart.sources.tables import log_as_staging, read_table, staged_catalog


def _store(spark, log, catalog):
    wh = Warehouse(spark, new_run_dir(spark, "days_test"))
    fact = day_store.with_play_day(star.songplays(log, catalog))
    store = day_store.DayStore(spark, wh.path("by_day"), {"listen_log": log.schema, "songplays": fact.schema})
    store.replace({"listen_log": (day_store.days_of(log), log), "songplays": (day_store.days_of(fact), fact)})
    return wh, store


def _rows(df, *without):
    return Counter(tuple(r) for r in df.select(*[c for c in sorted(df.columns) if c not in without]).collect())


def test_days_delivered_again_replace_the_old_ones(spark, small_dir, monkeypatch):
    """The newest files come again as if they were of days that the log has, so old rows must go."""
    log = log_as_staging(read_table(spark, small_dir, "listen_log"), F.col("src_file")).withColumn("day", jobs.file_day("src_file"))
    catalog = staged_catalog(spark, small_dir)
    lines, paths, _ = jobs._drops(spark, small_dir)
    lines = lines.withColumn("file_path", F.regexp_replace("file_path", "2024([-/])09", "2024$108"))
    wh, store = _store(spark, log, catalog)
    before = store.parts()

    def stops(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(day_store.VersionedWarehouse, "publish", stops)
        with pytest.raises(InterruptedError):
            day_store.take_delivery(wh, store, lines, paths, catalog)
    assert sorted(store.parts()) == sorted(before)

    old_facts = _rows(store.read("songplays"), "songplay_id")
    got = {(r["table_name"], r["day"]): (r["removed"], r["added"]) for r in day_store.take_delivery(wh, store, lines, paths, catalog).collect()}
    days = {r[0] for r in lines.select(jobs.file_day("file_path")).distinct().collect()}
    accepted, _ = staging.without_star_breaking(staging.stage_log(lines, paths, None), staging.no_songs(catalog), catalog)
    removed = Counter(r["day"] for r in log.select("day").collect() if r["day"] in days)
    added = Counter(r[0] for r in accepted.rows.select(jobs.file_day("file_path")).collect())
    assert sum(removed.values()) and {d: n for (t, d), n in got.items() if t == "listen_log"} == {d: (removed[d], added[d]) for d in removed | added}

    new_log = log.where(~F.col("day").isin(sorted(days))).drop("src_file", "day").unionByName(accepted.rows.select(*log.drop("src_file", "day").columns))
    new_facts = _rows(day_store.with_play_day(star.songplay_rows(new_log, catalog)))
    assert _rows(store.read("songplays"), "songplay_id") == new_facts
    day_at = sorted([*star.FACT_COLUMNS, "day"]).index("day")
    lost, came = (Counter(r[day_at] for r in (a - b).elements()) for a, b in ((old_facts, new_facts), (new_facts, old_facts)))
    assert {d: n for (t, d), n in got.items() if t == "songplays"} == {d: (lost[d], came[d]) for d in lost | came}
    ids = [r[0] for r in store.read("songplays").select("songplay_id").collect()]
    assert len(set(ids)) == len(ids)
    untouched = {p for p in before if p[0] == "listen_log" and p[1] not in days}
    assert untouched and untouched <= set(store.parts())

    stored = _rows(store.read("listen_log"))
    again = day_store.take_delivery(wh, store, lines, paths, catalog).collect()
    assert all(r["removed"] == r["added"] and r["table_name"] == "listen_log" for r in again)
    assert _rows(store.read("listen_log")) == stored and _rows(store.read("songplays"), "songplay_id") == new_facts


def test_the_job_adds_the_new_days(spark, small_dir):
    got = jobs.replace_delivered_days(spark, small_dir).collect()
    files = {re.search(r"(\d{4}-\d\d-\d\d)[^/]*$", r[0])[1] for r in read_table(spark, small_dir, "log_drops").select("file_path").distinct().collect()}
    assert {str(r["day"]) for r in got if r["table_name"] == "listen_log"} <= files
    assert {r["table_name"] for r in got} == {"listen_log", "songplays"}
