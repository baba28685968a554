"""Pipelines: append reruns, stored layouts, checks and the whole job."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.operators.checks import ConstraintViolation, enforce, null_violations
from playmart.plans import jobs
from playmart.tables import SONGS


def test_rerun_append_doubles(spark, small_dir):
    rows = jobs.rerun_etl_append(spark, small_dir).collect()
    assert len(rows) == 5 and all(r["rows_twice"] == 2 * r["rows_once"] for r in rows)


def test_bucketed_join_has_no_exchange(spark, small_dir):
    out = jobs.write_bucketed_star(spark, small_dir, buckets=8)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    a = {r["song_id"]: r["plays"] for r in out.collect()}
    b = {r["song_id"]: r["plays"] for r in jobs.write_bucketed_star(spark, small_dir, buckets=3).collect()}
    assert a == b


def test_sorted_star(spark, small_dir):
    rows = {r["table_name"]: (r["rows"], r["sorted"]) for r in jobs.write_sorted_star(spark, small_dir).collect()}
    counts = {r["table_name"]: r["rows"] for r in jobs.populate_star_job(spark, small_dir).collect()}
    assert rows == {k: (v, True) for k, v in counts.items()}


def test_required_check_refuses(spark):
    # A made-up song with an id but no title.
    df = spark.createDataFrame([("S1", None, "A1", 1999, 1.0)], "song_id string, title string, artist_id string, year int, duration double")
    with pytest.raises(ConstraintViolation):
        enforce(null_violations(df, SONGS))


def test_run_etl_counts_and_keys(spark, small_dir):
    out = {r["table_name"]: r["rows"] for r in jobs.run_etl(spark, small_dir).collect()}
    assert set(out) == {"staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"}
    staged = {r["table_name"]: (r["rows"], r["rejected"]) for r in jobs.load_staging(spark, small_dir).collect()}
    assert out["staging_events"] <= staged["staging_events"][0]


def test_integrity_checks_all_eight(spark, small_dir):
    rows = {r["check_name"]: r["violations"] for r in jobs.validate_star_integrity(spark, small_dir).collect()}
    assert len(rows) == 8
    assert rows["fact_time_missing"] == rows["fact_user_missing"] == rows["fact_song_missing"] == 0


def test_append_new_drops_keeps_fact_keys_unique(spark, small_dir):
    from playmart.plans import staging
    from playmart.plans.warehouse import Warehouse
    from playmart.runtime import new_run_dir
    from playmart.sources import json_drops as J
    from playmart.sources.tables import read_table, staged_catalog, staged_log

    wh = Warehouse(spark, new_run_dir(spark, "append_test"))
    lines = read_table(spark, small_dir, "log_drops")
    bodies = read_table(spark, small_dir, "song_drops")
    paths = J.log_paths_of(read_table(spark, small_dir, "log_paths"))
    out = {r["table_name"]: (r["rows_before"], r["rows_added"]) for r in staging.append_new_drops(
        wh, staged_log(spark, small_dir), staged_catalog(spark, small_dir), lines, paths, bodies).collect()}
    fact = wh.read("songplays")
    n = fact.count()
    assert n == sum(out["songplays"])
    stats = fact.agg(F.min("songplay_id"), F.max("songplay_id"), F.countDistinct("songplay_id")).first()
    assert tuple(stats) == (0, n - 1, n)
    assert wh.read("time").count() == sum(out["time"])


def test_run_etl_quarantines_star_breaking_lines(spark, small_dir):
    from playmart.plans import staging
    from playmart.plans.warehouse import Warehouse
    from playmart.runtime import new_run_dir
    from playmart.sources import json_drops as J
    from playmart.sources.tables import read_table

    wh = Warehouse(spark, new_run_dir(spark, "etl_test"))
    lines = read_table(spark, small_dir, "log_drops")
    bodies = read_table(spark, small_dir, "song_drops")
    paths = J.log_paths_of(read_table(spark, small_dir, "log_paths"))
    counts = {r["table_name"]: r["rows"] for r in staging.run_etl(wh, lines, paths, bodies, None).collect()}
    quarantine = spark.read.parquet(wh.path("quarantine_log"))
    staged = staging.stage_log(lines, paths, None)
    acc, rej = staged.counts()
    breaking = quarantine.where(F.col("reason") == staging.REQUIRED_BREAK).count()
    assert counts["staging_events"] == acc - breaking
    assert quarantine.count() == rej + breaking
    events = wh.read("staging_events")
    assert events.where(F.col("ts").isNull() & (F.col("page") == "NextSong")).count() == 0
    with pytest.raises(staging.TooManyRejects):
        staging.run_etl(wh, lines, paths, bodies, 0)


def test_stored_tables_answer_plain_sql(spark, small_dir):
    wh = jobs.built_star(spark, small_dir, "sql_views")
    assert set(wh.register_views()) >= {"songplays", "users", "songs", "artists", "time"}
    by_sql = spark.sql("SELECT level, month(start_time) AS m, count(*) AS n FROM songplays GROUP BY ALL").collect()
    plays = Counter((r["level"], r["start_time"].month) for r in wh.read("songplays").select("level", "start_time").collect())
    assert {(r["level"], r["m"]): r["n"] for r in by_sql} == plays


def test_merge_catalog_brute_force(spark, small_dir):
    from playmart.plans import staging
    from playmart.sources.tables import read_table, staged_catalog

    drops = staging.songs_of(staging.stage_songs(read_table(spark, small_dir, "song_drops"), None)).collect()
    latest = {}
    for d in drops:
        if d["song_id"] is not None and (d["song_id"] not in latest or d["src_file"] > latest[d["song_id"]]["src_file"]):
            latest[d["song_id"]] = d
    cols = ["src_file", "song_id", "title", "artist_id", "artist_name", "artist_location",
            "artist_latitude", "artist_longitude", "duration", "year"]
    kept = [tuple(r[c] for c in cols) for r in staged_catalog(spark, small_dir).collect() if r["song_id"] not in latest]
    want = sorted(kept + [tuple(d[c] for c in cols) for d in latest.values()], key=repr)
    got = sorted((tuple(r) for r in jobs.merge_catalog_drops(spark, small_dir).select(*cols).collect()), key=repr)
    assert got == want


def test_integrity_counts_brute_force(spark, small_dir):
    from collections import Counter

    wh = jobs.built_star(spark, small_dir, "integrity_check")
    fact, users, songs, artists, time = (wh.read(n).collect() for n in ("songplays", "users", "songs", "artists", "time"))
    times = {r["start_time"] for r in time}
    want = {
        "fact_time_missing": sum(r["start_time"] not in times for r in fact),
        "fact_user_missing": sum(r["user_id"] not in {u["user_id"] for u in users} for r in fact),
        "fact_song_missing": sum(r["song_id"] is not None and r["song_id"] not in {s["song_id"] for s in songs} for r in fact),
        "fact_artist_missing": sum(r["artist_id"] is not None and r["artist_id"] not in {a["artist_id"] for a in artists} for r in fact),
        "fact_null_song_id": sum(r["song_id"] is None for r in fact),
        "users_repeated_id": sum(n > 1 for n in Counter(u["user_id"] for u in users).values()),
        "songs_repeated_id": sum(n > 1 for n in Counter(s["song_id"] for s in songs).values()),
        "artists_repeated_id": sum(n > 1 for n in Counter(a["artist_id"] for a in artists).values()),
    }
    from playmart.plans import reports

    got = {r[0]: r[1] for r in reports.validate_star_integrity(*(wh.read(n) for n in ("songplays", "users", "songs", "artists", "time"))).collect()}
    assert got == want
