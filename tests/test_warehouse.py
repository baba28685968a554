"""Dropping, creating, reloading and erasing stored tables, and accounting for deliveries."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.plans import erasure, jobs, staging
from playmart.plans.warehouse import Warehouse
from playmart.runtime import checkpoint_root, new_run_dir, warehouse_root
from playmart.sources.tables import read_table
from playmart.tables import ALL_TABLES, SONGS


def _songs(spark, n):
    return spark.range(n).select(
        F.format_string("S%d", "id").alias("song_id"), F.lit("t").alias("title"), F.lit("a").alias("artist_id"),
        F.lit(2000).alias("year"), F.lit(1).alias("duration"),
    )


@pytest.mark.parametrize("layout", ["plain", "bucketed"])
def test_drop_and_create(spark, layout):
    wh = Warehouse(spark, new_run_dir(spark, "drop_test"))
    wh.drop("songs")
    wh.write(_songs(spark, 5), SONGS, layout=layout, buckets=2)
    wh.create(SONGS)
    assert wh.count("songs") == 5
    wh.drop("songs")
    assert not wh.exists("songs")
    wh.create(SONGS)
    assert wh.count("songs") == 0 and wh.read("songs").columns == SONGS.names
    wh.write(_songs(spark, 3), SONGS, layout=layout, buckets=2)
    assert wh.count("songs") == 3


def test_tables_of_other_runs_are_not_deleted(spark):
    root = new_run_dir(spark, "foreign_test")
    Warehouse(spark, root).write(_songs(spark, 5), SONGS)
    other = Warehouse(spark, root)
    other.write(_songs(spark, 4), SONGS)
    with pytest.raises(PermissionError):
        other.drop("songs")
    assert other.count("songs") == 4


def test_reset_then_load(spark, small_dir):
    got = {r["table_name"]: r for r in jobs.reset_then_load(spark, small_dir, buckets=4).collect()}
    loaded = {r["table_name"]: r["rows"] for r in jobs.run_etl(spark, small_dir).collect()}
    assert set(got) == {s.name for s in ALL_TABLES}
    for spec in ALL_TABLES:
        r = got[spec.name]
        assert (r["exists_after_drop"], r["rows_created"], r["rows_loaded"], r["rows_kept"]) == (False, 0, loaded[spec.name], loaded[spec.name])
        assert r["columns"] == [f"{c.name} {c.dtype}" for c in spec.columns if c.name != "src_file"]


def test_erasing_is_repeatable_and_survives_a_stop(spark, monkeypatch):
    """Users and pages made up for the test; the write is stopped after each of its steps."""
    rows = [("1", "Home"), ("1", erasure.CANCELLED), ("2", "Home"), ("2", "Home"), ("", "Home"), (None, "Home")]
    log = spark.createDataFrame(rows, "userId string, page string")
    want = Counter(r for r in rows if r[0] != "1")
    for steps in range(4):
        wh = Warehouse(spark, new_run_dir(spark, "erase_test"))
        wh.replace(log, "log")
        replace, done = Warehouse.replace, []

        def stopping(self, df, name, replace=replace, done=done, steps=steps):
            if len(done) == steps:
                if name == "log":  # stopped inside the write: the old files are gone
                    df.limit(1).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(self.path(name))
                raise InterruptedError
            done.append(name)
            replace(self, df, name)

        holdings = [erasure.Holding("log", "userId")]
        with monkeypatch.context() as m:
            m.setattr(Warehouse, "replace", stopping)
            try:
                counts = erasure.erase_users(wh, erasure.cancelled_users(log), holdings).collect()
                assert tuple(counts[0]) == ("log", 6, 2, 1)
            except InterruptedError:
                pass
        erasure.erase_users(wh, erasure.cancelled_users(log), holdings)
        assert Counter(tuple(r) for r in wh.read("log").collect()) == want
        assert tuple(erasure.erase_users(wh, erasure.cancelled_users(log), holdings).first())[2:] == (0, 0)


def test_erase_cancelled_users(spark, small_dir):
    log = read_table(spark, small_dir, "listen_log").collect()
    gone = {r["userId"] for r in log if r["page"] == erasure.CANCELLED and r["userId"]}
    got = {r["table_name"]: tuple(r)[1:] for r in jobs.erase_cancelled_users(spark, small_dir).collect()}
    assert got["listen_log"] == (len(log), sum(r["userId"] in gone for r in log), len(gone))
    facts = Counter(str(r["user_id"]) for r in jobs.fact_rows(spark, small_dir).select("user_id").collect())
    assert got["songplays"] == (sum(facts.values()), sum(n for u, n in facts.items() if u in gone), len(gone & set(facts)))


def test_no_file_keeps_an_erased_user(spark, small_dir):
    """Looks through every folder that the job leaves in the warehouse and the checkpoint folder."""

    def folders():
        roots = (warehouse_root(spark), checkpoint_root(spark))
        return {os.path.dirname(f) for root in roots for f in glob.glob(f"{root.removeprefix('file:')}/**/*.parquet", recursive=True)}

    before = folders()
    jobs.erase_cancelled_users(spark, small_dir).collect()
    left = folders() - before
    log = read_table(spark, small_dir, "listen_log")
    gone = {r["erased"] for r in erasure.cancelled_users(log).collect()}
    assert gone and len(left) >= 3
    for folder in left:
        rows = spark.read.parquet(folder)
        for column in {"userId", "user_id", "erased"} & set(rows.columns):
            assert not gone & {str(r[0]) for r in rows.select(column).distinct().collect()}, folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_delivered_line_is_accounted_for(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = jobs.reconcile_drop_load(spark, base).collect()
    lines = Counter(r["file_path"] for r in read_table(spark, base, "log_drops").select("file_path").collect())
    assert {r["file_path"]: r["lines"] for r in got} == lines
    assert all(r["lines"] == r["blank"] + r["rejected"] + r["other_pages"] + r["unmatched"] + r["matched"] for r in got)


def test_lines_delivered_twice_count_twice(spark, small_dir):
    lines, paths, bodies = jobs._drops(spark, small_dir)
    catalog = jobs.staged_catalog(spark, small_dir)
    once = {r["file_path"]: tuple(r)[1:] for r in staging.reconcile_load(catalog, lines, paths, bodies).collect()}
    twice = {r["file_path"]: tuple(r)[1:] for r in staging.reconcile_load(catalog, lines.unionAll(lines), paths, bodies).collect()}
    assert twice == {f: (*[2 * n for n in v[:-1]], v[-1]) for f, v in once.items()}


def test_erasing_writes_the_rows_that_stay_once(spark, monkeypatch):
    """Users and pages made up for the test."""
    wh = Warehouse(spark, new_run_dir(spark, "erase_once"))
    log = spark.createDataFrame([("1", erasure.CANCELLED), ("2", "Home")], "userId string, page string")
    wh.replace(log, "log")
    written = []
    monkeypatch.setattr(Warehouse, "replace", lambda self, df, name, replace=Warehouse.replace: (written.append(name), replace(self, df, name)))
    erasure.erase_users(wh, erasure.cancelled_users(log), [erasure.Holding("log", "userId")])
    assert written == ["log_kept"] and [tuple(r) for r in wh.read("log").collect()] == [("2", "Home")]
    assert not wh.exists("log_kept")
