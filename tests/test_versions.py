"""Tables that become visible together, and readers that never mix builds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart.plans import jobs
from playmart.plans.etl import STAR_ORDER, populate_star
from playmart.plans.versions import Unpublishable, VersionedWarehouse
from playmart.runtime import new_run_dir
from playmart.sources.tables import staged_catalog, staged_log
from playmart.tables import SONGS, USERS

TWO = (USERS, SONGS)


def _fill(spark, n):
    """Users and songs made up for the test, ``n`` of each."""

    def fill(wh):
        wh.write(spark.range(n).select(F.col("id").cast("int").alias("user_id"), *[F.lit("x").alias(c) for c in USERS.names[1:]]), USERS)
        wh.write(
            spark.range(n).select(F.col("id").cast("string").alias("song_id"), F.lit("t").alias("title"), F.lit("a").alias("artist_id"), F.lit(1).alias("year"), F.lit(2).alias("duration")),
            SONGS,
        )

    return fill


def _seen(version):
    return version.number, version.read("users").count(), version.read("songs").count()


def test_readers_stay_with_their_version(spark):
    root = new_run_dir(spark, "versions_test")
    store = VersionedWarehouse(spark, root, TWO)
    with pytest.raises(LookupError):
        store.open()
    store.build(_fill(spark, 3))
    early = store.open()
    rows = early.read("songs")
    store.build(_fill(spark, 5))
    assert _seen(early) == (1, 3, 3) and rows.count() == 3
    assert _seen(store.open()) == (2, 5, 5) and _seen(store.open(1)) == (1, 3, 3)


def test_unfinished_builds_stay_unseen(spark):
    root = new_run_dir(spark, "versions_test")
    store = VersionedWarehouse(spark, root, TWO)
    store.build(_fill(spark, 3))

    def breaks_off(wh):
        _fill(spark, 9)(wh)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.build(breaks_off)
    half = store.new_build()
    half.create(USERS)
    with pytest.raises(Unpublishable):
        store.publish(half)
    assert _seen(store.open()) == (1, 3, 3) and store.versions() == [1]


def test_two_builds_cannot_take_one_number(spark, monkeypatch):
    store = VersionedWarehouse(spark, new_run_dir(spark, "versions_test"), TWO)
    store.build(_fill(spark, 3))
    with monkeypatch.context() as m:
        m.setattr(store, "versions", lambda: [])  # looked before the other build was published
        with pytest.raises(Unpublishable):
            store.build(_fill(spark, 4))
    assert _seen(store.open()) == (1, 3, 3)


def test_another_session_resets_and_refills(spark):
    root = new_run_dir(spark, "versions_test")
    VersionedWarehouse(spark, root, TWO).build(_fill(spark, 3))
    later = VersionedWarehouse(spark, root, TWO)
    later.reset()
    assert _seen(later.open()) == (2, 0, 0) and later.open().read("songs").columns == SONGS.names
    later.build(_fill(spark, 2))
    assert _seen(later.open()) == (3, 2, 2) and _seen(later.open(1)) == (1, 3, 3)


def test_publish_star(spark, small_dir):
    got = {(r["step"], r["table_name"]): (r["version"], r["rows"]) for r in jobs.publish_star(spark, small_dir).collect()}
    steps = {"first": 1, "second": 2, "stopped": 2, "reset": 3, "refilled": 4}
    assert {k: v[0] for k, v in got.items()} == {(s, t): n for s, n in steps.items() for t in STAR_ORDER}
    first = VersionedWarehouse(spark, new_run_dir(spark, "versions_test"))
    alone = first.build(lambda wh: populate_star(wh, staged_log(spark, small_dir), staged_catalog(spark, small_dir)))
    for t in STAR_ORDER:
        assert got["first", t][1] == alone.read(t).count()
        assert got["first", t][1] <= got["second", t][1] == got["stopped", t][1] == got["refilled", t][1]
        assert got["reset", t][1] == 0
    assert got["second", "users"][1] > got["first", "users"][1] or got["second", "time"][1] > got["first", "time"][1]
