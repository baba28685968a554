"""Star build against expected-result SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart.operators.checks import ConstraintViolation
from playmart.plans import expected_sql as X
from playmart.plans import jobs
from tests.compare import assert_same_multiset
from tests.conftest import duck

CASES = [
    (jobs.dim_users, X.USERS_OF_PLAYS_SQL),
    (jobs.dim_songs, X.SONGS_OF_CATALOG_SQL),
    (jobs.dim_artists, X.ARTISTS_OF_CATALOG_SQL),
    (jobs.dim_time, X.PLAY_SECONDS_SQL),
    (jobs.match_plays_to_catalog, X.PLAY_CATALOG_PAIRS_SQL),
    (jobs.epoch_millis_to_time, X.EPOCH_MILLIS_AS_TIME_SQL),
    (jobs.assign_songplay_ids, X.SONGPLAYS_WITH_DENSE_IDS_SQL),
    (jobs.top_weekend_songs, X.WEEKEND_TOP_TITLES_SQL),
    (jobs.songs_never_played, X.SONGS_NEVER_PLAYED_SQL),
    (jobs.top_songs_by_hour, X.TOP_TITLES_BY_HOUR_SQL),
    (jobs.top_artists, X.TOP_ARTISTS_SQL),
    (jobs.plays_by_weekday_hour, X.WEEKDAY_HOUR_GRID_SQL),
    (jobs.plays_by_release_decade, X.RELEASE_DECADES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    try:
        result = job(spark, base)
    except ConstraintViolation as err:
        # A refused write must be backed by real NOT NULL breaks in the source tables.
        assert any(n > 0 for *_, n in err.report)
        assert _star_breaks(duck(base)) > 0
        return
    assert_same_multiset(result, duck(base), sql)


def _star_breaks(con) -> int:
    sql = """
    select (select count(*) from song_catalog where song_id is not null
              and (title is null or artist_id is null or duration is null))
         + (select count(*) from listen_log where page = 'NextSong' and ts is null)
    """
    return con.execute(sql).fetchall()[0][0]


def test_fact_keys_dense_and_stored(spark, small_dir):
    fact = jobs.fact_songplays(spark, small_dir)
    n = fact.count()
    stats = fact.agg(F.min("songplay_id"), F.max("songplay_id"), F.countDistinct("songplay_id")).first()
    assert tuple(stats) == (0, n - 1, n)


def test_keys_do_not_depend_on_partitioning(spark, small_dir):
    from playmart.operators import star
    from playmart.sources.tables import staged_catalog, staged_log

    log = staged_log(spark, small_dir)
    cat = staged_catalog(spark, small_dir)
    a = star.songplays(log.repartition(1), cat)
    b = star.songplays(log.repartition(7), cat.repartition(3))
    assert sorted(a.collect()) == sorted(b.collect())


def test_samples_come_from_the_fact(spark, small_dir):
    from collections import Counter

    fact = jobs.assign_songplay_ids(spark, small_dir)
    ids = Counter(r[0] for r in fact.select("song_id").collect())
    sample = Counter(r[0] for r in jobs.sample_song_ids(spark, small_dir).collect())
    assert sum(sample.values()) == min(10, fact.count()) and not sample - ids
    rows = jobs.sample_matched_plays(spark, small_dir).collect()
    full = {tuple(r) for r in fact.where(F.col("song_id").isNotNull()).collect()}
    assert len(rows) == min(5, len(full)) and len({tuple(r) for r in rows}) == len(rows)
    assert all(tuple(r) in full for r in rows)


def test_repeated_rows_share_one_key(spark):
    from playmart.operators.keys import with_dense_key

    rows = spark.createDataFrame([(i % 50, None if i % 2 else "x") for i in range(400)], "a int, b string").repartition(7)
    keyed = with_dense_key(rows, "k", ["a", "b"], distinct=True).orderBy("k").collect()
    assert [tuple(r) for r in keyed] == [(i, None if i % 2 else "x", i) for i in range(50)]
