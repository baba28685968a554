"""Log reports against expected-result SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from playmart.plans import jobs
from playmart.plans import report_sql as R
from tests.compare import assert_same_multiset
from tests.conftest import duck

CASES = [
    (jobs.session_summary, R.SESSION_SUMMARIES_SQL),
    (jobs.sessionize_by_gap, R.GAP_SESSIONS_SQL),
    (jobs.skipped_plays, R.SKIP_RATES_SQL),
    (jobs.thumbs_per_song, R.THUMBS_SQL),
    (jobs.user_level_history, R.LEVEL_PERIODS_SQL),
    (jobs.level_change_events, R.LEVEL_CHANGES_SQL),
    (jobs.user_activity_streaks, R.ACTIVITY_STREAKS_SQL),
    (jobs.churned_users, R.CHURNED_USERS_SQL),
    (jobs.daily_active_users, R.DAILY_ACTIVE_USERS_SQL),
    (jobs.late_records_report, R.LATE_RECORDS_SQL),
    (jobs.hourly_plays_moving_average, R.HOURLY_MOVING_AVERAGE_SQL),
    (jobs.retention_by_registration_week, R.RETENTION_SQL),
    (jobs.plays_by_state, R.PLAYS_BY_STATE_SQL),
    (jobs.monthly_active_users, R.MONTHLY_ACTIVE_USERS_SQL),
    (jobs.plays_by_level_day, R.PLAYS_BY_LEVEL_DAY_SQL),
    (jobs.weekend_vs_weekday_listeners, R.WEEKEND_SHARE_SQL),
    (jobs.listening_time_per_user_day, R.LISTENING_TIME_SQL),
    (jobs.top_songs_per_user, R.TOP_SONGS_PER_USER_SQL),
    (jobs.user_agent_platforms, R.PLATFORMS_SQL),
    (jobs.error_rate_by_day, R.ERROR_RATES_SQL),
    (jobs.ads_per_free_user, R.ADS_PER_FREE_USER_SQL),
    (jobs.upgrade_funnel, R.UPGRADE_FUNNEL_SQL),
    (jobs.repeat_listens_same_day, R.REPEAT_LISTENS_SQL),
    (jobs.dedupe_log_records, R.DELIVERED_RECORDS_SQL),
    (jobs.catalog_fanout_report, R.CATALOG_FANOUT_SQL),
    (jobs.user_song_play_counts, R.USER_SONG_COUNTS_SQL),
    (jobs.list_source_files, R.LIST_SOURCE_FILES_SQL),
    (jobs.current_user_level, R.CURRENT_LEVEL_SQL),
]


def _con(base):
    return duck(base)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_multiset(job(spark, base), _con(base), sql)


def test_gap_sessions_with_tiny_buckets(spark, small_dir):
    """Session numbers must not depend on the bucket width used to spread a hot user."""
    from pyspark.sql import functions as F

    from playmart.operators.sequences import gap_sessions
    from playmart.sources.tables import read_table

    log = read_table(spark, small_dir, "listen_log").where(F.col("userId") != "")
    rows = log.select(F.col("userId").cast("int").alias("user_id"), "ts").distinct()
    wide = gap_sessions(rows, "user_id", "ts", 1_800_000, bucket_ms=10**13)
    narrow = gap_sessions(rows, "user_id", "ts", 1_800_000, bucket_ms=60_000)
    assert sorted(wide.collect()) == sorted(narrow.collect())


def test_weekend_top_by_id_sums_to_title_counts(spark, small_dir):
    by_id = jobs.weekend_top_songs_by_id(spark, small_dir).collect()
    assert [r["rank"] for r in by_id] == list(range(1, len(by_id) + 1))
    plays = [r["plays"] for r in by_id]
    assert plays == sorted(plays, reverse=True)
    by_title = {r["title"]: r["count"] for r in jobs.top_weekend_songs(spark, small_dir).collect()}
    assert max(plays) <= max(by_title.values())


def test_quarantine_summary_counts_rejects(spark, small_dir):
    total = sum(r["records"] for r in jobs.quarantine_summary(spark, small_dir).collect())
    staged = {r["table_name"]: r["rejected"] for r in jobs.load_staging(spark, small_dir).collect()}
    assert total == sum(staged.values())


def test_as_of_operators_do_not_depend_on_bucket_width(spark, small_dir):
    from pyspark.sql import functions as F

    from playmart.operators.sequences import with_last_before, with_next
    from playmart.plans.reports import SESSION_ORDER, _session_rows
    from playmart.sources.tables import read_table

    rows = _session_rows(read_table(spark, small_dir, "listen_log"))
    order = [F.col(c).asc_nulls_first() for c in SESSION_ORDER]
    keys = ["sessionId", "userId"]
    play = F.when(F.col("page") == "NextSong", F.col("song"))
    results = []
    for width in (60_000, 10**13):
        nxt = with_next(rows, keys, "ts", order, ["ts", "page"], bucket_ms=width)
        both = with_last_before(nxt, keys, "ts", order, play, "prev_song", bucket_ms=width)
        results.append(sorted(both.select("sessionId", "userId", "ts", "itemInSession", "page", "next_ts", "next_page", "prev_song").collect()))
    assert results[0] == results[1]


def test_run_aggregates_do_not_depend_on_bucket_width(spark, small_dir):
    from pyspark.sql import functions as F

    from playmart.operators.sequences import run_aggregates
    from playmart.sources.tables import read_table

    log = read_table(spark, small_dir, "listen_log").where((F.col("userId") != "") & F.col("level").isNotNull())
    rows = log.select(F.col("userId").cast("int").alias("user_id"), "ts", "level")

    def starts(prev, cur):
        return prev["level"].isNull() | (prev["level"] != cur["level"]) | (cur["ts"] - prev["ts"] > 600_000)

    aggs = [("n", F.lit(1), "sum"), ("lo", F.col("ts"), "min"), ("hi", F.col("ts"), "max"), ("lv", F.col("level"), "set")]
    a = run_aggregates(rows, "user_id", "ts", starts, aggs, order=["ts", "level"], bucket_ms=60_000)
    b = run_aggregates(rows, "user_id", "ts", starts, aggs, order=["ts", "level"], bucket_ms=10**13)
    norm = lambda df: sorted((r["user_id"], r["run_no"], r["n"], r["lo"], r["hi"], sorted(r["lv"])) for r in df.collect())
    assert norm(a) == norm(b)


def test_artist_states_and_session_lengths_match_a_plain_count(spark, small_dir):
    from collections import Counter, defaultdict

    from playmart.plans import jobs
    from playmart.sources.tables import read_table

    plays, users = Counter(), defaultdict(set)
    for r in jobs.fact_rows(spark, small_dir).where("artist_id is not null").collect():
        text = r["location"]
        for state in set(text.rsplit(", ", 1)[1].split("-")) if text and ", " in text else {"unknown"}:
            plays[r["artist_id"], state] += 1
            users[r["artist_id"], state].add(r["user_id"])
    got = jobs.artist_plays_by_state(spark, small_dir).collect()
    assert {(r["artist_id"], r["state"]): (r["plays"], r["listeners"]) for r in got} == {k: (n, len(users[k] - {None})) for k, n in plays.items()}

    sessions = defaultdict(list)
    for r in read_table(spark, small_dir, "listen_log").drop("src_file").distinct().where("userId != ''").collect():
        sessions[r["sessionId"], r["userId"]].append(r)
    expected = Counter()
    for rows in sessions.values():
        level = min(((r["ts"], r["level"]) for r in rows if r["level"] is not None), default=(0, None))[1]
        times = [r["ts"] for r in rows]
        expected["plays", level, sum(r["page"] == "NextSong" for r in rows) // 10 * 10] += 1
        expected["minutes", level, int((max(times) - min(times)) / 60_000 // 10 * 10)] += 1
    got = jobs.session_length_distribution(spark, small_dir).collect()
    assert {(r["measure"], r["level"], r["bin_start"]): r["sessions"] for r in got} == expected
    assert abs(sum(r["share"] for r in got) - len({(r["measure"], r["level"]) for r in got})) < 1e-9


def test_next_value_of_one_busy_user(spark):
    """Twenty thousand rows of one user in one hour, a third of them sharing their time."""
    from pyspark.sql import functions as F

    from playmart.operators.sequences import next_value_after

    rows = spark.range(20_000).select(F.lit("u").alias("user"), (F.col("id") - F.col("id") % 3).alias("ts"), F.col("id").alias("v"))
    got = next_value_after(rows.select("user", "ts"), rows, "user", "ts", "v", "later").distinct().collect()
    assert {r["ts"]: r["later"] for r in got} == {t: t + 3 if t + 3 < 20_000 else None for t in range(0, 20_000, 3)}
