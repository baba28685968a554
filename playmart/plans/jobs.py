"""Runnable jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the source tables as ``<name>.parquet``. Jobs that store tables write
them into a fresh folder of the session's warehouse and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.timefns import file_day, millis_to_ntz, millis_to_second
from playmart.models import classify, recommend, segments, similar
from playmart.operators import column_rules, graph, joins, page_paths, sketches, star
from playmart.operators.checks import enforce, null_violations
from playmart.plans import (
    analytics, charts, daily_summaries, day_store, drop_reports, erasure, layouts, reports, staging, track_profiles, user_data,
)
from playmart.plans.etl import STAR_ORDER, populate_star, star_counts
from playmart.plans.versions import VersionedWarehouse
from playmart.plans.warehouse import Warehouse
from playmart.runtime import materialize, new_run_dir, release
from playmart.sources import json_drops as J
from playmart.sources.tables import catalog_as_staging, log_as_staging, read_table, staged_catalog, staged_log
from playmart.streaming import log_stream
from playmart.streaming.sinks import table_stream
from playmart.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, job))


def _stored(spark: SparkSession, job: str, df: DataFrame, spec) -> DataFrame:
    wh = _warehouse(spark, job)
    rows = materialize(df, job)
    enforce(null_violations(rows, spec), f"{spec.name} write")
    wh.write(rows, spec)
    release(rows)
    release(df)
    return wh.read(spec.name)


def built_star(spark: SparkSession, base_dir: str, job: str, layout: str = "plain") -> Warehouse:
    """Build the star from ``listen_log`` and ``song_catalog`` into a fresh warehouse."""
    wh = _warehouse(spark, job)
    populate_star(wh, staged_log(spark, base_dir), staged_catalog(spark, base_dir), layout=layout)
    return wh


def fact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct fact rows without the surrogate key, for reports that do not need it."""
    return star.songplay_rows(staged_log(spark, base_dir), staged_catalog(spark, base_dir))


# -- star tables ----------------------------------------------------------------------


def fact_songplays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Song-play fact: exact catalog matches, deduplicated to the second, dense keys."""
    fact = star.songplays(staged_log(spark, base_dir), staged_catalog(spark, base_dir))
    return _stored(spark, "fact_songplays", fact, SONGPLAYS)


def assign_songplay_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with ``songplay_id`` = 0-based position in full fact-column order."""
    return star.songplays(staged_log(spark, base_dir), staged_catalog(spark, base_dir))


def dim_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(spark, "dim_users", star.users(staged_log(spark, base_dir)), USERS)


def dim_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(spark, "dim_songs", star.songs(staged_catalog(spark, base_dir)), SONGS)


def dim_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(spark, "dim_artists", star.artists(staged_catalog(spark, base_dir)), ARTISTS)


def dim_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(spark, "dim_time", star.time(staged_log(spark, base_dir)), TIME)


def trace_fact_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log and song files that each row of the fact comes from."""
    log = log_as_staging(read_table(spark, base_dir, "listen_log"), F.col("src_file"))
    return star.fact_sources(log, staged_catalog(spark, base_dir))


def match_plays_to_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (play, catalog row) match before deduplication, as a multiset."""
    log = read_table(spark, base_dir, "listen_log")
    events = log.withColumn("length", F.col("length").cast("decimal(18,5)"))
    catalog = read_table(spark, base_dir, "song_catalog").withColumn(
        "duration", F.col("duration").cast("decimal(18,5)")
    )
    return star.match_plays(events, catalog).select(
        F.col("e.ts").alias("ts"),
        F.col("e.userId").alias("userId"),
        F.col("e.sessionId").alias("sessionId"),
        F.col("e.itemInSession").alias("itemInSession"),
        F.col("s.src_file").alias("catalog_file"),
        F.col("s.song_id").alias("song_id"),
        F.col("s.artist_id").alias("artist_id"),
    )


def plays_with_hot_songs_apart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The match of plays to catalog rows for logs in which a few songs have very many plays."""
    plays = star.plays(staged_log(spark, base_dir)).select("ts", "userId", "sessionId", "itemInSession", "artist", "song", "length")
    songs = staged_catalog(spark, base_dir).select("artist_name", "title", "duration", "song_id", "artist_id")
    matched = joins.join_hot_keys_apart(plays, songs, [("artist", "artist_name"), ("song", "title"), ("length", "duration")])
    return matched.drop("artist_name", "title", "duration")


def epoch_millis_to_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct log ``ts`` as a zone-less timestamp and as its whole second."""
    ts = read_table(spark, base_dir, "listen_log").select("ts").distinct()
    return ts.select(
        "ts",
        millis_to_ntz(F.col("ts")).alias("event_time"),
        millis_to_second(F.col("ts")).alias("start_time"),
    )


def populate_star_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build all five star tables (overwrite) and report their row counts."""
    wh = _warehouse(spark, "populate_star")
    return populate_star(wh, staged_log(spark, base_dir), staged_catalog(spark, base_dir))


# -- queries over the stored star ------------------------------------------------------


def top_weekend_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten titles played most on Saturdays and Sundays, from the stored star."""
    wh = built_star(spark, base_dir, "top_weekend_songs")
    return analytics.top_titles(wh.read("songplays"), wh.read("songs"), wh.read("time"))


def sample_song_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = star.songplays(staged_log(spark, base_dir), staged_catalog(spark, base_dir))
    return analytics.sample_song_ids(fact)


def sample_matched_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = star.songplays(staged_log(spark, base_dir), staged_catalog(spark, base_dir))
    return analytics.sample_matched_plays(fact)


# -- reports over the listening log ------------------------------------------------------


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listen_log")


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per app session: owner, start, end, events, plays and seconds played."""
    return reports.session_summary(_log(spark, base_dir))


def sessionize_by_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions rebuilt per user from 30-minute inactivity gaps."""
    return reports.sessionize_by_gap(_log(spark, base_dir))


def overlapping_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many app sessions each user had open at once, and for how long: shared accounts."""
    return reports.overlapping_sessions(_log(spark, base_dir))


def skipped_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per song, how often the next event comes before the song could have ended."""
    return reports.skipped_plays(_log(spark, base_dir))


def thumbs_per_song(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thumbs up/down credited to the song playing just before the rating."""
    return reports.thumbs_per_song(_log(spark, base_dir))


def repeat_listens_same_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.repeat_listens_same_day(_log(spark, base_dir))


def late_records_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log file, records that belong to an earlier or later day than the file's."""
    return reports.late_records_report(_log(spark, base_dir))


def dedupe_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dedupe_log_records(_log(spark, base_dir))


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_active_users(_log(spark, base_dir))


def monthly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_active_users(_log(spark, base_dir))


def plays_by_level_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.plays_by_level_day(_log(spark, base_dir))


def weekend_vs_weekday_listeners(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weekend_vs_weekday_listeners(_log(spark, base_dir))


def listening_time_per_user_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.listening_time_per_user_day(_log(spark, base_dir))


def user_activity_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.user_activity_streaks(_log(spark, base_dir))


def top_songs_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_songs_per_user(_log(spark, base_dir))


def plays_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.plays_by_state(_log(spark, base_dir))


def artist_plays_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact plays and listeners per artist and state code, for regional charts."""
    return reports.artist_plays_by_state(fact_rows(spark, base_dir), read_table(spark, base_dir, "song_catalog"))


def session_length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histograms of session length, in plays and in minutes, per plan level."""
    return reports.session_length_distribution(_log(spark, base_dir))


def user_agent_platforms(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.user_agent_platforms(_log(spark, base_dir))


def hourly_plays_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hourly_plays_moving_average(_log(spark, base_dir))


def error_rate_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.error_rate_by_day(_log(spark, base_dir))


def user_level_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.user_level_history(_log(spark, base_dir))


def level_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.level_change_events(_log(spark, base_dir))


def churned_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.churned_users(_log(spark, base_dir))


def upgrade_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.upgrade_funnel(_log(spark, base_dir))


def ads_per_free_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.ads_per_free_user(_log(spark, base_dir))


def retention_by_registration_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.retention_by_registration_week(_log(spark, base_dir))


# -- catalog quality and reports over the star ---------------------------------------------


def unmatched_plays_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unmatched_plays_report(_log(spark, base_dir), read_table(spark, base_dir, "song_catalog"))


def near_match_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.near_match_plays(_log(spark, base_dir), read_table(spark, base_dir, "song_catalog"))


def catalog_fanout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.catalog_fanout_report(read_table(spark, base_dir, "song_catalog"))


def artist_location_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.artist_location_variants(star.artists(staged_catalog(spark, base_dir)))


def songs_never_played(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.songs_never_played(star.songs(staged_catalog(spark, base_dir)), fact_rows(spark, base_dir))


def top_songs_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = staged_catalog(spark, base_dir)
    return reports.top_songs_by_hour(
        fact_rows(spark, base_dir), star.songs(cat), star.time(staged_log(spark, base_dir))
    )


def top_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_artists(fact_rows(spark, base_dir), read_table(spark, base_dir, "song_catalog"))


def plays_by_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.plays_by_weekday_hour(fact_rows(spark, base_dir), star.time(staged_log(spark, base_dir)))


def plays_by_release_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.plays_by_release_decade(
        fact_rows(spark, base_dir), star.songs(staged_catalog(spark, base_dir))
    )


def weekly_song_chart(spark: SparkSession, base_dir: str, size: int = 100) -> DataFrame:
    """The most played songs of each week with last week's rank, best rank and weeks on the chart."""
    return charts.weekly_song_chart(fact_rows(spark, base_dir), staged_catalog(spark, base_dir), size)


def plays_per_recording(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays per recording, with re-releases under other song ids counted together."""
    return charts.plays_per_recording(fact_rows(spark, base_dir), staged_catalog(spark, base_dir))


def dashboard_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per song play for dashboards, stored as a table."""
    wh = built_star(spark, base_dir, "dashboard_extract")
    wide = charts.dashboard_extract(*(wh.read(n) for n in ("songplays", "users", "songs", "artists")))
    wh.replace(wide, "dashboard_extract")
    return wh.read("dashboard_extract")


def link_track_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalog song's description by an outside supplier, found despite typing errors."""
    wh = _warehouse(spark, "link_track_profiles")
    wh.replace(track_profiles.link_profiles(read_table(spark, base_dir, "song_catalog"), read_table(spark, base_dir, "track_profiles")), "track_links")
    return wh.read("track_links")


def listener_genre_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listener's genres compared with everyone's."""
    links = link_track_profiles(spark, base_dir)
    return track_profiles.genre_profile(fact_rows(spark, base_dir), links, read_table(spark, base_dir, "track_profiles"))


def soundalike_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each catalog song the ten that sound most like it, also for songs nobody has played yet."""
    return similar.soundalike_songs(link_track_profiles(spark, base_dir), read_table(spark, base_dir, "track_profiles"))


def user_song_play_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.user_song_play_counts(fact_rows(spark, base_dir))


def validate_star_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dangling references and repeated ids in a freshly built star."""
    wh = built_star(spark, base_dir, "validate_star_integrity")
    return reports.validate_star_integrity(*(wh.read(n) for n in ("songplays", "users", "songs", "artists", "time")))


# -- raw drops: staging, quarantine and checks ------------------------------------------------


def _drops(spark: SparkSession, base_dir: str):
    lines = read_table(spark, base_dir, "log_drops")
    bodies = read_table(spark, base_dir, "song_drops")
    paths = J.log_paths_of(read_table(spark, base_dir, "log_paths"))
    return lines, paths, bodies


def load_log_by_paths(spark: SparkSession, base_dir: str, max_errors: int | None = None) -> DataFrame:
    """Log drop lines staged by the JSON path file; rejected lines are left out."""
    lines, paths, _ = _drops(spark, base_dir)
    wh = _warehouse(spark, "load_log_by_paths")
    log = staging.stage_log(lines, paths, max_errors)
    staging.write_staging(wh, log, None)
    return wh.read("staging_events")


def load_songs_by_name(spark: SparkSession, base_dir: str, max_errors: int | None = None) -> DataFrame:
    """Song drop bodies staged by key name; rejected bodies are left out."""
    _, _, bodies = _drops(spark, base_dir)
    wh = _warehouse(spark, "load_songs_by_name")
    songs = staging.stage_songs(bodies, max_errors)
    staging.write_staging(wh, None, songs)
    return wh.read("staging_songs")


def quarantine_bad_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected log lines with the first reason and failing column; the rest are staged."""
    lines, paths, _ = _drops(spark, base_dir)
    wh = _warehouse(spark, "quarantine_bad_log_lines")
    log = staging.stage_log(lines, paths, None)
    staging.write_staging(wh, log, None)
    return spark.read.parquet(wh.path("quarantine_log")).select("file_path", "line_no", "reason", "column_name")


def coerce_types_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, paths, _ = _drops(spark, base_dir)
    return drop_reports.coerce_types_report(lines, paths)


def check_size_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, paths, bodies = _drops(spark, base_dir)
    return drop_reports.check_size_limits(lines, paths, bodies)


def infer_json_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_reports.infer_json_schema(
        read_table(spark, base_dir, "log_drops"), read_table(spark, base_dir, "log_paths")
    )


def field_changes_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields and value types of the raw log that came new or stopped coming, by delivery day."""
    return drop_reports.field_changes_by_day(read_table(spark, base_dir, "log_drops"))


def preview_log_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_reports.preview_log_dataset(read_table(spark, base_dir, "log_drops"))


def list_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_reports.list_source_files(
        read_table(spark, base_dir, "log_drops"), read_table(spark, base_dir, "song_drops")
    )


def load_staging(spark: SparkSession, base_dir: str, max_errors: int | None = None) -> DataFrame:
    """Both drops staged (log first); per table accepted and rejected counts."""
    lines, paths, bodies = _drops(spark, base_dir)
    return staging.load_staging(_warehouse(spark, "load_staging"), lines, paths, bodies, max_errors)


def run_etl(spark: SparkSession, base_dir: str, max_errors: int | None = None) -> DataFrame:
    """Whole job: stage the drops and build the five star tables from them."""
    lines, paths, bodies = _drops(spark, base_dir)
    return staging.run_etl(_warehouse(spark, "run_etl"), lines, paths, bodies, max_errors)


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """NOT NULL counts of the star built from the drops; the star is written only if clean."""
    lines, paths, bodies = _drops(spark, base_dir)
    return staging.required_columns_report(lines, paths, bodies, _warehouse(spark, "check_required_columns"))


def append_new_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star from the history, then the newest drops appended with continuing fact keys."""
    lines, paths, bodies = _drops(spark, base_dir)
    return staging.append_new_drops(
        _warehouse(spark, "append_new_drops"), staged_log(spark, base_dir),
        staged_catalog(spark, base_dir), lines, paths, bodies,
    )


def reconcile_drop_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each raw log line of a delivery went, per file; fails if a line is lost."""
    lines, paths, bodies = _drops(spark, base_dir)
    return staging.reconcile_load(staged_catalog(spark, base_dir), lines, paths, bodies)


def merge_catalog_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """The song catalog with accepted song drops upserted by song id, as a new version."""
    _, _, bodies = _drops(spark, base_dir)
    wh = _warehouse(spark, "merge_catalog_drops")
    songs = staging.stage_songs(bodies, None)
    songs.rejected.write.parquet(wh.path("quarantine_songs"))
    merged = staging.merge_catalog(staged_catalog(spark, base_dir), staging.songs_of(songs))
    merged.write.parquet(wh.path("song_catalog"))
    return wh.read("song_catalog")


def rerun_etl_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The star build appended twice without a reset: every table doubles."""
    return staging.rerun_append(
        _warehouse(spark, "rerun_etl_append"), staged_log(spark, base_dir), staged_catalog(spark, base_dir)
    )


# -- stored layouts ------------------------------------------------------------------------------


def write_bucketed_star(spark: SparkSession, base_dir: str, buckets: int = 64) -> DataFrame:
    """songplays and songs bucketed alike on song_id; plays per song from their join."""
    wh = _warehouse(spark, "write_bucketed_star")
    populate_star(wh, staged_log(spark, base_dir), staged_catalog(spark, base_dir), layout="bucketed", buckets=buckets)
    return layouts.plays_per_song(wh.read("songplays", bucketed=True), wh.read("songs", bucketed=True))


def write_sorted_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each star table stored in sort-key order; rows and whether file order is sorted."""
    wh = _warehouse(spark, "write_sorted_star")
    populate_star(wh, staged_log(spark, base_dir), staged_catalog(spark, base_dir), layout="sorted")
    return layouts.sorted_report(wh)


def write_clustered_songplays(spark: SparkSession, base_dir: str, files: int = 64) -> DataFrame:
    """The fact stored so that filters on the date or the song skip most of it; what they still read."""
    wh = _warehouse(spark, "write_clustered_songplays")
    fact = star.songplays(staged_log(spark, base_dir), staged_catalog(spark, base_dir))
    wh.write(layouts.clustered(fact, files), SONGPLAYS)
    release(fact)
    return layouts.read_shares(wh.read("songplays"), {"start_time": F.to_date("start_time"), "song_id": F.col("song_id")})


# -- sketches, samples and graphs -------------------------------------------------------------


def approx_distinct_listeners_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_listeners_daily(_log(spark, base_dir))


def approx_distinct_songs_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_songs_per_user(_log(spark, base_dir))


def approx_play_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_play_length_quantiles(_log(spark, base_dir))


def approx_heavy_hitter_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.heavy_hitter_songs(_log(spark, base_dir))


def audience_from_daily_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling four-week audience from daily summaries, which take in the log's files month by month."""
    log = read_table(spark, base_dir, "listen_log").withColumn("month", F.trunc(file_day("src_file"), "month"))
    store = daily_summaries.DailySummaries(spark, new_run_dir(spark, "daily_summaries"))
    for (month,) in sorted(log.select("month").distinct().collect(), key=str):
        store.add(f"files of {month}", log.where(F.col("month").eqNullSafe(F.lit(month))))
    return daily_summaries.rolling_audience(store.read())


def find_catalog_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which catalog columns identify a track and which follow from others, with the exceptions."""
    catalog = read_table(spark, base_dir, "song_catalog").drop("src_file")
    numbers = ("artist_latitude", "artist_longitude", "duration")
    return column_rules.column_rules(catalog.withColumns({c: F.round(c, 5) for c in numbers}))


def paths_to_cancelling(spark: SparkSession, base_dir: str, min_share: float = 0.1, max_length: int = 4) -> DataFrame:
    """Page sequences frequent just before users cancel, and how common they are in other sessions."""
    return page_paths.paths_to_cancelling(read_table(spark, base_dir, "listen_log"), min_share, max_length)


def sample_plays_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.sample_plays_by_level(_log(spark, base_dir))


def song_cooccurrence_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.cooccurring_pairs(fact_rows(spark, base_dir))


def artist_transition_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = materialize(fact_rows(spark, base_dir), "graph-fact")
    return graph.pagerank(graph.nodes_of(fact), graph.transitions(fact))


def artist_components(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = materialize(fact_rows(spark, base_dir), "graph-fact")
    return graph.components(graph.nodes_of(fact), graph.transitions(fact))


# -- models ------------------------------------------------------------------------------------


def churn_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn score per user from behaviour before cancelling; fit on users not held out."""
    return classify.churn_model(_log(spark, base_dir))


def upgrade_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upgrade score per free user from behaviour before the upgrade."""
    return classify.upgrade_model(_log(spark, base_dir))


def song_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten unplayed songs per listener from ALS, checked against a held-out latest song."""
    counts = reports.user_song_play_counts(fact_rows(spark, base_dir))
    return recommend.recommend(counts, star.songs(staged_catalog(spark, base_dir)))


def user_taste_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listener segments by time of day, variety, plan and song era."""
    return segments.taste_clusters(_log(spark, base_dir), staged_catalog(spark, base_dir))


# -- streaming -----------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_run_dir(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


def stream_plays_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_plays_per_window")
    return log_stream.plays_per_window(table_stream(spark, base_dir, "listen_log"), out, ck)


def stream_active_users_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_active_users_hourly")
    return log_stream.active_users_hourly(table_stream(spark, base_dir, "listen_log"), out, ck)


def stream_dedup_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_dedup_plays")
    return log_stream.dedup_plays(table_stream(spark, base_dir, "listen_log"), out, ck)


def stream_top_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_top_songs")
    return log_stream.top_songs(table_stream(spark, base_dir, "listen_log"), out, ck)


def stream_session_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_session_windows")
    return log_stream.session_windows(table_stream(spark, base_dir, "listen_log"), out, ck)


def stream_songplays(spark: SparkSession, base_dir: str) -> DataFrame:
    """The song-play fact kept current from log and catalog files in any order of arrival."""
    out, ck = _stream_dirs(spark, "stream_songplays")
    log = log_as_staging(table_stream(spark, base_dir, "listen_log"))
    return log_stream.songplays(log, catalog_as_staging(table_stream(spark, base_dir, "song_catalog")), out, ck)


def stream_ingest_log_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_ingest_log_drops")
    paths = J.log_paths_of(read_table(spark, base_dir, "log_paths"))
    return log_stream.stream_ingest(spark, table_stream(spark, base_dir, "log_drops"), paths, out, ck)


# -- further views -------------------------------------------------------------------------------


def current_user_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each signed-in user's latest plan level, a unique-key view of plan state."""
    return reports.current_user_level(_log(spark, base_dir))


def weekend_top_songs_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekend top ten by song id, from the stored star, so songs sharing a title stay apart."""
    wh = built_star(spark, base_dir, "weekend_top_songs_by_id")
    return reports.top_song_ids(wh.read("songplays"), wh.read("songs"), wh.read("time"))


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected log and song drop records by file day, reason and column."""
    lines, paths, bodies = _drops(spark, base_dir)
    log = staging.stage_log(lines, paths, None)
    songs = staging.stage_songs(bodies, None)
    return drop_reports.quarantine_summary(log.rejected.unionByName(songs.rejected))


# -- warehouse maintenance ---------------------------------------------------------------------


def reset_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the star with staging, then drop and recreate all seven tables empty.

    Returns each table's row count after the reset (all zero) with its schema intact.
    """
    wh = _warehouse(spark, "reset_warehouse")
    lines, paths, bodies = _drops(spark, base_dir)
    staging.run_etl(wh, lines, paths, bodies, None)
    wh.reset()
    return star_counts(wh, ["staging_events", "staging_songs"] + STAR_ORDER)


def publish_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """The star published version by version; what a reader counts after each step.

    A first build, one that adds the new drops, one that stops half-way, a reset by another session
    and a refill.
    """
    root = new_run_dir(spark, "publish_star")
    log, catalog = staged_log(spark, base_dir), staged_catalog(spark, base_dir)
    lines, paths, bodies = _drops(spark, base_dir)
    new_log, new_songs = staging.without_star_breaking(
        staging.stage_log(lines, paths, None), staging.stage_songs(bodies, None), catalog
    )
    all_log = log.unionByName(staging.events_of(new_log).select(*log.columns))
    all_songs = catalog.unionByName(staging.songs_of(new_songs))

    star_versions = VersionedWarehouse(spark, root)
    seen = []

    def look(step: str) -> None:
        version = VersionedWarehouse(spark, root).open()
        seen.append(star_counts(version.tables).select(F.lit(step).alias("step"), "table_name", F.lit(version.number).alias("version"), "rows"))

    star_versions.build(lambda wh: populate_star(wh, log, catalog))
    look("first")
    star_versions.build(lambda wh: populate_star(wh, all_log, all_songs))
    look("second")
    stopped = star_versions.new_build()
    stopped.write(star.users(log), USERS)
    stopped.write(star.songs(catalog), SONGS)
    look("stopped")
    later_session = VersionedWarehouse(spark, root)
    later_session.reset()
    look("reset")
    later_session.build(lambda wh: populate_star(wh, all_log, all_songs))
    look("refilled")
    return reduce(DataFrame.unionByName, seen)


def replace_delivered_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Takes in a delivery that sends whole days again; rows lost and gained per table and day."""
    log = read_table(spark, base_dir, "listen_log")
    log = log_as_staging(log, F.col("src_file")).withColumn("day", file_day("src_file"))
    catalog = staged_catalog(spark, base_dir)
    lines, paths, _ = _drops(spark, base_dir)
    wh = _warehouse(spark, "replace_delivered_days")
    fact = star.songplays(log, catalog)
    keyed = day_store.with_play_day(fact)
    store = day_store.DayStore(spark, wh.path("by_day"), {"listen_log": log.schema, "songplays": keyed.schema})
    store.replace({"listen_log": (day_store.days_of(log), log), "songplays": (day_store.days_of(keyed), keyed)})
    release(fact)
    return day_store.take_delivery(wh, store, lines, paths, catalog)


def reset_then_load(spark: SparkSession, base_dir: str, buckets: int = 64) -> DataFrame:
    """A filled warehouse dropped, created empty and loaded anew; what each step left."""
    wh = _warehouse(spark, "reset_then_load")
    lines, paths, bodies = _drops(spark, base_dir)
    log, songs = staging.without_star_breaking(
        staging.stage_log(lines, paths, None), staging.stage_songs(bodies, None)
    )
    staging.write_staging(wh, log, songs)
    populate_star(wh, wh.read("staging_events"), wh.read("staging_songs"), layout="bucketed", buckets=buckets)
    return staging.reload_from_scratch(wh, lines, paths, bodies, None)


def erase_cancelled_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Removes users who cancelled from the stored log, fact and user dimension; counts per table."""
    wh = _warehouse(spark, "erase_cancelled_users")
    log = read_table(spark, base_dir, "listen_log")
    wh.replace(log, "listen_log")
    fact = star.songplays(staged_log(spark, base_dir), staged_catalog(spark, base_dir))
    wh.write(fact, SONGPLAYS)
    release(fact)  # its stored copy holds the users too
    wh.write(star.users(staged_log(spark, base_dir)), USERS)
    holdings = [
        erasure.Holding("songplays", "user_id"), erasure.Holding("users", "user_id"), erasure.Holding("listen_log", "userId"),
    ]
    return erasure.erase_users(wh, erasure.cancelled_users(log), holdings)


def export_user_data(spark: SparkSession, base_dir: str, user_id: int = 26) -> DataFrame:
    """All that the stored log, fact and user dimension hold about one user, for a request by them."""
    wh = _warehouse(spark, "export_user_data")
    user_data.store_by_user(wh, read_table(spark, base_dir, "listen_log"), "listen_log")
    fact = star.songplays(staged_log(spark, base_dir), staged_catalog(spark, base_dir))
    user_data.store_by_user(wh, fact, "songplays")
    release(fact)
    user_data.store_by_user(wh, star.users(staged_log(spark, base_dir)), "users")
    return user_data.records_of(wh, user_id)


def load_log_files(spark: SparkSession, root: str, paths_dir: str) -> DataFrame:
    """Stage raw log files found at any depth under ``root`` by the path file in ``paths_dir``."""
    paths = J.log_paths_of(read_table(spark, paths_dir, "log_paths"))
    wh = _warehouse(spark, "load_log_files")
    log = staging.stage_log(J.read_log_files(spark, root), paths, None)
    staging.write_staging(wh, log, None)
    return wh.read("staging_events")
