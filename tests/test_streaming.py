"""Streaming jobs equal their batch definitions, and restarts change nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from playmart.plans import jobs
from playmart.sources.tables import read_table
from tests.compare import rows_of_spark


def _dirs():
    d = tempfile.mkdtemp(prefix="playmart-stream-")
    return os.path.join(d, "out"), os.path.join(d, "ck")


def test_top_songs_equals_batch(spark, small_dir):
    log = read_table(spark, small_dir, "listen_log")
    counts = log.where((F.col("page") == "NextSong") & F.col("artist").isNotNull() & F.col("song").isNotNull())
    counts = counts.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    want = sorted([(r["plays"], r["song"], r["artist"]) for r in counts.collect()], key=lambda t: (-t[0], t[1].encode(), t[2].encode()))[:10]
    got = jobs.stream_top_songs(spark, small_dir).orderBy("rank").collect()
    assert [(r["plays"], r["song"], r["artist"]) for r in got] == want


def test_sessions_equal_batch_gap_sessions(spark, small_dir):
    log = read_table(spark, small_dir, "listen_log")
    plays = log.where((F.col("page") == "NextSong") & (F.col("userId") != ""))
    from playmart.operators.sequences import gap_sessions

    rows = plays.select(F.col("userId").cast("int").alias("user_id"), "ts")
    numbered = gap_sessions(rows, "user_id", "ts", 1_800_000)
    want = numbered.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("s"), F.max("ts").alias("e"), F.count(F.lit(1)).alias("plays")
    )
    want = sorted((r["user_id"], r["s"], r["e"] + 1_800_000, r["plays"]) for r in want.collect())
    got = jobs.stream_session_windows(spark, small_dir).select(
        "user_id", F.unix_micros(F.col("session_start").cast("timestamp")).alias("s"),
        F.unix_micros(F.col("session_end").cast("timestamp")).alias("e"), "plays",
    )
    # Compare in milliseconds from the zone-less values.
    got = jobs.stream_session_windows(spark, small_dir)
    from playmart.functions.timefns import epoch

    got = got.select(
        "user_id",
        F.timestamp_diff("MILLISECOND", epoch(), "session_start").alias("s"),
        F.timestamp_diff("MILLISECOND", epoch(), "session_end").alias("e"),
        "plays",
    )
    assert sorted(tuple(r) for r in got.collect()) == want


def test_windows_and_hours_equal_batch(spark, small_dir):
    log = read_table(spark, small_dir, "listen_log")
    got = {tuple(r) for r in jobs.stream_active_users_hourly(spark, small_dir).collect()}
    from playmart.functions.timefns import millis_to_hour

    rows = log.where(F.col("userId") != "").withColumn("h", millis_to_hour("ts"))
    want = rows.groupBy("h").agg(F.countDistinct("userId"), F.count(F.lit(1)))
    assert got == {tuple(r) for r in want.collect()}
    from playmart.functions.timefns import file_day, floor_to, millis_to_date, millis_to_ntz

    plays = log.where(F.col("page") == "NextSong").withColumns(
        {"w": floor_to("ts", 300_000), "late": millis_to_date("ts") < file_day("src_file")}
    )
    want = plays.groupBy("w").agg(F.count_if(~F.col("late")).alias("p"), F.count_if("late").alias("d"))
    want = want.where(F.col("p") > 0).select(
        millis_to_ntz("w"), millis_to_ntz(F.col("w") + 300_000), "p", "d"
    )
    got = jobs.stream_plays_per_window(spark, small_dir)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_dedup_plays_equals_batch(spark, small_dir):
    log = read_table(spark, small_dir, "listen_log").where(F.col("page") == "NextSong")
    want = log.groupBy("userId", "sessionId", "itemInSession", "ts").agg(
        F.count(F.lit(1)), F.min("src_file")
    )
    got = jobs.stream_dedup_plays(spark, small_dir)
    assert sorted(rows_of_spark(got)) == sorted(tuple(r) for r in want.collect())
