"""Charts and extracts over the stored star: weekly songs, recordings and the dashboard table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import normalize_text
from playmart.functions.timefns import calendar_parts, week_monday
from playmart.operators.graph import smallest_reachable

PLAY_COLUMNS = ["start_time", "user_id", "level", "session_id", "location", "user_agent"]


def weekly_song_chart(fact: DataFrame, catalog: DataFrame, size: int = 100) -> DataFrame:
    """The ``size`` most played songs of each calendar week, with their chart history.

    Plays are counted per week and song first, so the ranking window sees one row per song
    and keeps only the first ``size`` of each task before it shuffles. Equal counts rank by
    song id. The history then needs chart rows only.
    """
    counts = (
        fact.where(F.col("song_id").isNotNull())
        .groupBy(week_monday(F.to_date("start_time")).alias("week_start"), "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    by_plays = Window.partitionBy("week_start").orderBy(F.desc("plays"), "song_id")
    chart = counts.withColumn("rank", F.row_number().over(by_plays)).where(F.col("rank") <= size)
    weeks = Window.partitionBy("song_id").orderBy("week_start")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, 0)
    a_week_ago = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    chart = chart.withColumns({
        "previous_rank": F.when(a_week_ago, F.lag("rank").over(weeks)),
        "best_rank": F.min("rank").over(so_far),
        "weeks_on_chart": F.count(F.lit(1)).over(so_far).cast("int"),
    })
    titles = catalog.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.min("title").alias("title"))
    return chart.join(titles, "song_id", "left").select(
        "week_start", "rank", "song_id", "title", "plays", "previous_rank", "best_rank", "weeks_on_chart"
    )


def release_links(catalog: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Links ``(src, dst)`` between song ids that are releases of one recording.

    Artist and title must be equal in normalized form and the durations at most
    ``tolerance`` seconds apart. Links that follow from others are left out: songs of equal
    duration link to the smallest id among them, and those link to the next longer duration
    within reach, which connects the same songs without pairing them all.
    """
    names = catalog.where(
        F.col("song_id").isNotNull() & F.col("artist_name").isNotNull()
        & F.col("title").isNotNull() & F.col("duration").isNotNull()
    ).select("song_id", "artist_name", "title", "duration").distinct()
    keyed = names.select(
        "song_id", "duration", normalize_text("artist_name").alias("artist"), normalize_text("title").alias("name")
    )
    same = ["artist", "name", "duration"]
    firsts = keyed.groupBy(*same).agg(F.min("song_id").alias("first"))
    equal = keyed.join(firsts, same).select(F.col("song_id").alias("src"), F.col("first").alias("dst"))
    longer = Window.partitionBy("artist", "name").orderBy("duration")
    close = (
        firsts.withColumns({"dst": F.lead("first").over(longer), "next": F.lead("duration").over(longer)})
        .where(F.col("next") - F.col("duration") <= F.lit(tolerance).cast("decimal(18,5)"))
        .select(F.col("first").alias("src"), "dst")
    )
    return equal.unionByName(close).where(F.col("src") != F.col("dst")).distinct()


def plays_per_recording(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Facts and plays per recording: all song ids that release links connect.

    A play that matched several releases is several facts but counts as one play.
    """
    ids = catalog.where(F.col("song_id").isNotNull()).select("song_id").distinct()
    labels = smallest_reachable(release_links(catalog))
    members = ids.join(labels, ids["song_id"] == labels["id"], "left").select(
        "song_id", F.coalesce("label", "song_id").alias("recording_id")
    )
    recordings = members.groupBy("recording_id").agg(F.sort_array(F.collect_list("song_id")).alias("song_ids"))
    played = (
        fact.join(members, "song_id")
        .groupBy("recording_id", *PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("recording_id").agg(F.sum("n").alias("facts"), F.count(F.lit(1)).alias("plays"))
    )
    return recordings.join(played, "recording_id", "left").fillna(0, ["facts", "plays"])


def first_rows(dim: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the first when sorted by all columns in order, NULLs last."""
    order = [x for c in dim.columns if c != key for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = dim.groupBy(key).agg(F.min(F.struct(*order)).alias("first"))
    return first.select(key, *[F.col("first")[c].alias(c) for c in dim.columns if c != key])


def dashboard_extract(fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One wide row per fact row with its song, artist, calendar and user attributes.

    Dimensions may hold several rows per id, so each is cut to one row per id before the
    join. Hour and weekday follow from the start time, as in the time dimension.
    """
    calendar = calendar_parts("start_time")
    user = first_rows(users, "user_id").select("user_id", "gender")
    song = first_rows(songs, "song_id").select("song_id", "title", "year")
    artist = first_rows(artists, "artist_id").select(
        "artist_id", F.col("name").alias("artist_name"), "latitude", "longitude"
    )
    wide = fact.join(user, "user_id", "left").join(song, "song_id", "left").join(artist, "artist_id", "left")
    return wide.select(
        "songplay_id", "start_time", calendar["hour"].alias("hour"), calendar["weekday"].alias("weekday"),
        "user_id", "gender", "level", "location", "song_id", "title", "year",
        "artist_id", "artist_name", "latitude", "longitude",
    )
