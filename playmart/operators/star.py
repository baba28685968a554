"""The star build: song-play fact and user, song, artist and time dimensions.

All five read only the staged log and catalog. Rules kept on purpose:

* Dimension ids are not unique: deduplication is over the whole row, so a user who
  changed plan has one row per level, and an artist with two locations two rows.
* The play-to-catalog match is an exact inner equi-join on artist name, title and
  duration at five decimals; NULL never matches; catalog rows sharing the triple but not
  the ids give one fact each.
* Time is cut to the whole second before deduplication, so two equal plays within one
  second become one fact. The surrogate key is assigned after deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.timefns import calendar_parts, millis_to_second
from playmart.operators.keys import with_dense_key
from playmart.runtime import reading
from playmart.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS

PLAY_PAGE = "NextSong"
FACT_COLUMNS = [c for c in SONGPLAYS.names if c != "songplay_id"]


def plays(events: DataFrame) -> DataFrame:
    """Log rows that are song plays."""
    return events.where(F.col("page") == PLAY_PAGE)


def match_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (play, catalog row) pair with equal artist, title and duration.

    Three separate equalities, not a struct comparison, so NULL members never match.
    Popular songs skew this join; adaptive execution splits skewed partitions.
    """
    e = plays(events).alias("e")
    s = catalog.alias("s")
    cond = [
        F.col("e.artist") == F.col("s.artist_name"),
        F.col("e.song") == F.col("s.title"),
        F.col("e.length") == F.col("s.duration"),
    ]
    return e.join(s, cond, "inner")


def _fact_values() -> list[F.Column]:
    """The fact columns of a matching pair."""
    return [
        millis_to_second(F.col("e.ts")).alias("start_time"),
        F.col("e.userId").alias("user_id"),
        F.col("e.level").alias("level"),
        F.col("s.song_id").alias("song_id"),
        F.col("s.artist_id").alias("artist_id"),
        F.col("e.sessionId").alias("session_id"),
        F.col("e.location").alias("location"),
        F.col("e.userAgent").alias("user_agent"),
    ]


def songplay_candidates(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One fact candidate per matching pair, before deduplication."""
    return match_plays(events, catalog).select(*_fact_values())


def songplay_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct fact rows (NULLs equal), without the surrogate key."""
    return songplay_candidates(events, catalog).distinct()


def with_fact_keys(rows: DataFrame, start_id: int | F.Column = 0) -> DataFrame:
    """Distinct ``rows`` with a dense ``songplay_id`` in the order of all eight fact columns."""
    keyed = with_dense_key(rows.select(*FACT_COLUMNS), "songplay_id", FACT_COLUMNS, start=start_id, distinct=True)
    return reading(keyed.select(*SONGPLAYS.names), keyed)


def songplays(events: DataFrame, catalog: DataFrame, start_id: int | F.Column = 0) -> DataFrame:
    """The fact with a dense ``songplay_id`` in the order of all eight fact columns."""
    return with_fact_keys(songplay_candidates(events, catalog), start_id)


def fact_sources(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """``songplay_id, log_records, log_files, song_files`` for each fact row; both inputs have ``src_file``.

    Catalog copies are joined as one row with all their files, so that each log row counts once.
    """
    ids = ["artist_name", "title", "duration", "song_id", "artist_id"]
    known = catalog.groupBy(*ids).agg(F.collect_set("src_file").alias("song_files"))
    candidates = match_plays(events, known).select(*_fact_values(), F.col("e.src_file").alias("log_file"), "s.song_files")
    rows = candidates.groupBy(*FACT_COLUMNS).agg(
        F.count(F.lit(1)).alias("log_records"), F.array_sort(F.collect_set("log_file")).alias("log_files"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("song_files")))).alias("song_files"),
    )
    return with_dense_key(rows, "songplay_id", FACT_COLUMNS).select("songplay_id", "log_records", "log_files", "song_files")


def users(events: DataFrame) -> DataFrame:
    return (
        plays(events)
        .where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            F.col("gender"),
            F.col("level"),
        )
        .distinct()
        .select(*USERS.names)
    )


def songs(catalog: DataFrame) -> DataFrame:
    return (
        catalog.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
        .select(*SONGS.names)
    )


def artists(catalog: DataFrame) -> DataFrame:
    return (
        catalog.where(F.col("artist_id").isNotNull())
        .select(
            F.col("artist_id"),
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
        .select(*ARTISTS.names)
    )


def time(events: DataFrame) -> DataFrame:
    """One row per distinct second with a play. Deduplicate first, then derive the parts."""
    seconds = plays(events).select(millis_to_second(F.col("ts")).alias("start_time")).distinct()
    return seconds.withColumns(calendar_parts("start_time")).select(*TIME.names)


def build_star_lazy(events: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The five star tables as plans; the fact rows are neither distinct nor keyed yet."""
    return {
        "songplays": songplay_candidates(events, catalog),
        "users": users(events),
        "songs": songs(catalog),
        "artists": artists(catalog),
        "time": time(events),
    }


def build_star(events: DataFrame, catalog: DataFrame, start_id: int | F.Column = 0) -> dict[str, DataFrame]:
    """The five star tables, keyed by table name, in the order they are loaded."""
    return {
        "songplays": songplays(events, catalog, start_id),
        "users": users(events),
        "songs": songs(catalog),
        "artists": artists(catalog),
        "time": time(events),
    }
