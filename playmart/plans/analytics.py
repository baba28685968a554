"""Queries over the star: weekend top titles and smoke samples of the fact.

Joins pre-aggregate before they widen: the fact is reduced to counts per song before
meeting ``songs``, and ``time`` is reduced to a multiplicity per second, so the large
side is shuffled once on a well-spread key (the second) and the skewed song key only
ever carries partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKEND = ("Saturday", "Sunday")


def _ranked(df: DataFrame, order: list, k: int, rank: str = "rank") -> DataFrame:
    """Top ``k`` rows in ``order`` with a 1-based rank; the window sees only ``k`` rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def title_counts(
    fact: DataFrame, songs: DataFrame, time: DataFrame, weekdays: tuple[str, ...] | None = None
) -> DataFrame:
    """Joined (fact, songs, time) rows counted per title; optionally only some weekdays."""
    t = time if weekdays is None else time.where(F.col("weekday").isin(*weekdays))
    t = t.groupBy("start_time").agg(F.count(F.lit(1)).alias("t_n"))
    per_song = (
        fact.where(F.col("song_id").isNotNull())
        .select("start_time", "song_id")
        .join(t, "start_time")
        .groupBy("song_id")
        .agg(F.sum("t_n").alias("n"))
    )
    s = songs.groupBy("song_id", "title").agg(F.count(F.lit(1)).alias("s_n"))
    return (
        per_song.join(s, "song_id")
        .groupBy("title")
        .agg(F.sum(F.col("n") * F.col("s_n")).cast("bigint").alias("count"))
    )


def top_titles(
    fact: DataFrame,
    songs: DataFrame,
    time: DataFrame,
    weekdays: tuple[str, ...] = WEEKEND,
    k: int = 10,
) -> DataFrame:
    """The ``k`` most played titles on ``weekdays``; ties by title (byte order)."""
    counts = title_counts(fact, songs, time, weekdays)
    out = _ranked(counts, [F.desc("count"), F.asc("title")], k)
    return out.select(F.col("rank").cast("int"), "title", "count")


def sample_song_ids(fact: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` song ids of the fact (repeats and NULLs included), in key order."""
    return fact.orderBy("songplay_id").limit(n).select("song_id")


def sample_matched_plays(fact: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` complete fact rows that have a song id, in key order."""
    return fact.where(F.col("song_id").isNotNull()).orderBy("songplay_id").limit(n)
