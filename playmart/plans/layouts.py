"""Checks and queries that rely on the stored layout of star tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.plans.etl import SPECS, STAR_ORDER
from playmart.plans.warehouse import Warehouse


def plays_per_song(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Joined (fact, songs) rows per song id.

    Both sides are reduced to counts per song id first; on tables bucketed alike on
    song_id neither the reductions nor the join need an exchange.
    """
    f = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("f_n"))
    s = songs.groupBy("song_id").agg(F.count(F.lit(1)).alias("s_n"))
    # A merge join keeps both sides where their buckets are; a broadcast would copy one.
    return f.join(s.hint("merge"), "song_id").select("song_id", (F.col("f_n") * F.col("s_n")).alias("plays"))


def clustered(fact: DataFrame, files: int) -> DataFrame:
    """The fact spread over at most ``files`` partitions so that a day, or a song, lies in few of them.

    The days are grouped into about as many slices as each slice then has ranges of songs. A slice
    takes whole days, so it can be larger than others when one day has very many plays.
    """
    slices = max(1, round(files**0.5))
    day = F.to_date("start_time")
    per_day = fact.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    # One row per day: the slice in which the middle of the day's plays lies.
    ahead = F.sum("n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n") / 2
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    of_day = per_day.select("day", F.floor(ahead / total * slices).alias("slice"))
    placed = fact.withColumn("day", day).join(of_day, "day")
    return placed.repartitionByRange(files, "slice", "song_id").sortWithinPartitions("song_id", "start_time").drop("day", "slice")


def read_shares(stored: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``column_name, read_share``: the share of all rows that a filter on one value has to read, on average.

    A file has to be read if the value lies between its smallest and largest one.
    """
    out = None
    rows = stored.select(F.col("_metadata.file_path").alias("file"), *[c.alias(name) for name, c in columns.items()])
    for name in columns:
        # At most a row per file, which meets the distinct values.
        files = rows.groupBy("file").agg(F.min(name).alias("low"), F.max(name).alias("high"), F.count(F.lit(1)).alias("n"))
        values = rows.select(F.col(name).alias("value")).where("value is not null").distinct()
        read = values.join(F.broadcast(files), F.col("value").between(F.col("low"), F.col("high")))
        size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(name).alias("values"))
        share = read.agg(F.sum("n").alias("read")).join(F.broadcast(size)).select(
            F.lit(name).alias("column_name"), (F.col("read") / F.col("rows") / F.col("values")).alias("read_share")
        )
        out = share if out is None else out.unionByName(share)
    return out


def _le_nulls_first(a: Column, b: Column) -> Column:
    return a.isNull() | (b.isNotNull() & (a <= b))


def file_order_sorted(df: DataFrame, key: str) -> DataFrame:
    """One row: whether reading the files in name order gives ``key`` non-decreasing.

    Within each file rows are checked in stored order (``_metadata.row_index``); across
    files each file's last key is compared with the next file's first key. Only
    one-row-per-file summaries are ordered globally.
    """
    rows = df.select(
        F.col(key).alias("k"),
        F.col("_metadata.file_name").alias("f"),
        F.col("_metadata.row_index").alias("i"),
    )
    w = Window.partitionBy("f").orderBy("i")
    inside = rows.withColumn("p", F.lag("k").over(w)).withColumn("has_p", F.lag("i").over(w).isNotNull())
    per_file = inside.groupBy("f").agg(
        F.count_if(F.col("has_p") & ~_le_nulls_first(F.col("p"), F.col("k"))).alias("bad"),
        F.min_by(F.struct("k"), F.col("i")).alias("first"),
        F.max_by(F.struct("k"), F.col("i")).alias("last"),
        F.count(F.lit(1)).alias("n"),
    )
    wf = Window.orderBy("f")
    per_file = per_file.withColumn("prev_last", F.lag("last").over(wf)).withColumn("is_first", F.lag("f").over(wf).isNull())
    cross_ok = F.col("is_first") | _le_nulls_first(F.col("prev_last.k"), F.col("first.k"))
    return per_file.agg(
        F.sum("n").cast("bigint").alias("rows"),
        ((F.sum("bad") == 0) & F.bool_and(cross_ok)).alias("sorted"),
    )


def sorted_report(wh: Warehouse) -> DataFrame:
    parts = [
        file_order_sorted(wh.read(n), SPECS[n].sort_key).select(F.lit(n).alias("table_name"), "rows", "sorted")
        for n in STAR_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
