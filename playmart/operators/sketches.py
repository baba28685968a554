"""Approximate and sampled aggregates with bounded memory per group.

Distinct-count sketches, quantile summaries and frequent-item lists have a fixed largest
size and merge map-side, so a hot key costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.timefns import millis_to_date
from playmart.plans.reports import is_play, signed_in, user_int

SKETCH_BITS = 14  # 2^14 registers: standard error 0.8%; small groups are counted almost exactly
TRACKED_ITEMS = 16_384  # candidates that the frequent-item summary keeps at most


def sketched_distinct(rows: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Estimated distinct ``value`` per group from one mergeable HyperLogLog sketch."""
    sketch = F.hll_sketch_agg(value, SKETCH_BITS)
    return rows.groupBy(*group).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


def approx_distinct_listeners_daily(log: DataFrame) -> DataFrame:
    rows = log.where(is_play() & signed_in()).select(millis_to_date("ts").alias("day"), "userId")
    return sketched_distinct(rows, ["day"], "userId", "listeners")


def approx_distinct_songs_per_user(log: DataFrame) -> DataFrame:
    rows = log.where(is_play() & signed_in() & F.col("artist").isNotNull() & F.col("song").isNotNull())
    rows = rows.select(user_int(), F.xxhash64("artist", "song").alias("song_key"))
    return sketched_distinct(rows, ["user_id"], "song_key", "songs")


QUANTILES = [0.5, 0.9, 0.99]


def approx_play_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per level, lengths at the given ranks; rank error at most 1/accuracy of the rows."""
    rows = log.where(is_play() & F.col("length").isNotNull() & F.col("level").isin("free", "paid"))
    q = rows.groupBy("level").agg(F.percentile_approx("length", QUANTILES, accuracy).alias("q"))
    return q.select(
        "level",
        F.posexplode("q").alias("i", "value"),
    ).select(
        "level",
        F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"),
    )


def heavy_hitter_songs(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs with at least ``share`` of all plays, with their exact play counts.

    A frequent-item summary of bounded size names the candidates: at most ``2 / share`` songs
    can have half the share, and its error is far below that. Only these few are then counted.
    """
    rows = log.where(is_play() & F.col("artist").isNotNull() & F.col("song").isNotNull())
    rows = rows.select("artist", "song", F.xxhash64("artist", "song").alias("song_key"))
    candidates = int(2 / share)
    summary = rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(song_key, {candidates}, {max(TRACKED_ITEMS, 8 * candidates)})").alias("top"),
    )
    frequent = summary.select("total", F.explode("top.item").alias("song_key"))
    counts = rows.join(F.broadcast(frequent), "song_key").groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays_estimate"), F.first("total").alias("total")
    )
    return counts.where(F.col("plays_estimate") >= F.lit(share) * F.col("total")).drop("total")


def sample_plays_by_level(log: DataFrame, fractions: dict[str, float] | None = None, seed: int = 42) -> DataFrame:
    """Bernoulli sample of plays per level (stratified).

    A play is drawn by a seeded hash of its identity, so the same seed gives the same sample
    on any cluster. Copies of a play are numbered and drawn one by one.
    """
    fractions = fractions or {"free": 0.01, "paid": 0.05}
    identity = ["userId", "sessionId", "itemInSession", "ts", "level"]
    rows = log.where(is_play() & F.col("level").isin(*fractions)).groupBy(*identity).agg(F.count(F.lit(1)).alias("copies"))
    rate = F.coalesce(*[F.when(F.col("level") == level, F.lit(share)) for level, share in fractions.items()])

    def drawn(copy: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *identity, copy), F.lit(1 << 40)) / float(1 << 40) < rate

    kept = F.filter(F.sequence(F.lit(1).cast("bigint"), F.col("copies")), drawn)
    return rows.select(*identity, F.explode(kept).alias("copy")).drop("copy")
