"""Training shards that each hold the corpus mixture.

Rows are shuffled inside their source by a seeded hash and ranked. The fractional rank,
(rank + 1/2) / rows of the source, spreads every source evenly over the unit interval; the
rows sorted by it are cut into runs of equal length, so each shard holds each source in
proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.columns import packed, unpacked
from playmart.llm.ordering import group_key, group_totals, range_bits, running_totals


def interleaved_shards(
    docs: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 7
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... inside the shard).

    Row counts of shards differ by at most one. Null sources form a source of their own;
    null keys and repeated rows are dealt like any others; an empty table stays empty. An
    input column named ``shard`` or ``slot`` is replaced. All columns of ``docs`` travel with
    the rows, so select only those that are needed.
    """
    n = docs.count()
    bits = range_bits(n)
    rows = packed(
        docs,
        group=group_key(F.col(source)),
        key=F.col(key),
        hash=F.xxhash64(F.lit(seed), F.col(key)),
        one=F.lit(1).cast("long"),
    )
    sizes = group_totals(rows, "one", bits, "rows")
    ranked = running_totals(rows, "one", ["key"], bits).join(sizes, "group")

    # Slice j of 2^bits holds the rows with (2 rank + 1) / (2 rows) in [j, j + 1) / 2^bits. Ranks
    # being evenly spaced, source sizes alone tell how many rows precede a slice.
    slices = 1 << bits
    ranked = ranked.withColumn("slice", F.expr(f"(2 * before + 1) * {slices}L div (2 * rows)"))
    starts = (
        sizes.select("rows", F.explode(F.expr(f"sequence(0L, {slices - 1}L)")).alias("slice"))
        .groupBy("slice")
        .agg(F.sum(F.expr(f"((2 * rows * slice + {slices - 1}L) div {slices}L) div 2")).alias("start"))
    )
    order = Window.partitionBy("slice").orderBy((F.col("before") + 0.5) / F.col("rows"), "group", "before")
    placed = ranked.join(starts, "slice").withColumn("place", F.col("start") + F.row_number().over(order) - 1)
    cut = placed.withColumn("shard", F.expr(f"cast(place * {shards}L div {max(n, 1)}L as int)"))
    # The first place of a shard is ceil(shard * n / shards).
    return unpacked(
        cut.withColumn("slot", F.expr(f"place - (shard * {n}L + {shards - 1}L) div {shards}L")), "shard", "slot"
    )


def shards_in_order(docs: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 7) -> DataFrame:
    """Stored ``docs`` with ``shard`` and ``slot``, where slots follow the order in which the rows are stored.

    ``docs`` must be read from files whose names and rows are in the wanted order, as a sorted table's
    are. Each shard holds the mixture, as ``interleaved_shards`` deals it, and covers the order from its
    beginning to its end, so two readings of a document that lie far apart stay so. The plan is made
    without the texts, which move once, to their shard.
    """
    at = {"file": F.col("_metadata.file_name"), "line": F.col("_metadata.row_index")}
    slim = docs.select(F.col(source).alias("source"), F.col(key).alias("key"), *[c.alias(name) for name, c in at.items()])
    files = slim.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    n = max(docs.count(), 1)
    # One row per file: how many rows lie before it.
    ahead = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = slim.join(files.select("file", ahead.alias("ahead")), "file")
    dealt = interleaved_shards(placed, shards, "source", "key", seed)
    # The place in the order, spread over all 64-bit numbers, takes the part of the random order.
    spread = (F.col("ahead") + F.col("line") - n // 2) * F.lit(((1 << 63) - 1) // (n // 2 + 1))
    rows = dealt.select("file", "line", "shard", F.col("shard").alias("group"), spread.alias("hash"), F.lit(1).cast("long").alias("one"))
    slots = running_totals(rows, "one", [], range_bits(n)).select("file", "line", "shard", F.col("before").alias("slot"))
    whole = packed(docs, **at).join(slots, ["file", "line"])
    return unpacked(whole, "shard", "slot")
