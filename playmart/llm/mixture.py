"""A training order that mixes sources to target weights, with weights that change over time.

Each source has a word budget and a schedule: the rate at which training draws from it rises
or falls linearly over the run. The integral of the rate is the source's cumulative demand;
inverting it turns a document's place in its shuffled source, counted in words, into the
moment of training at which it is due. Sorting all documents by that moment gives the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.columns import count_words, packed, unpacked
from playmart.llm.ordering import group_key, group_totals, range_bits, running_totals

WEIGHTS = (5.0, 2.0, 1.0)
#: Change of a source's rate over the run, by its weight's place: -1 falls to zero, 1 starts at zero.
#: Heavy sources gain share towards the end, light ones are mostly seen early.
TILTS = (0.5, 0.0, -0.5)
SHARE = 1.5
REPEATS = 2


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    tilts: tuple[float, ...] = TILTS,
    share: float = SHARE,
    repeats: int = REPEATS,
) -> DataFrame:
    """Adds ``target`` and ``tilt`` to ``sizes (group, source_size)``.

    The sources, sorted by code point with null last, take the weights in turn and divide
    ``share`` of all words by them. No target exceeds ``repeats`` times its source; what a
    full source can't take goes to the others by weight. Sources fill up in the order of
    room per weight, so one pass in that order finds the ones that are full.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("group") == "null", "group")) - 1

    def pick(values: tuple[float, ...]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.pmod(place, F.lit(len(values))) + 1)

    rows = sizes.select(
        "*", pick(weights).alias("weight"), pick(tilts).alias("tilt"),
        (F.lit(float(repeats)) * F.col("source_size")).alias("room"),
        (F.lit(share) * F.sum("source_size").over(everything)).alias("wanted"),
    )
    filling = everything.orderBy(F.col("room") / F.col("weight"), "group")
    left = F.col("wanted") - F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    # The level at which the first source that isn't full stops rising holds for all after it.
    common = F.min(F.when(F.col("level") * F.col("weight") < F.col("room"), F.struct(F.col("room") / F.col("weight"), "group", "level"))).over(everything)
    target = F.least(F.col("room"), F.coalesce(common["level"] * F.col("weight"), F.col("room")))
    return rows.select("group", "source_size", "tilt", target.alias("target"))


def due_time(demand: Column, tilt: Column) -> Column:
    """The time t in [0, 1] by which a source has been asked for the share ``demand`` of its budget.

    The rate 1 + tilt * (2 t - 1) integrates to (1 - tilt) t + tilt t^2; this is its inverse.
    """
    fall = 1 - tilt
    return 2 * demand / (fall + F.sqrt(fall * fall + 4 * tilt * demand))


def plan_mixture(
    docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text", seed: int = 11,
    repeats: int = REPEATS, size: str | None = None, **policy,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``due``.

    ``due`` lists the moments of training at which the document is read, at most ``repeats``;
    ``taken`` is its size times their number. A pass over a source reads all of it in shuffled
    order; the last one ends at the document whose middle word would pass the target. Null
    texts have no words; documents without words are read like others but take nothing, and a
    source without any words isn't read at all. Input columns with the added names are replaced.
    All columns of ``docs`` travel with the rows: where texts aren't needed, leave them out and name a
    column ``size`` with their words.
    """
    bits = range_bits(docs.count())
    rows = packed(
        docs, group=group_key(F.col(source)), key=F.col(key), hash=F.xxhash64(F.lit(seed), F.col(key)),
        size=F.col(size).cast("long") if size else count_words(F.col(text)),
    )
    sizes = group_totals(rows, "size", bits, "source_size")
    placed = running_totals(rows, "size", ["key", "size"], bits).join(
        source_targets(sizes, repeats=repeats, **policy), "group"
    )

    def middle(k: Column) -> Column:
        return k * F.col("source_size") + F.col("before") + F.col("size") / 2

    passes = F.filter(F.array(*[F.lit(k) for k in range(repeats)]), lambda k: middle(k) < F.col("target"))
    due = F.transform(passes, lambda k: due_time(middle(k) / F.col("target"), F.col("tilt")))
    return unpacked(
        placed.withColumn("due", due).withColumn("taken", F.col("size") * F.size("due")),
        "size", "source_size", "target", "taken", "due",
    )


def training_order(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as training reads them: a row for each reading, sorted by when it is due.

    Documents beyond their source's target are left out; the columns are those of ``docs``.
    """
    plan = plan_mixture(packed(docs, source=F.col(options.pop("source", "source")), doc_id=F.col(options.pop("key", "doc_id")), text=F.col(options.pop("text", "text"))), **options)
    readings = plan.select("row", "doc_id", F.explode("due").alias("moment"))
    return readings.orderBy("moment", "doc_id").select("row.*")
