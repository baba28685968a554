"""Dense, reproducible surrogate keys without a single-task window.

A global ``row_number()`` moves every row to one task, and ``monotonically_increasing_id``
alone depends on the partitioning. Instead the rows are range-partitioned and sorted on
the full key order, each row gets its position inside its range, and a tiny table of
per-range counts (one row per partition, so its size is bounded by the partition count)
is turned into offsets and broadcast back. The result equals a global
``row_number() - 1`` over the same order, whatever the input partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.runtime import materialize, reading

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def with_dense_key(
    df: DataFrame,
    name: str,
    order: list[str],
    start: int | F.Column = 0,
    step: int = 1,
    distinct: bool = False,
) -> DataFrame:
    """Add ``name`` = ``start + step * (0-based position in ascending ``order``)``.

    ``order`` must make rows unique, or name all columns with ``distinct``, which drops repeated rows
    where the ranges bring them together anyway. Ascending order
    puts NULLs first and compares text by UTF-8 bytes. The sorted rows are stored; ``release`` the
    result once it is written elsewhere.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(*keys)
    ranged = (ranged.distinct() if distinct else ranged).sortWithinPartitions(*keys)
    stored = materialize(ranged.withColumn("_pm_mid", F.monotonically_increasing_id()), "dense-key")
    tagged = stored.withColumns(
        {
            "_pm_part": F.shiftright(F.col("_pm_mid"), _LOCAL_BITS),
            "_pm_local": F.col("_pm_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    counts = tagged.groupBy("_pm_part").agg(F.count(F.lit(1)).alias("_pm_n"))
    before = Window.orderBy("_pm_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pm_part", F.coalesce(F.sum("_pm_n").over(before), F.lit(0)).alias("_pm_offset")
    )
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    keyed = tagged.join(F.broadcast(offsets), "_pm_part").withColumn(
        name,
        (start_col + F.lit(step) * (F.col("_pm_offset") + F.col("_pm_local"))).cast("bigint"),
    )
    return reading(keyed.drop("_pm_mid", "_pm_part", "_pm_local", "_pm_offset"), stored)
