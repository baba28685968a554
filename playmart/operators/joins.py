"""An equi-join that takes the most frequent keys apart, so that none of them meets in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the smaller side that go to every executor; more are left to Spark's own choice of join.
BROADCAST_ROWS = 100_000


def frequent_keys(rows: DataFrame, key: Column, share: float) -> list[int]:
    """Values of a long ``key`` that hold at least ``share`` of all rows, and perhaps some that hold half of it.

    Found in one pass by a summary of bounded size; the list has at most ``2 / share`` values.
    """
    most = int(2 / share)
    summary = rows.select(key.alias("key")).where("key is not null").agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(key, {most}, {8 * most})").alias("top")
    ).first()
    return [item["item"] for item in summary["top"] or [] if 2 * item["count"] >= share * summary["total"]]


def join_hot_keys_apart(rows: DataFrame, others: DataFrame, on: list[tuple[str, str]], share: float = 0.001) -> DataFrame:
    """Inner join of ``rows`` with ``others``, equal in each pair of columns ``on``; names must differ.

    The partners of keys that hold ``share`` of ``rows`` are copied to wherever these rows are, if there
    are few enough of them; only the rest is shuffled. NULL equals nothing, as in any join.
    """
    left, right = zip(*on)

    def key(columns: tuple[str, ...]) -> Column:
        whole = reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])
        return F.when(whole, F.xxhash64(*columns))

    equal = reduce(Column.__and__, [F.col(a) == F.col(b) for a, b in on])
    hot = frequent_keys(rows, key(left), share)
    if not hot:
        return rows.join(others, equal)
    partners = others.where(key(right).isin(hot))
    few = partners.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    apart = rows.where(key(left).isin(hot)).join(F.broadcast(partners) if few else partners, equal)
    return apart.unionByName(rows.where(~key(left).isin(hot)).join(others.where(~key(right).isin(hot)), equal))
