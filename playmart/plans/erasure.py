"""Erasing users from stored tables, safely against a stop at any point.

Parquet files cannot lose single rows, so a table is rewritten: the rows that stay go to a
side folder, which then takes the table's place. A table whose last write
never finished is restored from its side folder first, so running again after a stop ends in
the same tables. No folder keeps an erased row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.plans.warehouse import Warehouse
from playmart.runtime import materialize, release

CANCELLED = "Cancellation Confirmation"


@dataclass(frozen=True)
class Holding:
    """A stored table and the column with its user ids."""

    table: str
    user_column: str


def cancelled_users(log: DataFrame) -> DataFrame:
    """Ids (``erased``, as text) of users with a confirmed cancellation."""
    left = log.where((F.col("page") == CANCELLED) & (F.col("userId") != ""))
    return left.select(F.col("userId").alias("erased")).distinct()


def _side(table: str) -> str:
    return f"{table}_kept"


def erase_users(wh: Warehouse, users: DataFrame, holdings: list[Holding]) -> DataFrame:
    """Removes all rows of ``users`` from each table; one row of counts per table.

    Where ``users`` is read from one of the tables, name that table last, so that the ids are
    still there after a stop. Rows without a user id stay.
    """
    stored = materialize(users, "erased-users")  # known to be small, they are sent to the tables' rows
    try:
        return _erase(wh, stored, holdings)
    finally:
        release(stored)


def _erase(wh: Warehouse, users: DataFrame, holdings: list[Holding]) -> DataFrame:
    counts = []
    for h in holdings:
        if not wh.complete(h.table) and wh.complete(_side(h.table)):
            wh.replace(wh.read(_side(h.table)), h.table)
        rows = wh.read(h.table)
        is_erased = F.col(h.user_column).cast("string") == F.col("erased")
        marked = rows.groupBy(h.user_column).agg(F.count(F.lit(1)).alias("n")).join(users, is_erased, "left")
        counts.append((h.table, *marked.agg(
            F.coalesce(F.sum("n"), F.lit(0)),
            F.coalesce(F.sum(F.when(F.col("erased").isNotNull(), F.col("n"))), F.lit(0)),
            F.count("erased"),
        ).first()))
        if counts[-1][2]:
            wh.replace(rows.join(users, is_erased, "left_anti"), _side(h.table))
            wh.move(_side(h.table), h.table)
    return users.sparkSession.createDataFrame(
        counts, "table_name string, rows_before bigint, rows_removed bigint, users_removed bigint"
    )
