"""Column expressions and frame helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def packed(df: DataFrame, **derived: Column) -> DataFrame:
    """The whole input row as one column ``row`` beside derived columns.

    Whatever columns the caller's table has, they cannot clash with an operator's own.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *[c.alias(k) for k, c in derived.items()])


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The packed rows again, followed by ``added`` columns, which replace input columns of that name."""
    taken = {c.lower() for c in added}
    kept = [c for c in df.schema["row"].dataType.names if c.lower() not in taken]
    return df.select(*[F.col("row").getField(c).alias(c) for c in kept], *added)


def identity(key: Column, text: Column) -> list[Column]:
    """``id_a, id_b``: 128 never-null bits that stand for a row's key and whole text in joins.

    Rows with a null key, and texts that share a key, stay apart.
    """
    return [F.xxhash64(F.lit(1), key, text).alias("id_a"), F.xxhash64(text, F.lit(2), key).alias("id_b")]
