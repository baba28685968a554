"""Typed staging rows from raw JSON text: log lines by JSON path, song files by key name.

Each non-blank line (or song body) is parsed once into a Variant, JVM-side. A record must
be exactly one JSON object: the text is wrapped as ``[text, h]``, with its own hash as h,
and must parse to an array of an object and that hash. This rejects truncated text, two
objects on one line and anything behind the object, closing brackets included. Each column then takes the value at its JSON path and is
converted by its declared type:

* text: JSON strings keep their text, numbers and booleans their JSON text; objects and
  arrays are bad values. Longer than the column's byte limit is *too long*.
* int/bigint: JSON integers or decimal-integer text; ``''`` is NULL; anything else, or a
  value out of range, is a bad value.
* decimal(p,s): the exact decimal text of a number or numeric string, E-notation allowed,
  rounded half-up to ``s`` places; ``''`` is NULL; non-numeric is a bad value and an
  integer part wider than ``p - s`` digits is *too long*.

Missing keys and JSON null give NULL. Of a key that comes twice the last value counts. The first failing reason of a record wins
(malformed, then bad value, then too long), with the first failing column in path order.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.runtime import materialize
from playmart.tables import STAGING_EVENTS, STAGING_SONGS, Col, TableSpec

MALFORMED = "malformed"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"

OK, BAD, LONG = 0, 1, 2
_INT_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_INT_TEXT = r"\A[+-]?[0-9]+\z"
_NUMBER_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BLANK = r"^\s*$"


@dataclass(frozen=True)
class FieldPath:
    """One staged column and the JSON path its value is taken from."""

    col: Col
    path: str


def by_name(spec: TableSpec) -> list[FieldPath]:
    """Top-level key = column name, for every loaded column of ``spec``."""
    return [FieldPath(c, f"$['{c.name}']") for c in spec.loaded_columns]


def by_paths(spec: TableSpec, paths: list[tuple[str, str]]) -> list[FieldPath]:
    """Columns in path-file order: ``paths`` holds (column_name, json_path) pairs."""
    return [FieldPath(spec.col(name), path) for name, path in paths]


def log_paths_of(df: DataFrame) -> list[tuple[str, str]]:
    """The JSON path file as (column, path) pairs in position order.

    The path file is a small fixed configuration table (one row per staged column), read
    once on the driver to build the column expressions.
    """
    rows = df.orderBy("position").select("column_name", "json_path").collect()
    return [(r["column_name"], r["json_path"]) for r in rows]


_SETTING = threading.Lock()


@contextmanager
def last_key_counts(spark: SparkSession) -> Iterator[None]:
    """Plans made inside take the last value of a key that an object repeats, instead of rejecting it.

    Spark reads this session setting when an expression is made, so it is restored right after.
    """
    name = "spark.sql.variant.allowDuplicateKeys"
    with _SETTING:
        before = spark.conf.get(name)
        spark.conf.set(name, "true")
        try:
            yield
        finally:
            spark.conf.set(name, before)


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(_BLANK)


def one_object(text: Column) -> Column:
    """The record's Variant when ``text`` is exactly one JSON object, else NULL.

    For single use; ``parse_records`` stages the same steps as separate columns so the
    text is parsed only once per record.
    """
    wrapped = _wrapped(text)
    return F.when(_whole(wrapped, text), F.try_variant_get(wrapped, "$[0]", "variant"))


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _whole(wrapped: Column, text: Column) -> Column:
    """Whether the parser read the whole text as one object: only then its hash comes second."""
    return text.rlike(r"\A\s*\{") & F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text), F.lit(False))


def number_as_written(record: Column, path: str, text: Column, kind: Column) -> Column:
    """The source text of a number with a fraction or an exponent; other values keep ``text``.

    Parsing may have rounded such a number. It is looked up by its key, and taken if its
    value is the parsed one, so an equal key elsewhere in the record does no harm.
    """
    key = re.escape(re.findall(r"[^.\[\]'\"$]+", path)[-1])
    found = F.regexp_extract(record, rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    fractional = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    return F.when(fractional & (found.try_cast("double") == text.try_cast("double")), found).otherwise(text)


def _convert(c: Col, v: Column, kind: Column, text: Column) -> Column:
    """struct(value typed, status, present, empty) for one column of one record.

    ``v`` is the value's Variant, ``kind`` its Variant type name and ``text`` its text.
    """
    present = v.isNotNull() & ~F.is_variant_null(v)
    is_str = kind == "STRING"
    is_int = kind.isin(*_INT_KINDS)
    empty = F.lit(False)
    if c.is_text:
        container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
        value = F.when(present & ~container, text)
        bad = present & container
        long = value.isNotNull() & (F.octet_length(value) > F.lit(c.max_bytes or 1 << 30))
    elif c.is_integral:
        empty = present & is_str & (text == "")
        value = F.when(is_int | (is_str & text.rlike(_INT_TEXT)), text).try_cast(c.dtype)
        bad = present & ~empty & value.isNull()
        long = F.lit(False)
    elif c.is_decimal:
        empty = present & is_str & (text == "")
        is_num = is_int | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
        numeric = (is_num | is_str) & text.rlike(_NUMBER_TEXT)
        value = F.when(numeric, text).try_cast(c.dtype)
        bad = present & ~empty & ~numeric
        long = numeric & value.isNull()
    else:
        raise ValueError(f"no JSON conversion for {c.dtype}")
    status = F.when(bad, F.lit(BAD)).when(long, F.lit(LONG)).otherwise(F.lit(OK))
    return F.struct(
        value.alias("value"),
        status.alias("status"),
        F.coalesce(present, F.lit(False)).alias("present"),
        F.coalesce(empty, F.lit(False)).alias("empty"),
    )


def parse_records(raw: DataFrame, text_col: str, fields: list[FieldPath]) -> DataFrame:
    """Non-blank records with per-column conversions, reason and failing column.

    Adds ``_obj`` (the Variant, NULL when malformed), one struct column ``_f_<name>`` per
    field, ``reason`` and ``column_name`` (both NULL for accepted records). Each step is
    its own projection, so the text is parsed once and each value extracted once.
    """
    text = F.col(text_col)
    with last_key_counts(raw.sparkSession):
        rows = raw.where(~is_blank(text)).withColumn("_w", _wrapped(text))
    rows = rows.withColumns(
        {
            "_first": F.try_variant_get("_w", "$[0]", "variant"),
            "_whole": _whole(F.col("_w"), text),
        }
    ).drop("_w")
    rows = rows.withColumn(
        "_obj", F.when(F.col("_whole"), F.col("_first"))
    ).drop("_first", "_whole")
    names = [f.col.name for f in fields]
    rows = rows.withColumns({f"_v_{f.col.name}": F.try_variant_get("_obj", f.path, "variant") for f in fields})
    rows = rows.withColumns(
        {
            **{f"_k_{n}": F.schema_of_variant(f"_v_{n}") for n in names},
            **{f"_t_{n}": F.try_variant_get(f"_v_{n}", "$", "string") for n in names},
        }
    )
    rows = rows.withColumns(
        {
            f"_t_{f.col.name}": number_as_written(text, f.path, F.col(f"_t_{f.col.name}"), F.col(f"_k_{f.col.name}"))
            for f in fields
        }
    )
    rows = rows.withColumns(
        {
            f"_f_{f.col.name}": _convert(
                f.col, F.col(f"_v_{f.col.name}"), F.col(f"_k_{f.col.name}"), F.col(f"_t_{f.col.name}")
            )
            for f in fields
        }
    ).drop(*[f"_{p}_{n}" for p in "vkt" for n in names])

    def first_with(status: int) -> Column:
        return F.coalesce(
            *[F.when(F.col(f"_f_{n}.status") == status, F.lit(n)) for n in names],
            F.lit(None).cast("string"),
        )

    rows = rows.withColumns({"_bad": first_with(BAD), "_long": first_with(LONG)})
    malformed = F.col("_obj").isNull()
    reason = (
        F.when(malformed, F.lit(MALFORMED))
        .when(F.col("_bad").isNotNull(), F.lit(BAD_VALUE))
        .when(F.col("_long").isNotNull(), F.lit(TOO_LONG))
    )
    column = F.when(malformed, F.lit(None).cast("string")).otherwise(F.coalesce("_bad", "_long"))
    return rows.withColumns({"reason": reason, "column_name": column}).drop("_bad", "_long")


def typed_columns(fields: list[FieldPath]) -> list[Column]:
    return [F.col(f"_f_{f.col.name}.value").alias(f.col.name) for f in fields]


# -- log lines ---------------------------------------------------------------------------


def parse_log_lines(lines: DataFrame, paths: list[tuple[str, str]]) -> DataFrame:
    """Parsed log lines: ``file_path``, ``line_no``, ``line`` plus conversion columns."""
    return parse_records(lines, "line", by_paths(STAGING_EVENTS, paths))


# -- song bodies -------------------------------------------------------------------------


def parse_song_bodies(bodies: DataFrame) -> DataFrame:
    return parse_records(bodies, "body", by_name(STAGING_SONGS))


# -- raw files ------------------------------------------------------------------------------


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw log files under ``root`` at any depth as (file_path, line_no, line).

    Files are read line by line in ordinary splits, so one huge file is spread over many
    tasks. Line numbers come from each split's start offset: lines are counted per
    (file, split), the counts are turned into per-file offsets over one row per split,
    and each line adds its position inside its split.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(root)
    tagged = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("line"),
    )
    tagged = materialize(tagged, "raw-lines")
    blocks = tagged.groupBy("file_path", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("mid").alias("first_mid")
    )
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    lines = tagged.join(blocks.select("file_path", "block", "offset", "first_mid"), ["file_path", "block"])
    line_no = F.col("offset") + (F.col("mid") - F.col("first_mid")) + 1
    return lines.select("file_path", line_no.cast("bigint").alias("line_no"), "line")


def read_song_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw song files under ``root`` at any depth as (file_path, body)."""
    files = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))
