"""Reports over the raw drops: file inventory, previews, inferred keys and value checks."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.timefns import file_day
from playmart.runtime import materialize
from playmart.sources import json_drops as J
from playmart.tables import STAGING_EVENTS, STAGING_SONGS

JSON_TYPES = {str: "string", int: "integer", float: "number", bool: "boolean", dict: "object", list: "array"}


def list_source_files(log_lines: DataFrame, song_bodies: DataFrame) -> DataFrame:
    logs = log_lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    ).select("file_path", F.lit("log").alias("kind"), "lines", "bytes", file_day("file_path").alias("file_day"))
    songs = song_bodies.select(
        "file_path",
        F.lit("song").alias("kind"),
        F.lit(1).cast("bigint").alias("lines"),
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("bytes"),
        F.lit(None).cast("date").alias("file_day"),
    )
    return logs.unionByName(songs)


def preview_log_dataset(log_lines: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` parseable lines in file order; a bounded top-n, never a full sort."""
    obj = J.one_object(F.col("line"))
    rows = log_lines.where(~J.is_blank(F.col("line"))).withColumn("_obj", obj).where(F.col("_obj").isNotNull())
    first = rows.orderBy("file_path", "line_no").limit(n)
    return first.select(
        "file_path",
        "line_no",
        *[_as_written(f"$['{k}']").alias(k) for k in ("page", "userId", "song", "ts")],
    )


def _as_written(path: str) -> F.Column:
    value = F.try_variant_get("_obj", path, "variant")
    return J.number_as_written(F.col("line"), path, F.try_variant_get("_obj", path, "string"), F.schema_of_variant(value))


def _json_type(v: F.Column, key: F.Column, line: F.Column) -> F.Column:
    """JSON type of a Variant value. Plain integers parse to integer kinds; numbers with a
    fraction or an exponent parse to DECIMAL (even ``1.5E3``, scale 0) or DOUBLE. Integers
    beyond 64 bits do so too, and are told apart by their source text."""
    kind = F.schema_of_variant(v)
    digits_only = F.regexp_like(line, F.concat(F.lit(r'"\Q'), key, F.lit(r'\E"\s*:\s*-?[0-9]{19,}\s*[,}]')))
    return (
        F.when(kind == "VOID", F.lit(None))
        .when(kind == "STRING", "string")
        .when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), "integer")
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.when(digits_only, "integer").otherwise("number"))
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
    )


def infer_json_schema(log_lines: DataFrame, log_paths: DataFrame) -> DataFrame:
    with J.last_key_counts(log_lines.sparkSession):
        objs = log_lines.where(~J.is_blank(F.col("line"))).select("line", J.one_object(F.col("line")).alias("o"))
    objs = objs.where(F.col("o").isNotNull())
    kv = objs.select("line", F.explode(F.try_variant_get("o", "$", "map<string,variant>")).alias("key", "v"))
    kv = kv.withColumn("t", _json_type(F.col("v"), F.col("key"), F.col("line")))
    out = kv.groupBy("key").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("t").isNull()).alias("nulls"),
        F.array_sort(F.collect_set("t")).alias("types"),
    )
    declared = log_paths.select(F.col("column_name").alias("key"), F.lit(True).alias("declared"))
    return out.join(F.broadcast(declared), "key", "left").select(
        "key", "present", "nulls", "types", F.coalesce("declared", F.lit(False)).alias("declared")
    )


def _fields_of(line: str) -> set[tuple[str, str]]:
    """The paths and value types in a line that is exactly one JSON object; none for any other line."""

    def no_json(name: str) -> None:
        raise ValueError(name)

    try:
        record = json.loads(line, parse_constant=no_json, parse_int=lambda _: 0)
    except (ValueError, RecursionError):
        return set()
    found, waiting = set(), [(None, record)] if isinstance(record, dict) else []
    while waiting:
        path, value = waiting.pop()
        if path is not None:
            found.add((path, "null" if value is None else JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(key if path is None else f"{path}.{key}", v) for key, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", v) for v in value]
    return found


def field_changes_by_day(log_lines: DataFrame) -> DataFrame:
    """``path, type, first_day, last_day, days, lines, change, lost`` of every field in the raw log.

    Nested keys are joined by dots, and ``[]`` stands for an array's elements. A field or type is new
    if it first comes after the first day (a type: after its field), and lost if it doesn't come on the
    last. Of a key repeated in an object the last value counts. Days without a readable line don't count.
    """

    @F.pandas_udf("array<struct<path string, type string>>")
    def fields(lines: pd.Series) -> pd.Series:
        return pd.Series([[{"path": p, "type": t} for p, t in sorted(_fields_of(line or ""))] or None for line in lines], dtype=object)

    # A line without any field may still be an object: {} makes its day count.
    rows = log_lines.select(file_day("file_path").alias("day"), "line")
    empty = F.regexp_like("line", F.lit(r"\A\s*\{\s*\}\s*\z"))
    seen = rows.select("day", F.explode_outer(fields("line")).alias("f"), empty.alias("empty")).where("f is not null or empty")
    per_day = materialize(seen.groupBy("f.path", "f.type", "day").agg(F.count(F.lit(1)).alias("lines")), "fields-by-day")
    ends = per_day.agg(F.min("day").alias("first_of_all"), F.max("day").alias("last_of_all"))
    types = per_day.where("path is not null").groupBy("path", "type").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"), F.sum("lines").alias("lines")
    )
    came = F.min("first_day").over(Window.partitionBy("path"))
    change = F.when(F.col("first_day") > F.col("came"), "new_type").when(F.col("came") > F.col("first_of_all"), "new_field").otherwise("none")
    return types.withColumn("came", came).join(F.broadcast(ends)).select(
        "path", "type", "first_day", "last_day", "days", "lines", change.alias("change"), (F.col("last_day") < F.col("last_of_all")).alias("lost")
    )


def _unpivot(agg: DataFrame, names: list[str], measures: list[str], extra: dict[str, str] | None = None) -> DataFrame:
    parts = ", ".join(
        f"'{n}', " + ", ".join(f"`{n}__{m}`" for m in measures) for n in names
    )
    cols = ", ".join(["column_name", *measures])
    sel = [F.expr(f"stack({len(names)}, {parts}) as ({cols})")]
    if extra:
        sel = [F.lit(v).alias(k) for k, v in extra.items()] + sel
    return agg.select(*sel)


def coerce_types_report(log_lines: DataFrame, paths: list[tuple[str, str]]) -> DataFrame:
    parsed = J.parse_log_lines(log_lines, paths).where(F.col("_obj").isNotNull())
    names = [name for name, _ in paths]
    aggs = []
    for n in names:
        f = F.col(f"_f_{n}")
        aggs += [
            F.count_if(f["present"]).alias(f"{n}__present"),
            F.count_if(f["status"] == J.BAD).alias(f"{n}__bad_values"),
            F.count_if(f["empty"]).alias(f"{n}__empty_as_null"),
        ]
    return _unpivot(parsed.agg(*aggs), names, ["present", "bad_values", "empty_as_null"])


def _limits(parsed: DataFrame, spec, names: list[str]) -> DataFrame:
    limited = [n for n in names if spec.col(n).is_decimal or (spec.col(n).is_text and spec.col(n).max_bytes)]
    aggs = []
    for n in limited:
        f = F.col(f"_f_{n}")
        aggs.append(F.count_if(f["status"] == J.LONG).alias(f"{n}__violations"))
        size = F.max(F.octet_length(f["value"])) if spec.col(n).is_text else F.lit(None)
        aggs.append(size.cast("int").alias(f"{n}__max_bytes"))
    return _unpivot(parsed.agg(*aggs), limited, ["violations", "max_bytes"], {"table_name": spec.name})


def check_size_limits(log_lines: DataFrame, paths: list[tuple[str, str]], song_bodies: DataFrame) -> DataFrame:
    logs = J.parse_log_lines(log_lines, paths).where(F.col("_obj").isNotNull())
    songs = J.parse_song_bodies(song_bodies).where(F.col("_obj").isNotNull())
    song_names = [c.name for c in STAGING_SONGS.loaded_columns]
    return _limits(logs, STAGING_EVENTS, [n for n, _ in paths]).unionByName(
        _limits(songs, STAGING_SONGS, song_names)
    )




def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Rejected records counted by the day in the file name, reason and failing column."""
    return rejected.groupBy(file_day("file_path").alias("file_day"), "reason", "column_name").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("file_path").alias("files")
    )
