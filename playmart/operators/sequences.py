"""Ordered per-key logic that survives a hot key.

A window partitioned by user puts all of a user's rows in one task; with one user holding
a large share of the log that task never finishes. These operators first work inside
(key, time bucket) groups, then stitch bucket boundaries with a per-key window over a
one-row-per-bucket summary, whose size is bounded by the number of buckets, not by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000  # one hour of events per window partition


def _bucket(ts: str, bucket_ms: int) -> F.Column:
    return F.floor(F.col(ts) / F.lit(bucket_ms)).cast("bigint")


def number_runs(
    df: DataFrame,
    key: str,
    ts: str,
    starts_run,
    order: list[str] | None = None,
    out: str = "run_no",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Number consecutive runs per ``key`` (1, 2, ...) in ``ts`` order.

    ``starts_run(prev, cur)`` gets two dicts of columns (the previous row's and this
    row's, ``prev`` values NULL at a key's first row) and returns a boolean Column that is
    true where a new run starts; it must hold whenever ``prev`` is NULL. The previous row
    of a bucket's first row is the last row of the key's previous non-empty bucket.
    """
    order = order or [ts]
    carried = [c for c in df.columns if c != key]
    b = "_pm_bucket"
    rows = df.withColumn(b, _bucket(ts, bucket_ms))
    w = Window.partitionBy(key, b).orderBy(*order)
    # One sequence number per row fixes the order of ties once; everything after uses it.
    rows = rows.withColumn("_pm_seq", F.row_number().over(w))
    ws_seq = Window.partitionBy(key, b).orderBy("_pm_seq")
    prev = {c: F.lag(c).over(ws_seq) for c in carried}
    cur = {c: F.col(c) for c in carried}
    rows = rows.withColumn("_pm_start", starts_run(prev, cur))
    # Per bucket: its first and last row, and the run starts after its first row.
    values = F.struct(*[F.col(c).alias(f"_v_{c}") for c in carried])
    summary = rows.groupBy(key, b).agg(
        F.min(F.struct(F.col("_pm_seq"), values.alias("v"))).alias("_pm_head"),
        F.max(F.struct(F.col("_pm_seq"), values.alias("v"))).alias("_pm_tail"),
        F.count_if(F.col("_pm_start") & (F.col("_pm_seq") > 1)).alias("_pm_inner"),
    )
    ws = Window.partitionBy(key).orderBy(b)
    prev_tail = F.lag("_pm_tail").over(ws)
    prev_vals = {c: prev_tail["v"][f"_v_{c}"] for c in carried}
    head_vals = {c: F.col("_pm_head")["v"][f"_v_{c}"] for c in carried}
    summary = summary.withColumn("_pm_head_starts", starts_run(prev_vals, head_vals))
    summary = summary.withColumn(
        "_pm_total", F.col("_pm_inner") + F.col("_pm_head_starts").cast("bigint")
    )
    summary = summary.withColumn(
        "_pm_offset",
        F.coalesce(F.sum("_pm_total").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(key, b, "_pm_head_starts", "_pm_offset")
    joined = rows.join(summary, [key, b])
    is_start = F.when(F.col("_pm_seq") == 1, F.col("_pm_head_starts")).otherwise(F.col("_pm_start"))
    running = F.sum(is_start.cast("bigint")).over(
        ws_seq.rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined.withColumn(out, (F.col("_pm_offset") + running).cast("int")).drop(
        b, "_pm_seq", "_pm_start", "_pm_head_starts", "_pm_offset"
    )


def gap_sessions(df: DataFrame, key: str, ts: str, gap_ms: int, out: str = "session_no",
                 bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Sessions per key: a new one starts where ``ts`` jumps by more than ``gap_ms``."""

    def starts(prev, cur):
        return prev[ts].isNull() | ((cur[ts] - prev[ts]) > gap_ms)

    return number_runs(df, key, ts, starts, out=out, bucket_ms=bucket_ms)


def gap_pieces(
    df: DataFrame, keys: list[str], ts: str, gap_ms: int, parts: list[str], aggs: list[F.Column]
) -> DataFrame:
    """Sums per key, ``parts`` and time slot of one gap's length, with ``first_ms`` and ``last_ms``.

    Two rows of one slot are never more than ``gap_ms`` apart, so a slot is never split
    between gap sessions and no window over single rows is needed.
    """
    slot = F.floor(F.col(ts) / F.lit(max(gap_ms, 1))).alias("slot")
    return df.groupBy(*keys, slot, *parts).agg(F.min(ts).alias("first_ms"), F.max(ts).alias("last_ms"), *aggs)


def number_gap_sessions(pieces: DataFrame, keys: list[str], gap_ms: int, out: str) -> DataFrame:
    """Number the gap session (1, 2, ...) of each row of ``gap_pieces`` per key.

    The window is over slots, whose number per key is bounded by the time covered.
    """
    in_time = Window.partitionBy(*keys).orderBy("slot", "first_ms", "last_ms")
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    quiet = F.col("first_ms") - F.max("last_ms").over(before)
    starts = F.coalesce(quiet > gap_ms, F.lit(True)).cast("int")
    return pieces.withColumn("_starts", starts).withColumn(
        out, F.sum("_starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    ).drop("_starts")


def next_value_after(
    probes: DataFrame,
    values: DataFrame,
    key: str,
    ts: str,
    value: str,
    out: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """For each probe row, ``value`` of the key's first ``values`` row with a greater ``ts``.

    An as-of lookup without pairing rows: probes and values are interleaved in one
    ordered stream per (key, bucket); probes that find nothing in their bucket take the
    first value of the key's next bucket that has one, via a per-key window over buckets.
    Among values sharing the earliest later ``ts``, the smallest is taken. Both windows run
    backwards in time, so they add up as they go; keys without probes are left out first.
    """
    b = "_pm_bucket"
    probe_cols = probes.columns
    p = probes.withColumn("_pm_val", F.lit(None).cast(values.schema[value].dataType)).withColumn("_pm_probe", F.lit(True))
    v = (
        values.where(F.col(value).isNotNull())
        .select(key, ts, F.col(value).alias("_pm_val"))
        .withColumn("_pm_probe", F.lit(False))
        .join(probes.select(key).distinct(), key, "left_semi")
    )
    for c in probe_cols:
        if c not in (key, ts):
            v = v.withColumn(c, F.lit(None).cast(probes.schema[c].dataType))
    u = p.unionByName(v).withColumn(b, _bucket(ts, bucket_ms))
    w_ts = Window.partitionBy(key, b).orderBy(F.col(ts).desc()).rangeBetween(Window.unboundedPreceding, -1)
    u = u.withColumn(
        "_pm_in_bucket",
        F.min(F.when(~F.col("_pm_probe"), F.struct(F.col(ts), F.col("_pm_val")))).over(w_ts),
    )
    heads = (
        u.where(~F.col("_pm_probe"))
        .groupBy(key, b)
        .agg(F.min(F.struct(F.col(ts), F.col("_pm_val"))).alias("_pm_head"))
    )
    buckets = u.select(key, b).distinct().join(heads, [key, b], "left")
    wb = Window.partitionBy(key).orderBy(F.col(b).desc()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_pm_next_bucket", F.last(F.col("_pm_head"), ignorenulls=True).over(wb))
    found = (
        u.where(F.col("_pm_probe"))
        .join(buckets.select(key, b, "_pm_next_bucket"), [key, b])
        .withColumn(
            out,
            F.coalesce(F.col("_pm_in_bucket")["_pm_val"], F.col("_pm_next_bucket")["_pm_val"]),
        )
    )
    return found.select(*probe_cols, out)


def with_next(
    df: DataFrame,
    keys: list[str],
    ts: str,
    order: list,
    cols: list[str],
    prefix: str = "next_",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add the following row's ``cols`` (NULL after a key's last row) in ``order``.

    ``order`` must start with ``ts`` ascending, so that every row of a later time bucket
    follows every row of an earlier one. Rows are windowed per (keys, bucket); a bucket's
    last row takes the first row of the key's next non-empty bucket.
    """
    b = "_pm_bucket"
    rows = df.withColumn(b, _bucket(ts, bucket_ms))
    w = Window.partitionBy(*keys, b).orderBy(*order)
    rows = rows.withColumn("_pm_seq", F.row_number().over(w)).withColumn(
        "_pm_last", F.lead("_pm_seq").over(w).isNull()
    )
    rows = rows.withColumns({f"{prefix}{c}": F.lead(c).over(w) for c in cols})
    heads = rows.where(F.col("_pm_seq") == 1).select(
        *keys, b, F.struct(*[F.col(c) for c in cols]).alias("_pm_head")
    )
    wb = Window.partitionBy(*keys).orderBy(b)
    heads = heads.withColumn("_pm_next_head", F.lead("_pm_head").over(wb)).drop("_pm_head")
    out = rows.join(heads, [*keys, b], "left")
    return out.withColumns(
        {
            f"{prefix}{c}": F.when(F.col("_pm_last"), F.col("_pm_next_head")[c]).otherwise(F.col(f"{prefix}{c}"))
            for c in cols
        }
    ).drop(b, "_pm_seq", "_pm_last", "_pm_next_head")


def with_last_before(
    df: DataFrame,
    keys: list[str],
    ts: str,
    order: list,
    value,
    out: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add the latest non-NULL ``value`` strictly before each row in ``order``, per keys.

    ``order`` must start with ``ts`` ascending. Inside a (keys, bucket) window the value
    comes from the preceding rows; otherwise from the last value of the key's earlier
    buckets, found with a per-key window over one summary row per bucket.
    """
    b = "_pm_bucket"
    rows = df.withColumn(b, _bucket(ts, bucket_ms)).withColumn("_pm_v", value)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    rows = rows.withColumn("_pm_seq", F.row_number().over(w)).withColumn(
        "_pm_in", F.last("_pm_v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    tails = rows.where(F.col("_pm_v").isNotNull()).groupBy(*keys, b).agg(
        F.max_by("_pm_v", "_pm_seq").alias("_pm_tail")
    )
    buckets = rows.select(*keys, b).distinct().join(tails, [*keys, b], "left")
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_pm_before", F.last("_pm_tail", ignorenulls=True).over(wb)).drop("_pm_tail")
    joined = rows.join(buckets, [*keys, b], "left")
    return joined.withColumn(out, F.coalesce("_pm_in", "_pm_before")).drop(
        b, "_pm_v", "_pm_seq", "_pm_in", "_pm_before"
    )


def run_aggregates(
    df: DataFrame,
    key: str,
    ts: str,
    starts_run,
    aggs: list[tuple[str, F.Column, str]],
    order: list[str] | None = None,
    out: str = "run_no",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """One row per run of consecutive rows per ``key``, with merged aggregates.

    ``starts_run(prev, cur)`` is as in ``number_runs``. ``aggs`` holds (name, per-run
    aggregate, merge) with merge one of ``sum``, ``min``, ``max`` or ``set`` (an array of
    distinct values). Runs are first found and aggregated inside each (key, bucket);
    consecutive bucket runs are then stitched with a per-key window over runs, which are
    far fewer than rows. Rows are windowed once and never joined back.
    """
    order = order or [ts]
    carried = [c for c in df.columns if c != key]
    b = "_pm_bucket"
    rows = df.withColumn(b, _bucket(ts, bucket_ms))
    w = Window.partitionBy(key, b).orderBy(*order)
    rows = rows.withColumn("_pm_seq", F.row_number().over(w))
    ws_seq = Window.partitionBy(key, b).orderBy("_pm_seq")
    prev = {c: F.lag(c).over(ws_seq) for c in carried}
    cur = {c: F.col(c) for c in carried}
    starts = (F.col("_pm_seq") == 1) | starts_run(prev, cur)
    rows = rows.withColumn("_pm_local", F.sum(starts.cast("int")).over(ws_seq.rowsBetween(Window.unboundedPreceding, 0)))
    values = F.struct(*[F.col(c).alias(c) for c in carried])
    partial = {
        "sum": lambda c: F.sum(c), "min": lambda c: F.min(c), "max": lambda c: F.max(c),
        "set": lambda c: F.collect_set(c),
    }
    runs = rows.groupBy(key, b, "_pm_local").agg(
        F.min(F.struct(F.col("_pm_seq"), values.alias("v"))).alias("_pm_head"),
        F.max(F.struct(F.col("_pm_seq"), values.alias("v"))).alias("_pm_tail"),
        *[partial[m](col).alias(name) for name, col, m in aggs],
    )
    wr = Window.partitionBy(key).orderBy(b, "_pm_local")
    prev_tail = F.lag("_pm_tail").over(wr)
    prev_vals = {c: prev_tail["v"][c] for c in carried}
    head_vals = {c: F.col("_pm_head")["v"][c] for c in carried}
    new_run = (F.col("_pm_local") > 1) | prev_tail.isNull() | starts_run(prev_vals, head_vals)
    runs = runs.withColumn("_pm_new", new_run.cast("int"))
    runs = runs.withColumn(out, F.sum("_pm_new").over(wr.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    merge = {
        "sum": lambda c: F.sum(c), "min": lambda c: F.min(c), "max": lambda c: F.max(c),
        "set": lambda c: F.array_distinct(F.flatten(F.collect_list(c))),
    }
    return runs.groupBy(key, out).agg(*[merge[m](name).alias(name) for name, _, m in aggs])
