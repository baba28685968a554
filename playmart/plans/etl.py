"""Star population: build the five tables, check them all, then publish.

Parquet tables have no transactions, so every required-column check runs on all five
outputs before any of them is written. Each output is materialized once into the shared
checkpoint folder, so the check and the write read the same rows and the log is scanned
once per table, not twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators import star
from playmart.operators.checks import enforce, required_report
from playmart.plans.warehouse import Warehouse
from playmart.runtime import materialize, release, run_concurrently
from playmart.tables import STAR_TABLES

STAR_ORDER = [s.name for s in STAR_TABLES]
SPECS = {s.name: s for s in STAR_TABLES}


def next_songplay_id(wh: Warehouse) -> F.Column:
    """First free fact key: stored maximum plus one, or 0 for an empty or missing fact.

    A single scalar aggregate over the stored key column.
    """
    if not wh.exists("songplays"):
        return F.lit(0)
    stored = wh.read("songplays").agg(F.max("songplay_id").alias("m")).collect()[0]["m"]
    return F.lit(0 if stored is None else int(stored) + 1)


def build_checked_star(
    events: DataFrame, catalog: DataFrame, start_id: int | F.Column = 0
) -> dict[str, DataFrame]:
    """Build, materialize and NOT NULL-check the five tables; raise before any write."""
    frames = star.build_star_lazy(events, catalog)
    tasks = {
        name: (lambda n=name, df=df: materialize(df, f"star-{n}"))
        for name, df in frames.items() if name != "songplays"
    }
    tasks["songplays"] = lambda: star.with_fact_keys(frames["songplays"], start_id)
    frames = run_concurrently(tasks)
    enforce(required_report({n: (frames[n], SPECS[n]) for n in STAR_ORDER}), "star write")
    return frames


def publish_star(
    wh: Warehouse, frames: dict[str, DataFrame], mode: str = "overwrite", layout: str = "plain",
    buckets: int | None = None,
) -> None:
    """Store the star tables; their checked copies in the checkpoint folder are then deleted."""

    def write(name: str) -> None:
        spec = SPECS[name]
        lay = "sorted" if layout == "bucketed" and spec.bucket_key is None else layout
        wh.write(frames[name], spec, mode=mode, layout=lay, buckets=buckets)

    run_concurrently({name: (lambda n=name: write(n)) for name in STAR_ORDER})
    for frame in frames.values():
        release(frame)


def populate_star(
    wh: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    mode: str = "overwrite",
    layout: str = "plain",
    buckets: int | None = None,
) -> DataFrame:
    """Fill the star from staged rows; returns (table_name, rows) after the write.

    ``overwrite`` equals a reset followed by a load. ``append`` adds this run's rows to
    the stored ones without deduplicating across runs, and continues the fact key after
    the stored maximum.
    """
    start = next_songplay_id(wh) if mode == "append" else F.lit(0)
    frames = build_checked_star(events, catalog, start)
    publish_star(wh, frames, mode=mode, layout=layout, buckets=buckets)
    return star_counts(wh)


def star_counts(wh: Warehouse, names: list[str] | None = None) -> DataFrame:
    """(table_name, rows) of stored tables, as one small distributed union."""
    names = names or STAR_ORDER
    parts = [
        wh.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
