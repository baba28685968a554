"""NOT NULL and size checks, computed as one aggregate pass per table.

Parquet tables do not enforce NOT NULL or text lengths, so writes are guarded here:
the violation report is a small DataFrame (one row per checked column), and
``enforce`` raises before anything is published when any count is non-zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.tables import TableSpec


class ConstraintViolation(RuntimeError):
    """A write was refused because rows break declared constraints."""

    def __init__(self, message: str, report: list[tuple]):
        super().__init__(message)
        self.report = report


def _unpivot(agg: DataFrame, table: str, columns: list[str], value: str) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, {value})"),
    )


def null_violations(df: DataFrame, spec: TableSpec, table: str | None = None) -> DataFrame:
    """Rows with NULL in each required column: (table_name, column_name, violations)."""
    cols = spec.required
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot(agg, table or spec.name, cols, "violations")


def required_report(frames: dict[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    """NOT NULL report over several tables; one row per (table, required column)."""
    parts = [null_violations(df, spec, name) for name, (df, spec) in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def enforce(report: DataFrame, what: str = "write") -> None:
    """Raise ``ConstraintViolation`` when the report holds a non-zero count."""
    bad = [tuple(r) for r in report.where(F.col("violations") > 0).collect()]
    if bad:
        detail = ", ".join(f"{t}.{c}: {n}" for t, c, n in bad)
        raise ConstraintViolation(f"{what} refused, NOT NULL violations: {detail}", bad)


def size_overflow(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Over-long text per limited column of ``spec``: (table_name, column_name, violations)."""
    cols = [c for c in spec.columns if c.is_text and c.max_bytes and c.name in df.columns]
    agg = df.agg(
        *[F.count_if(F.octet_length(c.name) > c.max_bytes).alias(c.name) for c in cols]
    )
    return _unpivot(agg, spec.name, [c.name for c in cols], "violations")
