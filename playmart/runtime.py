"""Session-level helpers: where tables and lineage cuts are stored.

Nothing here names a machine-local folder. Stored tables go under the session's warehouse
(``playmart.warehouse.dir`` when set, else ``spark.sql.warehouse.dir``); lineage cuts go
under the cluster's ``spark.checkpoint.dir``. Both are shared storage on a real cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for stored star and staging tables."""
    root = spark.conf.get("playmart.warehouse.dir", None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts, as the cluster names it.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only when neither
    is set, as in a bare local session, it falls back to a folder in the warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder in the warehouse for one run of a job."""
    return f"{warehouse_root(spark)}/playmart/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where a plan is consumed twice (a count and a write) or where its values must
    not be recomputed differently after an executor loss. The write is a normal Parquet
    job, so a lost executor only reruns its tasks.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/playmart-{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    out = spark.read.parquet(path)
    out._stored_at = path
    return out


def reading(df: DataFrame, stored: DataFrame) -> DataFrame:
    """``df``, which reads the copy of ``stored``: releasing ``df`` releases that copy."""
    if df is not stored and "_stored_at" in stored.__dict__:
        df._stored_at = stored._stored_at
    return df


def release(df: DataFrame) -> None:
    """Delete the folder ``materialize`` wrote for ``df`` in this run, once it is unused.

    Only folders created by ``materialize`` in this process are ever removed; any other
    DataFrame is left alone.
    """
    path = df.__dict__.pop("_stored_at", None)
    if path is None:
        return
    spark = df.sparkSession
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


def run_concurrently(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions from parallel driver threads.

    Spark schedules jobs submitted from several threads side by side, so small
    independent writes share the cluster instead of queueing one after another.
    Exceptions propagate to the caller.
    """
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}
