"""A folder of Parquet tables with the star's layout choices.

* ``plain``: files as the plan produced them.
* ``sorted``: range-partitioned and sorted on the table's sort key, so Parquet min/max
  statistics let range filters skip files and row groups.
* ``bucketed``: hash-bucketed and sorted on the bucket key; two tables bucketed alike
  join without an exchange. Bucketing needs a catalog table, so these are registered in a
  database whose location is inside the warehouse folder.

Appending never removes rows; overwriting replaces a table's files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.tables import ALL_TABLES, TableSpec


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        digest = hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self.database = f"playmart_{digest}"
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- catalog-backed tables (bucketing) ---------------------------------------------
    def _ensure_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'"
        )

    def table_name(self, name: str) -> str:
        return f"{self.database}.`{name}`"

    def _folder(self, path: str):
        """The Hadoop file system of ``path`` and ``path`` in its terms."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    # -- writes -------------------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        spec: TableSpec,
        mode: str = "overwrite",
        layout: str = "plain",
        buckets: int | None = None,
        name: str | None = None,
    ) -> None:
        name = name or spec.name
        self._note_new(name)
        df = df.select(*[F.col(c).cast(spec.col(c).dtype).alias(c) for c in spec.names])
        if layout == "bucketed":
            key = spec.bucket_key
            if key is None or not buckets:
                raise ValueError(f"{name} has no bucket key or bucket count")
            self._ensure_database()
            (
                df.repartition(buckets, key)
                .write.mode(mode)
                .bucketBy(buckets, key)
                .sortBy(key)
                .option("path", self.path(name))
                .saveAsTable(self.table_name(name))
            )
            return
        if layout == "sorted" and spec.sort_key:
            key = F.col(spec.sort_key).asc_nulls_first()
            df = df.repartitionByRange(key).sortWithinPartitions(key)
        df.write.mode(mode).parquet(self.path(name))

    def replace(self, df: DataFrame, name: str) -> None:
        """Store ``df``, which must not read the table itself, as all rows of a table."""
        self._note_new(name)
        df.write.mode("overwrite").parquet(self.path(name))

    def move(self, source: str, name: str) -> None:
        """Put the files of table ``source`` in the place of table ``name``; ``source`` is gone or empty then.

        Files of another run aren't deleted: there the rows are copied.
        """
        if {source, name} <= self._made:
            fs, folder = self._folder(self.path(name))
            fs.delete(self._folder(f"{self.path(name)}/_SUCCESS")[1], False)  # first, so that a stop leaves no part as a whole
            fs.delete(folder, True)
            if not fs.rename(self._folder(self.path(source))[1], folder):
                raise OSError(f"{self.path(source)} can't be moved to {self.path(name)}")
            self._made.discard(source)
        else:
            self.replace(self.read(source), name)
            self.replace(self.read(name).limit(0), source)

    def write_part(self, df: DataFrame, name: str, load_id: str) -> None:
        """Store ``df`` as the rows of one load in a table that loads fill part by part."""
        self._note_new(name)
        df.write.mode("overwrite").parquet(f"{self.path(name)}/load_id={load_id}")

    # -- creating and dropping ------------------------------------------------------------
    def _note_new(self, name: str) -> None:
        if not self._has_folder(name):
            self._made.add(name)

    def create(self, spec: TableSpec, name: str | None = None) -> None:
        """Create an empty typed table; one that exists keeps its rows."""
        name = name or spec.name
        if not self.exists(name):
            self.write(self.spark.createDataFrame([], spec.schema), spec, name=name)

    def drop(self, name: str) -> None:
        """Remove a table with its files and its catalog entry; a missing one is no error.

        Only files that this object wrote into a new folder are deleted. A table left by
        another run is refused before anything changes, so its owner decides.
        """
        if self._has_folder(name) and name not in self._made:
            raise PermissionError(f"{self.path(name)} was written by another run; remove it there")
        if self._has_database():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(name)}")
        if name in self._made:
            fs, folder = self._folder(self.path(name))
            fs.delete(folder, True)
            self._made.discard(name)

    def reset(self, specs: tuple[TableSpec, ...] = ALL_TABLES) -> None:
        """Drop every table, then create it empty."""
        for spec in specs:
            self.drop(spec.name)
            self.create(spec)

    # -- reads --------------------------------------------------------------------------
    def _has_folder(self, name: str) -> bool:
        fs, folder = self._folder(self.path(name))
        return bool(fs.exists(folder))

    def _has_database(self) -> bool:
        return self.spark.catalog.databaseExists(self.database)

    def exists(self, name: str) -> bool:
        """Whether the table has files or a catalog entry."""
        listed = self._has_database() and self.spark.catalog.tableExists(self.table_name(name))
        return listed or self._has_folder(name)

    def complete(self, name: str) -> bool:
        """Whether the last write of the table ran to its end."""
        fs, marker = self._folder(f"{self.path(name)}/_SUCCESS")
        return bool(fs.exists(marker))

    def read(self, name: str, bucketed: bool = False) -> DataFrame:
        if bucketed:
            return self.spark.table(self.table_name(name))
        return self.spark.read.parquet(self.path(name))

    def count(self, name: str) -> int:
        return self.read(name).count()

    def register_views(self, names: list[str] | None = None) -> list[str]:
        """Expose stored tables as session temp views, so plain SQL can query the star.

        For example ``spark.sql("SELECT level, month(start_time), count(*) FROM songplays GROUP BY ALL")``.
        """
        names = names or [s.name for s in ALL_TABLES if self.exists(s.name)]
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names
