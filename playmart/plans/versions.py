"""Publishing several tables together, so that readers never see parts of two builds.

Every build writes its tables into a folder of its own. When all are complete, a small file with
the next version number names that folder: this one step makes the build visible. A reader looks
the newest version up once and takes all tables from its folder, which never changes again.

Nothing is ever overwritten or deleted. A build that stops leaves a folder that no version names,
and a reset is a new version with empty tables, so it works whoever filled the warehouse before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.warehouse import Warehouse
from playmart.tables import STAR_TABLES, TableSpec


class Unpublishable(RuntimeError):
    """A build lacks tables, or another one took its version number."""


@dataclass(frozen=True)
class Version:
    """One published build; ``tables`` is to be read only."""

    number: int
    tables: Warehouse

    def read(self, name: str) -> DataFrame:
        return self.tables.read(name)


class VersionedWarehouse:
    """The versions of a set of tables under ``root``, which is shared by all sessions."""

    def __init__(self, spark: SparkSession, root: str, specs: tuple[TableSpec, ...] = STAR_TABLES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = specs

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/published/{name}")

    def _files(self):
        return self._path("x").getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """The numbers of all published versions, oldest first."""
        files, folder = self._files(), self._path("x").getParent()
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return sorted(int(name) for name in names if name.isdecimal())

    def open(self, number: int | None = None) -> Version:
        """A published version, by default the newest; all its tables stem from one build."""
        if number is None:
            known = self.versions()
            if not known:
                raise LookupError(f"nothing is published in {self.root}")
            number = known[-1]
        file = self._files().open(self._path(str(number)))
        try:
            build = file.readUTF()
        finally:
            file.close()
        return Version(number, Warehouse(self.spark, f"{self.root}/builds/{build}"))

    def new_build(self) -> Warehouse:
        """An empty folder for the tables of the next version; nobody sees it before ``publish``."""
        return Warehouse(self.spark, f"{self.root}/builds/{uuid.uuid4().hex}")

    def publish(self, build: Warehouse) -> Version:
        """Makes a finished build the newest version.

        Raises ``Unpublishable``, and changes nothing, if a table isn't completely written or if
        another build is published at the same moment.
        """
        missing = [s.name for s in self.specs if not build.complete(s.name)]
        if missing:
            raise Unpublishable(f"not completely written: {', '.join(missing)}")
        number = max(self.versions(), default=0) + 1
        files, draft, final = self._files(), self._path(f"draft-{uuid.uuid4().hex}"), self._path(str(number))
        out = files.create(draft, False)
        out.writeUTF(build.root.rsplit("/", 1)[1])
        out.close()
        if files.exists(final) or not files.rename(draft, final):
            files.delete(draft, False)
            raise Unpublishable(f"version {number} was taken by another build")
        return Version(number, build)

    def build(self, fill: Callable[[Warehouse], object]) -> Version:
        """Publishes the tables that ``fill`` writes; if it fails, the published version stays."""
        build = self.new_build()
        fill(build)
        return self.publish(build)

    def reset(self) -> Version:
        """Publishes all tables empty. Earlier versions stay for those who still read them."""

        def empty(build: Warehouse) -> None:
            for spec in self.specs:
                build.create(spec)

        return self.build(empty)
