"""Tables stored day by day, of which single days can be replaced.

Each day's rows lie in a folder of their own, and a published list says which folder holds which
day. Replacing days writes new folders and then publishes a new list, so the other days aren't
touched, readers see all replaced days at once, and a run that stops changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.timefns import file_day, millis_to_date
from playmart.operators import star
from playmart.plans import staging
from playmart.plans.versions import VersionedWarehouse
from playmart.plans.warehouse import Warehouse
from playmart.runtime import materialize, release
from playmart.tables import Col, TableSpec

PARTS = TableSpec("parts", (Col("table_name", "string"), Col("day", "date"), Col("path", "string")))
#: Tasks, and so files, over which a day's rows are spread.
FILES_PER_DAY = 4


class DayStore:
    """Tables with a ``day`` column; ``schemas`` tells their columns by table name."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.versions = VersionedWarehouse(spark, self.root, (PARTS,))

    def parts(self) -> list[tuple[str, dt.date, str]]:
        """Table, day and folder of all that is published: a row per table and day."""
        if not self.versions.versions():
            return []
        return [tuple(r) for r in self.versions.open().read("parts").collect()]

    def read(self, name: str, days: set[dt.date] | None = None) -> DataFrame:
        """The published rows of a table, of all days or of ``days`` only."""
        paths = [path for table, day, path in self.parts() if table == name and (days is None or day in days)]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def replace(self, changes: dict[str, tuple[set[dt.date], DataFrame]]) -> None:
        """Gives each table new rows for the named days, all at once. Days without new rows end up empty."""
        kept = [p for p in self.parts() if p[0] not in changes or p[1] not in changes[p[0]][0]]
        for name, (days, rows) in changes.items():
            folder = f"{self.root}/days/{name}-{uuid.uuid4().hex}"
            columns = self.schemas[name].names
            spread = F.pmod(F.xxhash64(*columns), F.lit(FILES_PER_DAY))
            rows.select(*columns, F.col("day").alias("of_day")).repartition("of_day", spread).write.partitionBy("of_day").parquet(folder)
            files = self.versions.new_build()._folder(folder)
            for status in files[0].listStatus(files[1]):
                key, _, day = status.getPath().getName().partition("=")
                if key == "of_day":
                    if dt.date.fromisoformat(day) not in days:
                        raise ValueError(f"{name} has rows of {day}, which isn't to be replaced")
                    kept.append((name, dt.date.fromisoformat(day), f"{folder}/of_day={day}"))
        listed = self.spark.createDataFrame(kept, PARTS.schema)
        self.versions.build(lambda build: build.write(listed.coalesce(1), PARTS))


def days_of(rows: DataFrame) -> set[dt.date]:
    return {r[0] for r in rows.select("day").distinct().collect()}


def _per_day(name: str, removed: DataFrame, added: DataFrame) -> DataFrame:
    both = removed.select("day", F.lit(1).alias("r"), F.lit(0).alias("a")).unionByName(added.select("day", F.lit(0).alias("r"), F.lit(1).alias("a")))
    return both.groupBy("day").agg(F.sum("r").alias("removed"), F.sum("a").alias("added")).select(F.lit(name).alias("table_name"), "day", "removed", "added")


def with_play_day(fact: DataFrame) -> DataFrame:
    return fact.withColumn("day", F.to_date("start_time"))


def replace_log_days(store: DayStore, days: set[dt.date], delivered: DataFrame, catalog: DataFrame) -> DataFrame:
    """Puts ``delivered`` log rows in the place of ``days`` and brings the song-play fact in line.

    Returns ``table_name, day, removed, added`` for each day that lost or gained rows. Only days with
    plays in the rows that left or came can have other facts. Of these, facts that stay keep their key,
    new ones get keys above all others.
    """
    old = store.read("listen_log", days)
    touched = old.select("page", "ts").unionByName(delivered.select("page", "ts")).where(F.col("page") == star.PLAY_PAGE)
    play_days = days_of(touched.where("ts is not null").select(millis_to_date("ts").alias("day")))
    rest = {day for name, day, _ in store.parts() if name == "listen_log"} - days
    log = store.read("listen_log", rest).unionByName(delivered).where(millis_to_date("ts").isin(sorted(play_days)))
    facts = store.read("songplays", play_days)
    # A fact row is distinct, so one that is there before and after has two copies here.
    marked = with_play_day(star.songplay_rows(log, catalog)).withColumn("songplay_id", F.lit(None).cast("long")).withColumn("new", F.lit(1))
    both = marked.unionByName(facts.withColumn("new", F.lit(0))).groupBy(*star.FACT_COLUMNS, "day").agg(
        F.max("songplay_id").alias("songplay_id"), F.max("new").alias("is_new"), F.min("new").alias("only_new")
    )
    both = materialize(both, "replaced-facts")
    gone, came = both.where("is_new = 0"), both.where("only_new = 1")
    top = store.read("songplays").agg(F.coalesce(F.max("songplay_id"), F.lit(-1))).first()[0]
    keyed = star.with_fact_keys(came.select(*star.FACT_COLUMNS), top + 1)
    changed = days_of(gone.select("day").unionByName(came.select("day")))
    stay = both.where((F.col("is_new") == 1) & (F.col("only_new") == 0) & F.col("day").isin(sorted(changed)))
    columns = store.schemas["songplays"].names
    report = materialize(_per_day("listen_log", old, delivered).unionByName(_per_day("songplays", gone, came)), "replaced-days")
    store.replace({
        "listen_log": (days, delivered),
        "songplays": (changed, stay.select(*columns).unionByName(with_play_day(keyed).select(*columns))),
    })
    release(keyed)
    release(both)
    return report


def take_delivery(
    wh: Warehouse, store: DayStore, lines: DataFrame, paths: list[tuple[str, str]], catalog: DataFrame
) -> DataFrame:
    """Replaces each day that the raw log ``lines`` have a file for; rejected lines go to a quarantine.

    Lines that the loader or the star's required columns reject are not taken. Returns what
    ``replace_log_days`` does.
    """
    log, _ = staging.without_star_breaking(staging.stage_log(lines, paths, None), staging.no_songs(catalog), catalog)
    log.rejected.write.mode("append").parquet(wh.path("quarantine_log"))
    accepted = log.rows.withColumn("src_file", F.col("file_path")).withColumn("day", file_day("file_path"))
    accepted = materialize(accepted.select(*store.schemas["listen_log"].names), "delivered-days")
    days = days_of(lines.select(file_day("file_path").alias("day")))
    report = replace_log_days(store, days, accepted, catalog)
    release(accepted)
    return report
