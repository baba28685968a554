"""Reading the source tables and giving them the staging types.

``listen_log`` and ``song_catalog`` carry the JSON field names with JSON-ish types
(text user ids, double lengths). The star build works on the typed staging form, where
join keys are exact decimals and ids are integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.tables import STAGING_EVENTS, STAGING_SONGS

LOG_COLUMNS = [c.name for c in STAGING_EVENTS.loaded_columns]
SONG_COLUMNS = [c.name for c in STAGING_SONGS.columns if c.name != "src_file"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One source table stored as Parquet at ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def blank_to_null(col: str) -> F.Column:
    return F.nullif(F.col(col), F.lit(""))


def log_as_staging(log: DataFrame, *also: F.Column) -> DataFrame:
    """``listen_log`` rows with staging types, and columns ``also``; ``''`` ids become NULL.

    Text ids are cast strictly, so a non-numeric id fails the job rather than vanishing.
    Lengths and registrations become exact decimals, the form the catalog match needs.
    """
    casts = {
        "itemInSession": F.col("itemInSession").cast("int"),
        "length": F.col("length").cast("decimal(18,5)"),
        "registration": F.col("registration").cast("decimal(18,0)"),
        "sessionId": F.col("sessionId").cast("int"),
        "status": F.col("status").cast("int"),
        "ts": F.col("ts").cast("bigint"),
        "userId": blank_to_null("userId").cast("int"),
    }
    return log.select(*[casts.get(c, F.col(c)).alias(c) for c in LOG_COLUMNS], *also)


def catalog_as_staging(catalog: DataFrame) -> DataFrame:
    """``song_catalog`` rows with staging types (exact decimals, int year)."""
    return catalog.select(
        F.col("src_file"),
        F.col("num_songs").cast("int").alias("num_songs"),
        F.col("artist_id"),
        F.col("artist_latitude").cast("decimal(9,5)").alias("artist_latitude"),
        F.col("artist_longitude").cast("decimal(9,5)").alias("artist_longitude"),
        F.col("artist_location"),
        F.col("artist_name"),
        F.col("song_id"),
        F.col("title"),
        F.col("duration").cast("decimal(18,5)").alias("duration"),
        F.col("year").cast("int").alias("year"),
    )


def staged_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_as_staging(read_table(spark, base_dir, "listen_log"))


def staged_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_as_staging(read_table(spark, base_dir, "song_catalog"))
