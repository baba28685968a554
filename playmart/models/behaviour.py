"""Per-user behaviour features from log rows, one aggregation pass per user.

Counts of page kinds, sessions, active days, plan share and recency, plus rates per play.
Callers restrict the rows first (for example to rows before a cancellation), so a
feature never sees the event it predicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.timefns import MS_PER_DAY, millis_to_date

# Pages counted as features, each as its own column.
FEATURE_PAGES = [
    "NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
    "Home", "Help", "Settings", "Save Settings", "About", "Error", "Logout", "Upgrade", "Downgrade",
    "Submit Downgrade",
]


def _slug(page: str) -> str:
    return "n_" + page.lower().replace(" ", "_")


def user_features(rows: DataFrame) -> DataFrame:
    """One row per user_id with numeric features, all from the given rows."""
    aggs = [F.count_if(F.col("page") == p).cast("double").alias(_slug(p)) for p in FEATURE_PAGES]
    aggs += [
        F.count(F.lit(1)).cast("double").alias("n_events"),
        F.countDistinct("sessionId").cast("double").alias("n_sessions"),
        F.countDistinct(millis_to_date("ts")).cast("double").alias("n_days"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
        F.avg(F.when(F.col("page") == "NextSong", F.col("length"))).alias("avg_length"),
        F.count_if(F.col("status") == 404).cast("double").alias("n_404"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("registration").alias("reg"),
    ]
    f = rows.groupBy(F.col("userId").cast("int").alias("user_id")).agg(*aggs)
    plays = F.greatest(F.col("n_nextsong"), F.lit(1.0))
    span = ((F.col("last_ts") - F.col("first_ts")) / MS_PER_DAY).cast("double")
    derived = {
        "span_days": span,
        "tenure_days": F.coalesce((F.col("last_ts") - F.col("reg")) / MS_PER_DAY, F.lit(0.0)).cast("double"),
        "plays_per_session": F.col("n_nextsong") / F.greatest(F.col("n_sessions"), F.lit(1.0)),
        "plays_per_day": F.col("n_nextsong") / F.greatest(F.col("n_days"), F.lit(1.0)),
        "down_rate": F.col("n_thumbs_down") / plays,
        "up_rate": F.col("n_thumbs_up") / plays,
        "ad_rate": F.col("n_roll_advert") / plays,
        "avg_length": F.coalesce(F.col("avg_length"), F.lit(0.0)),
    }
    return f.withColumns(derived).drop("first_ts", "last_ts", "reg")


def feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("user_id", "label", "held_out")]
