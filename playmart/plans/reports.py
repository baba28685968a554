"""Reports over the listening log and the star. Each takes DataFrames and returns one.

Conventions: a *play* is a row with page ``NextSong``; a *signed-in* row has a userId that
is neither NULL nor ``''``; days, hours and months are UTC, derived from epoch
milliseconds by integer arithmetic. Where exact repeats must count once, rows are first
deduplicated with map-side combining before any grouping by session or user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import normalize_text, platform, state_codes
from playmart.functions.timefns import (
    MS_PER_DAY,
    MS_PER_HOUR,
    millis_to_date,
    millis_to_hour,
    millis_to_ntz,
    week_monday,
)
from playmart.functions.timefns import file_day as file_day_of
from playmart.operators.sequences import (
    gap_pieces,
    next_value_after,
    number_gap_sessions,
    run_aggregates,
    with_last_before,
    with_next,
)
from playmart.plans.analytics import _ranked

PLAY = "NextSong"


def is_play() -> Column:
    return F.col("page") == PLAY


def signed_in() -> Column:
    return F.col("userId").isNotNull() & (F.col("userId") != "")


def user_int() -> Column:
    return F.col("userId").cast("int").alias("user_id")


def record_columns(log: DataFrame) -> list[str]:
    """All log columns except the file a record came in: the identity of a record."""
    return [c for c in log.columns if c != "src_file"]


def distinct_records(log: DataFrame) -> DataFrame:
    """Exact repeats counted once.

    A plain distinct is a partial-then-final aggregate: copies of one record collapse in
    each map task before the shuffle, so even a record delivered a huge number of times
    never lands in a single task as a whole.
    """
    return log.select(*record_columns(log)).distinct()


def length5(col: str = "length") -> Column:
    return F.col(col).cast("decimal(18,5)")


def _top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


# -- sessions and sequences --------------------------------------------------------------


def session_summary(log: DataFrame) -> DataFrame:
    rows = distinct_records(log)
    return rows.groupBy("sessionId", "userId").agg(
        millis_to_ntz(F.min("ts")).alias("started_at"),
        millis_to_ntz(F.max("ts")).alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.coalesce(F.sum(F.when(is_play(), length5())), F.lit(0))
        .cast("decimal(38,5)")
        .alias("seconds"),
        F.countDistinct("page").alias("pages"),
    ).select(
        F.col("sessionId").cast("bigint").alias("session_id"),
        F.col("userId").alias("user_id"),
        "started_at", "ended_at", "events", "plays", "seconds", "pages",
    )


def sessionize_by_gap(log: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions per user by inactivity gaps, numbered in time order.

    Records are first added up per slot of one gap's length and app session; a session's app
    sessions are counted from those sums, never listed.
    """
    rows = distinct_records(log.where(signed_in())).select(user_int(), "ts", "page", "sessionId")
    pieces = gap_pieces(
        rows, ["user_id"], "ts", gap_ms, ["sessionId"],
        [F.count(F.lit(1)).alias("events"), F.count_if(is_play()).alias("plays")],
    )
    sums = [F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
            F.sum("events").alias("events"), F.sum("plays").alias("plays")]
    numbered = number_gap_sessions(pieces, ["user_id"], gap_ms, "session_no")
    per_app = numbered.groupBy("user_id", "session_no", "sessionId").agg(*sums)
    return per_app.groupBy("user_id", "session_no").agg(*sums, F.count("sessionId").alias("app_sessions")).select(
        "user_id", "session_no",
        millis_to_ntz("first_ms").alias("started_at"),
        millis_to_ntz("last_ms").alias("ended_at"),
        "events", "plays", "app_sessions",
    )


def overlapping_sessions(log: DataFrame) -> DataFrame:
    """Per user, the most app sessions open at once and for how long two or more were open.

    Sessions open and close at points in time. The running number of open sessions is taken
    inside days, on top of what earlier days left open, so a busy user's points are spread.
    """
    sessions = log.where(signed_in()).groupBy(user_int(), "sessionId").agg(
        F.min("ts").alias("opened"), F.max("ts").alias("closed")
    )
    users = sessions.groupBy("user_id").agg(F.count("sessionId").alias("sessions"))
    ends = F.explode(F.array(
        F.struct(F.col("opened").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("closed").alias("at"), F.lit(-1).alias("change")),
    )).alias("end")
    points = (
        sessions.where(F.col("opened") < F.col("closed")).select("user_id", ends)
        .groupBy("user_id", F.col("end.at").alias("at")).agg(F.sum("end.change").alias("change"))
        .withColumn("day", F.floor(F.col("at") / F.lit(MS_PER_DAY)))
    )
    days = Window.partitionBy("user_id").orderBy("day")
    borders = (
        points.groupBy("user_id", "day").agg(F.sum("change").alias("change"), F.min("at").alias("first"))
        .select(
            "user_id", "day", F.lead("first").over(days).alias("next_first"),
            (F.sum("change").over(days) - F.col("change")).alias("before"),
        )
    )
    inside = Window.partitionBy("user_id", "day").orderBy("at")
    spans = points.join(borders, ["user_id", "day"]).select(
        "user_id",
        (F.col("before") + F.sum("change").over(inside)).alias("open"),
        (F.coalesce(F.lead("at").over(inside), "next_first") - F.col("at")).alias("span"),
    )
    overlaps = spans.groupBy("user_id").agg(
        F.max("open").cast("int").alias("max_open"), F.sum(F.when(F.col("open") > 1, F.col("span"))).alias("overlap_ms")
    )
    return users.join(overlaps, "user_id", "left").fillna(0, ["max_open", "overlap_ms"])


# In-session event order: time, then position; the remaining fields only break exact ties
# between different records so that results are reproducible.
SESSION_ORDER = ["ts", "itemInSession", "page", "artist", "song", "length", "level", "auth", "status"]




def _session_rows(log: DataFrame) -> DataFrame:
    """Distinct records; the in-session lookups then spread each session over time buckets."""
    return distinct_records(log)


def _session_order_cols() -> list:
    return [F.col(c).asc_nulls_first() for c in SESSION_ORDER]


def skipped_plays(log: DataFrame) -> DataFrame:
    rows = with_next(
        _session_rows(log), ["sessionId", "userId"], "ts", _session_order_cols(), ["ts"], prefix="_next_"
    )
    followed = rows.where(is_play() & F.col("length").isNotNull() & F.col("_next_ts").isNotNull())
    ends = F.col("ts") + length5() * 1000
    return (
        followed.groupBy("artist", "song")
        .agg(
            F.count(F.lit(1)).alias("followed"),
            F.count_if(F.col("_next_ts") < ends).alias("skipped"),
        )
        .withColumn("skip_rate", F.col("skipped") / F.col("followed"))
    )


def thumbs_per_song(log: DataFrame) -> DataFrame:
    playing = F.when(
        is_play() & F.col("artist").isNotNull() & F.col("song").isNotNull(),
        F.struct("artist", "song"),
    )
    rows = with_last_before(
        _session_rows(log), ["sessionId", "userId"], "ts", _session_order_cols(), playing, "_credit"
    )
    ratings = rows.where(F.col("page").isin("Thumbs Up", "Thumbs Down") & F.col("_credit").isNotNull())
    return (
        ratings.groupBy(F.col("_credit.artist").alias("artist"), F.col("_credit.song").alias("song"))
        .agg(
            F.count_if(F.col("page") == "Thumbs Up").alias("thumbs_up"),
            F.count_if(F.col("page") == "Thumbs Down").alias("thumbs_down"),
        )
        .withColumn("net", F.col("thumbs_up") - F.col("thumbs_down"))
    )


def repeat_listens_same_day(log: DataFrame) -> DataFrame:
    rows = log.where(is_play() & signed_in() & F.col("artist").isNotNull() & F.col("song").isNotNull())
    rows = rows.withColumns({"user_id": F.col("userId").cast("int"), "day": millis_to_date("ts")})
    keys = ["user_id", "day", "artist", "song"]
    rows = rows.select(*record_columns(log), "user_id", "day").distinct()
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("plays")).where(F.col("plays") >= 2)


def late_records_report(log: DataFrame) -> DataFrame:
    rows = log.select("src_file", file_day_of("src_file").alias("file_day"), millis_to_date("ts").alias("day"))
    late = F.col("day") < F.col("file_day")
    return rows.groupBy("src_file", "file_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late_records"),
        F.count_if(F.col("day") > F.col("file_day")).alias("early_records"),
        F.coalesce(F.max(F.when(late, F.datediff("file_day", "day"))), F.lit(0))
        .cast("int")
        .alias("max_days_late"),
    )


def dedupe_log_records(log: DataFrame) -> DataFrame:
    """One row per distinct record with how often it was delivered and its first file."""
    return log.groupBy(*record_columns(log)).agg(
        F.count(F.lit(1)).alias("copies"), F.min("src_file").alias("first_file")
    )


# -- activity ------------------------------------------------------------------------------


def _signed_in_plays(log: DataFrame) -> DataFrame:
    return log.where(is_play() & signed_in())


def daily_active_users(log: DataFrame) -> DataFrame:
    rows = _signed_in_plays(log).withColumn("day", millis_to_date("ts"))
    return rows.groupBy("day").agg(
        F.countDistinct("userId").alias("active_users"),
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"),
    )


def monthly_active_users(log: DataFrame) -> DataFrame:
    rows = _signed_in_plays(log).withColumn("month", F.trunc(millis_to_date("ts"), "month"))
    active = rows.groupBy("month").agg(F.countDistinct("userId").alias("active_users"))
    first = rows.groupBy("userId").agg(F.min("month").alias("month"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_users"))
    return active.join(new, "month", "left").select(
        "month", "active_users", F.coalesce("new_users", F.lit(0)).alias("new_users")
    )


def plays_by_level_day(log: DataFrame) -> DataFrame:
    rows = log.where(is_play()).withColumn("day", millis_to_date("ts"))
    return rows.groupBy("day", "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(signed_in(), F.col("userId"))).alias("listeners"),
    )


def weekend_vs_weekday_listeners(log: DataFrame) -> DataFrame:
    dow = F.dayofweek(millis_to_date("ts"))
    weekend = dow.isin(1, 7)
    out = _signed_in_plays(log).groupBy(user_int()).agg(
        F.count_if(weekend).alias("weekend_plays"), F.count_if(~weekend).alias("weekday_plays")
    )
    return out.withColumn(
        "weekend_share", F.col("weekend_plays") / (F.col("weekend_plays") + F.col("weekday_plays"))
    )


def listening_time_per_user_day(log: DataFrame) -> DataFrame:
    rows = _signed_in_plays(log).withColumn("day", millis_to_date("ts"))
    return rows.groupBy(user_int(), "day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(length5()).cast("decimal(38,5)").alias("seconds"),
        F.countDistinct("artist", "song").alias("distinct_songs"),
    )


def user_activity_streaks(log: DataFrame) -> DataFrame:
    days = _signed_in_plays(log).select(user_int(), millis_to_date("ts").alias("day")).distinct()
    w = Window.partitionBy("user_id").orderBy("day")
    days = days.withColumn("_grp", F.date_sub("day", F.row_number().over(w)))
    streaks = days.groupBy("user_id", "_grp").agg(
        F.count(F.lit(1)).alias("len"), F.min("day").alias("start")
    )
    return streaks.groupBy("user_id").agg(
        F.sum("len").cast("int").alias("active_days"),
        F.max(F.struct(F.col("len"), F.negative(F.unix_date("start")).alias("neg"))).alias("_best"),
    ).select(
        "user_id",
        "active_days",
        F.col("_best.len").cast("int").alias("longest_streak"),
        F.date_from_unix_date(F.negative(F.col("_best.neg"))).alias("streak_start"),
    )


def top_songs_per_user(log: DataFrame, k: int = 3) -> DataFrame:
    rows = _signed_in_plays(log).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    counts = rows.groupBy(user_int(), "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    top = _top_per_group(counts, ["user_id"], [F.desc("plays"), F.asc("song"), F.asc("artist")], k)
    return top.select("user_id", "rank", "artist", "song", "plays")


def plays_by_state(log: DataFrame) -> DataFrame:
    rows = log.where(is_play()).select(F.explode(state_codes("location")).alias("state"), "userId")
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(signed_in(), F.col("userId"))).alias("listeners"),
    )


def artist_plays_by_state(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact plays and listeners per artist and state; a play counts once for each of its states."""
    rows = fact.where(F.col("artist_id").isNotNull()).select(
        "artist_id", "user_id", F.explode(state_codes("location")).alias("state")
    )
    counts = rows.groupBy("artist_id", "state").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    names = catalog.groupBy("artist_id").agg(F.min("artist_name").alias("name"))
    return counts.join(names, "artist_id", "left").select("artist_id", "state", "name", "plays", "listeners")


def session_length_distribution(log: DataFrame, width: int = 10) -> DataFrame:
    """Sessions per plan level and bin of ``width`` plays or minutes, with their share of the level.

    A session's level is that of its earliest row that has one.
    """
    sessions = distinct_records(log.where(signed_in())).groupBy("sessionId", "userId").agg(
        F.count_if(is_play()).cast("double").alias("plays"),
        ((F.max("ts") - F.min("ts")) / 60_000).alias("minutes"),
        F.min(F.when(F.col("level").isNotNull(), F.struct("ts", "level")))["level"].alias("level"),
    )
    values = sessions.select(
        "level", F.explode(F.create_map(F.lit("plays"), F.col("plays"), F.lit("minutes"), F.col("minutes"))).alias("measure", "value")
    )
    bins = values.groupBy("measure", "level", (F.floor(F.col("value") / width) * width).cast("long").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    everything = F.sum("sessions").over(Window.partitionBy("measure", "level"))
    return bins.select("*", (F.col("sessions") / everything).alias("share"))


def user_agent_platforms(log: DataFrame) -> DataFrame:
    rows = log.where(is_play()).select(platform("userAgent").alias("platform"), "userId")
    return rows.groupBy("platform").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(signed_in(), F.col("userId"))).alias("users"),
    )


def hourly_plays_moving_average(log: DataFrame) -> DataFrame:
    """Hourly plays over the full hour range (zeros included) with a trailing 24h mean.

    The hour grid is bounded by the log's time span, not by its rows, so the ordered
    window over it is small even for a very large log.
    """
    hours = log.where(is_play()).select((F.col("ts") - F.pmod("ts", F.lit(MS_PER_HOUR))).alias("h"))
    counts = hours.groupBy("h").agg(F.count(F.lit(1)).alias("plays"))
    span = counts.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.lit(MS_PER_HOUR).cast("bigint"))).alias("h"))
    filled = grid.join(counts, "h", "left").select("h", F.coalesce("plays", F.lit(0)).alias("plays"))
    w = Window.orderBy("h").rowsBetween(-23, 0)
    return filled.select(
        millis_to_hour("h").alias("hour_start"),
        F.col("plays").cast("bigint").alias("plays"),
        F.avg("plays").over(w).alias("avg_24h"),
    )


def error_rate_by_day(log: DataFrame) -> DataFrame:
    rows = log.withColumn("day", millis_to_date("ts"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == 404).alias("errors"),
        F.count_if(F.col("status") == 307).alias("redirects"),
        F.countDistinct(F.when(F.col("status") == 404, F.col("page"))).alias("error_pages"),
    ).select(
        "day", "requests", "errors", "redirects",
        (F.col("errors") / F.col("requests")).alias("error_rate"), "error_pages",
    )


# -- plan changes ----------------------------------------------------------------------------


def user_level_history(log: DataFrame) -> DataFrame:
    rows = log.where(signed_in() & F.col("level").isNotNull()).select(user_int(), "ts", "level")

    def starts(prev, cur):
        return prev["level"].isNull() | (prev["level"] != cur["level"])

    periods = run_aggregates(
        rows, "user_id", "ts", starts,
        [("level", F.col("level"), "min"), ("from_ms", F.col("ts"), "min"), ("rows", F.lit(1), "sum")],
        order=["ts", "level"], out="period",
    )
    nxt = F.lead("from_ms").over(Window.partitionBy("user_id").orderBy("period"))
    return periods.select(
        "user_id",
        "level",
        millis_to_ntz("from_ms").alias("valid_from"),
        millis_to_ntz(nxt).alias("valid_to"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def level_change_events(log: DataFrame) -> DataFrame:
    submits = (
        log.where(F.col("page").isin("Submit Upgrade", "Submit Downgrade") & signed_in())
        .groupBy(user_int(), "ts", "page")
        .agg(F.min("level").alias("level_before"))
    )
    levels = log.where(signed_in()).select(user_int(), "ts", "level")
    found = next_value_after(submits, levels, "user_id", "ts", "level", "level_after")
    return found.select(
        "user_id",
        millis_to_ntz("ts").alias("changed_at"),
        F.when(F.col("page") == "Submit Upgrade", "upgrade").otherwise("downgrade").alias("direction"),
        "level_before",
        "level_after",
    )


def churned_users(log: DataFrame) -> DataFrame:
    rows = log.where(signed_in())
    cancel = (
        rows.where(F.col("page") == "Cancellation Confirmation")
        .groupBy(user_int())
        .agg(F.min(F.struct("ts", "level", "registration")).alias("c"))
        .select("user_id", F.col("c.ts").alias("cts"), F.col("c.level").alias("last_level"),
                F.col("c.registration").alias("reg"))
    )
    plays = rows.where(is_play()).select(user_int(), "ts")
    before = (
        plays.join(cancel.select("user_id", "cts"), "user_id")
        .where(F.col("ts") < F.col("cts"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("plays_before"))
    )
    tenure = F.floor((F.col("cts") - F.col("reg")) / MS_PER_DAY).cast("int")
    return cancel.join(before, "user_id", "left").select(
        "user_id",
        millis_to_ntz("cts").alias("churned_at"),
        "last_level",
        F.coalesce("plays_before", F.lit(0)).alias("plays_before"),
        tenure.alias("tenure_days"),
    )


def upgrade_funnel(log: DataFrame) -> DataFrame:
    per_user = log.where(signed_in()).groupBy("userId").agg(
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("first_visit"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("last_submit"),
    )
    visitors = per_user.where(F.col("first_visit").isNotNull())
    out = visitors.groupBy(F.trunc(millis_to_date("first_visit"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("last_submit") >= F.col("first_visit")).alias("converted"),
    )
    return out.withColumn("rate", F.col("converted") / F.col("visitors"))


def ads_per_free_user(log: DataFrame) -> DataFrame:
    rows = log.where(signed_in() & (F.col("level") == "free"))
    out = rows.groupBy(user_int()).agg(
        F.count_if(F.col("page") == "Roll Advert").alias("adverts"),
        F.count_if(is_play()).alias("free_plays"),
    )
    return out.withColumn(
        "ads_per_100_plays",
        F.when(F.col("free_plays") > 0, 100 * F.col("adverts") / F.col("free_plays")),
    )


def retention_by_registration_week(log: DataFrame) -> DataFrame:
    rows = log.where(signed_in())
    cohorts = (
        rows.groupBy(user_int())
        .agg(F.min("registration").alias("reg"))
        .where(F.col("reg").isNotNull())
        .select("user_id", week_monday(millis_to_date(F.col("reg").cast("bigint"))).alias("cohort_week"))
    )
    active = rows.where(is_play()).select(user_int(), week_monday(millis_to_date("ts")).alias("week")).distinct()
    joined = active.join(cohorts, "user_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    users = joined.groupBy("cohort_week", "week_offset").agg(F.countDistinct("user_id").alias("users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return users.join(sizes, "cohort_week")


# -- catalog quality -------------------------------------------------------------------------


def _triples(log: DataFrame) -> DataFrame:
    """Distinct (artist, song, length) of plays with their play counts, pre-aggregated."""
    return (
        log.where(is_play())
        .groupBy("artist", "song", length5().alias("length"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def _catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select("artist_name", "title", F.col("duration").cast("decimal(18,5)").alias("duration"))


def unmatched_plays_report(log: DataFrame, catalog: DataFrame) -> DataFrame:
    triples = _triples(log)
    keys = _catalog_keys(catalog)
    exact = keys.select(
        F.col("artist_name").alias("artist"), F.col("title").alias("song"), F.col("duration").alias("length")
    ).distinct().withColumn("_exact", F.lit(True))
    text = keys.select(F.col("artist_name").alias("artist"), F.col("title").alias("song")).distinct()
    pairs = triples.select("artist", "song").where(F.col("artist").isNotNull() & F.col("song").isNotNull()).distinct()
    pair_flags = pairs.join(text.withColumn("_text", F.lit(True)), ["artist", "song"], "left")
    norm_cat = text.select(
        normalize_text("artist").alias("na"), normalize_text("song").alias("ns")
    ).distinct().withColumn("_norm", F.lit(True))
    pair_flags = pair_flags.withColumns(
        {"na": normalize_text("artist"), "ns": normalize_text("song")}
    ).join(norm_cat, ["na", "ns"], "left").select("artist", "song", "_text", "_norm")
    t = triples.join(exact, ["artist", "song", "length"], "left").join(pair_flags, ["artist", "song"], "left")
    reason = (
        F.when(F.col("_exact"), "matched")
        .when(F.col("artist").isNull() | F.col("song").isNull() | F.col("length").isNull(), "null_field")
        .when(F.col("_text"), "length_differs")
        .when(F.col("_norm"), "text_differs")
        .otherwise("unknown")
    )
    return t.withColumn("reason", reason).groupBy("reason").agg(
        F.sum("plays").cast("bigint").alias("plays"), F.countDistinct("artist", "song").alias("songs")
    )


def near_match_plays(log: DataFrame, catalog: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Catalog candidates for unmatched plays that differ only by text form or a little length.

    Lengths are joined through whole-second buckets (each candidate duration is listed in
    the buckets it can reach), so the join is an equi-join and never pairs every triple
    with every catalog row of a name.
    """
    triples = _triples(log).where(
        F.col("artist").isNotNull() & F.col("song").isNotNull() & F.col("length").isNotNull()
    )
    keys = _catalog_keys(catalog)
    exact = keys.select(
        F.col("artist_name").alias("artist"), F.col("title").alias("song"), F.col("duration").alias("length")
    )
    unmatched = triples.join(exact, ["artist", "song", "length"], "left_anti")
    width = int(tolerance) + 1
    probe = unmatched.withColumns(
        {"na": normalize_text("artist"), "ns": normalize_text("song"), "lb": F.floor("length").cast("bigint")}
    )
    cands = (
        catalog.where(F.col("song_id").isNotNull())
        .select(
            normalize_text("artist_name").alias("na"),
            normalize_text("title").alias("ns"),
            "song_id",
            F.col("duration").cast("decimal(18,5)").alias("duration"),
        )
        .distinct()
        .withColumn("_d", F.floor("duration").cast("bigint"))
        .withColumn("lb", F.explode(F.sequence(F.col("_d") - width, F.col("_d") + width)))
        .drop("_d")
    )
    pairs = probe.join(cands, ["na", "ns", "lb"]).where(
        F.abs(F.col("length") - F.col("duration")) <= F.lit(tolerance)
    )
    return pairs.groupBy("artist", "song", "length", "song_id").agg(
        F.min("duration").alias("duration"), F.max("plays").cast("bigint").alias("plays")
    )


def catalog_fanout_report(catalog: DataFrame) -> DataFrame:
    keys = catalog.where(
        F.col("artist_name").isNotNull() & F.col("title").isNotNull() & F.col("duration").isNotNull()
    ).withColumn("duration", F.col("duration").cast("decimal(18,5)"))
    groups = keys.groupBy("artist_name", "title", "duration").agg(
        F.countDistinct("song_id").alias("ids"), F.count(F.lit(1)).alias("files")
    ).where(F.col("ids") >= 2)
    ids = keys.where(F.col("song_id").isNotNull()).join(
        groups.select("artist_name", "title", "duration"), ["artist_name", "title", "duration"], "left_semi"
    ).groupBy("artist_name", "title", "duration").agg(F.array_sort(F.collect_set("song_id")).alias("song_ids"))
    return groups.join(ids, ["artist_name", "title", "duration"]).select(
        "artist_name", "title", "duration", "song_ids", "files"
    )


def artist_location_variants(artists: DataFrame) -> DataFrame:
    return (
        artists.groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("name")).alias("names"),
            F.array_sort(F.collect_set("location")).alias("locations"),
        )
        .where(F.col("variants") > 1)
    )


# -- over the star ---------------------------------------------------------------------------


def songs_never_played(songs: DataFrame, fact: DataFrame) -> DataFrame:
    played = fact.where(F.col("song_id").isNotNull()).select("song_id").distinct()
    return songs.join(played, "song_id", "left_anti").groupBy("song_id").agg(
        F.min("title").alias("title"), F.min("artist_id").alias("artist_id"),
        F.count(F.lit(1)).alias("versions"),
    )


def top_songs_by_hour(fact: DataFrame, songs: DataFrame, time: DataFrame, k: int = 5) -> DataFrame:
    t = time.groupBy("start_time", "hour").agg(F.count(F.lit(1)).alias("t_n"))
    per_song = (
        fact.where(F.col("song_id").isNotNull())
        .select("start_time", "song_id")
        .join(t, "start_time")
        .groupBy("hour", "song_id")
        .agg(F.sum("t_n").alias("n"))
    )
    s = songs.groupBy("song_id", "title").agg(F.count(F.lit(1)).alias("s_n"))
    counts = per_song.join(s, "song_id").groupBy("hour", "title").agg(
        F.sum(F.col("n") * F.col("s_n")).cast("bigint").alias("plays")
    )
    top = _top_per_group(counts, ["hour"], [F.desc("plays"), F.asc("title")], k)
    return top.select(F.col("hour").cast("int"), "rank", "title", "plays")


def top_artists(fact: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    counts = fact.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    names = catalog.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.min("artist_name").alias("name")
    )
    top = _ranked(counts, [F.desc("plays"), F.asc("artist_id")], k)
    return top.join(names, "artist_id", "left").select(
        F.col("rank").cast("int"), "artist_id", "name", "plays", "listeners"
    )


def plays_by_weekday_hour(fact: DataFrame, time: DataFrame) -> DataFrame:
    return (
        fact.select("start_time", "user_id")
        .join(time.select("start_time", "weekday", "hour"), "start_time")
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def plays_by_release_decade(fact: DataFrame, songs: DataFrame) -> DataFrame:
    decade = F.when(
        F.col("year").isNotNull() & (F.col("year") != 0), (F.floor(F.col("year") / 10) * 10).cast("int")
    )
    return (
        fact.select("song_id", "user_id")
        .join(songs.select("song_id", decade.alias("decade")), "song_id")
        .groupBy("decade")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("song_id").alias("songs"),
            F.countDistinct("user_id").alias("listeners"),
        )
    )


def user_song_play_counts(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("song_id").isNotNull()).groupBy("user_id", "song_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("start_time").alias("first_played"),
        F.max("start_time").alias("last_played"),
    )


def validate_star_integrity(fact: DataFrame, users: DataFrame, songs: DataFrame,
                            artists: DataFrame, time: DataFrame) -> DataFrame:
    """Dangling references and repeated dimension ids, eight counts, zeros included."""

    def missing(col: str, dim: DataFrame, name: str) -> DataFrame:
        keys = dim.select(col).distinct()
        return fact.where(F.col(col).isNotNull()).join(keys, col, "left_anti").agg(
            F.count(F.lit(1)).alias("violations")
        ).select(F.lit(name).alias("check_name"), "violations")

    def repeated(dim: DataFrame, col: str, name: str) -> DataFrame:
        return dim.groupBy(col).count().where(F.col("count") > 1).agg(
            F.count(F.lit(1)).alias("violations")
        ).select(F.lit(name).alias("check_name"), "violations")

    parts = [
        missing("start_time", time, "fact_time_missing"),
        missing("user_id", users, "fact_user_missing"),
        missing("song_id", songs, "fact_song_missing"),
        missing("artist_id", artists, "fact_artist_missing"),
        fact.agg(F.count_if(F.col("song_id").isNull()).alias("violations")).select(
            F.lit("fact_null_song_id").alias("check_name"), "violations"
        ),
        repeated(users, "user_id", "users_repeated_id"),
        repeated(songs, "song_id", "songs_repeated_id"),
        repeated(artists, "artist_id", "artists_repeated_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- further views ---------------------------------------------------------------------------


def current_user_level(log: DataFrame) -> DataFrame:
    """Each signed-in user's latest plan level (the level of their last row with one).

    A max over (ts, level) structs is a partial-then-final aggregate, so a user with a
    huge share of the log costs no more than any other. Equal times prefer 'paid'.
    """
    rows = log.where(signed_in() & F.col("level").isNotNull())
    latest = rows.groupBy(user_int()).agg(F.max(F.struct("ts", "level")).alias("m"))
    return latest.select("user_id", F.col("m.level").alias("level"), millis_to_ntz("m.ts").alias("since_row_at"))


def top_song_ids(fact: DataFrame, songs: DataFrame, time: DataFrame, weekdays=("Saturday", "Sunday"), k: int = 10) -> DataFrame:
    """Most played songs on ``weekdays`` by song id (titles shared by songs stay apart)."""
    t = time.where(F.col("weekday").isin(*weekdays)).groupBy("start_time").agg(F.count(F.lit(1)).alias("t_n"))
    per_song = (
        fact.where(F.col("song_id").isNotNull())
        .select("start_time", "song_id")
        .join(t, "start_time")
        .groupBy("song_id")
        .agg(F.sum("t_n").cast("bigint").alias("plays"))
    )
    names = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    top = _ranked(per_song.join(names, "song_id"), [F.desc("plays"), F.asc("song_id")], k)
    return top.select(F.col("rank").cast("int"), "song_id", "title", "plays")
