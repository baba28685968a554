"""Staging loads from raw drops, and the pipelines built on them.

* ``stage_log`` / ``stage_songs``: parse, convert and split records into accepted rows and
  a quarantine, enforcing an error budget before anything is written.
* ``run_etl``: staging plus the star build, rejecting records that would break a star
  table's required column.
* ``resume_load``: a restartable load driven by a load manifest. Every load writes its own
  part of the staging tables; a row counts only when the manifest records its file as done by
  that load, and parts of stopped loads are emptied, so no record is staged twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.timefns import millis_to_second
from playmart.operators import star
from playmart.operators.checks import enforce, required_report
from playmart.plans.etl import (
    SPECS,
    STAR_ORDER,
    build_checked_star,
    next_songplay_id,
    populate_star,
    publish_star,
    star_counts,
)
from playmart.plans.warehouse import Warehouse
from playmart.runtime import materialize, run_concurrently
from playmart.sources import json_drops as J
from playmart.tables import ALL_TABLES, STAGING_EVENTS, STAGING_SONGS


class TooManyRejects(RuntimeError):
    """A load was stopped because more records were rejected than allowed."""


@dataclass
class Staged:
    """One staged table: accepted rows (with file lineage) and rejected records.

    ``rows`` are the accepted rows with the raw text (``line``) of those that a star table's
    required column may still reject.
    """

    rows: DataFrame
    rejected: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.drop("line")

    def counts(self) -> tuple[int, int]:
        return self.accepted.count(), self.rejected.count()


def _check_budget(rejected: list[DataFrame], max_errors: int | None, what: str) -> None:
    """Count rejects (only when there is a limit) and stop the load if over it."""
    if max_errors is None:
        return
    n_bad = sum(df.count() for df in rejected)
    if n_bad > max_errors:
        raise TooManyRejects(f"{what}: {n_bad} rejected records, limit {max_errors}")


def _incomplete_play(rows: DataFrame) -> Column:
    """Plays without a time or a user id, which the star may have to reject."""
    if "page" not in rows.columns:
        return F.lit(False)
    no_ts, no_user = (F.col(c).isNull() if c in rows.columns else F.lit(True) for c in ("ts", "userId"))
    return F.coalesce(F.col("page") == star.PLAY_PAGE, F.lit(False)) & (no_ts | no_user)


def _missing_song_column() -> Column:
    """First column that the songs table requires and a record with a song id lacks."""
    lacking = [F.when(F.col(c).isNull(), F.lit(c)) for c in ("title", "artist_id", "duration")]
    return F.when(F.col("song_id").isNotNull(), F.coalesce(*lacking))


def stage_log(
    lines: DataFrame, paths: list[tuple[str, str]], max_errors: int | None = 0, id_base: int = 0
) -> Staged:
    """Parse log lines once, materialize, and enforce the error budget.

    Rows are split into accepted and rejected only after the parsed rows are stored: a
    filter on the rejection reason placed directly on the parse would be pushed into it
    and repeat the JSON work for every condition.
    """
    parsed = J.parse_log_lines(lines, paths)
    fields = J.by_paths(STAGING_EVENTS, paths)
    flat = parsed.select(
        "file_path",
        "line_no",
        "line",
        "reason",
        "column_name",
        *J.typed_columns(fields),
    )
    text_kept = F.col("reason").isNotNull() | _incomplete_play(flat)
    flat = materialize(flat.withColumn("line", F.when(text_kept, F.col("line"))), "staged-log")
    rejected = flat.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "reason", "column_name", "line"
    )
    _check_budget([rejected], max_errors, "log load")
    typed = {f.col.name for f in fields}
    accepted = flat.where(F.col("reason").isNull()).select(
        (F.lit(id_base) + F.monotonically_increasing_id()).alias("event_id"),
        *[
            (F.col(c.name) if c.name in typed else F.lit(None).cast(c.dtype)).alias(c.name)
            for c in STAGING_EVENTS.loaded_columns
        ],
        "file_path",
        "line_no",
        "line",
    )
    return Staged(accepted, rejected)


def stage_songs(bodies: DataFrame, max_errors: int | None = 0) -> Staged:
    parsed = J.parse_song_bodies(bodies)
    fields = J.by_name(STAGING_SONGS)
    flat = parsed.select(
        "file_path",
        F.col("body").alias("line"),
        "reason",
        "column_name",
        *J.typed_columns(fields),
    )
    text_kept = F.col("reason").isNotNull() | _missing_song_column().isNotNull()
    flat = materialize(flat.withColumn("line", F.when(text_kept, F.col("line"))), "staged-songs")
    rejected = flat.where(F.col("reason").isNotNull()).select(
        "file_path", F.lit(1).cast("bigint").alias("line_no"), "reason", "column_name", "line"
    )
    _check_budget([rejected], max_errors, "song load")
    accepted = flat.where(F.col("reason").isNull()).select(
        F.col("file_path").alias("src_file"), *[c.name for c in STAGING_SONGS.loaded_columns], "line"
    )
    return Staged(accepted, rejected)


def no_songs(catalog: DataFrame) -> Staged:
    """A song delivery without songs, for log lines that come alone."""
    nothing = catalog.limit(0)
    rejected = nothing.select(
        F.col("src_file").alias("file_path"), F.lit(1).cast("bigint").alias("line_no"), F.lit("").alias("reason"),
        F.lit("").alias("column_name"), F.lit("").alias("line"),
    )
    return Staged(nothing.withColumn("line", F.lit(None).cast("string")), rejected)


def events_of(staged: Staged) -> DataFrame:
    """Accepted log rows in the ``staging_events`` layout (lineage columns dropped)."""
    return staged.accepted.select(*STAGING_EVENTS.names)


def songs_of(staged: Staged) -> DataFrame:
    return staged.accepted.select(*STAGING_SONGS.names)


def write_staging(wh: Warehouse, log: Staged | None, songs: Staged | None) -> None:
    """Log first, then songs; each quarantine is written beside its table."""
    if log is not None:
        run_concurrently({
            "log": lambda: wh.write(events_of(log), STAGING_EVENTS),
            "log_q": lambda: log.rejected.write.mode("overwrite").parquet(wh.path("quarantine_log")),
        })
    if songs is not None:
        run_concurrently({
            "songs": lambda: wh.write(songs_of(songs), STAGING_SONGS),
            "songs_q": lambda: songs.rejected.write.mode("overwrite").parquet(wh.path("quarantine_songs")),
        })


def load_staging(
    wh: Warehouse, lines: DataFrame, paths: list[tuple[str, str]], bodies: DataFrame,
    max_errors: int | None = 0,
) -> DataFrame:
    """Stage both drops; nothing is written if either exceeds the error budget."""
    staged = run_concurrently({
        "log": lambda: stage_log(lines, paths, max_errors),
        "songs": lambda: stage_songs(bodies, max_errors),
    })
    log, songs = staged["log"], staged["songs"]
    write_staging(wh, log, songs)
    return _staging_counts(wh, log, songs)


def _staging_counts(wh: Warehouse, log: Staged, songs: Staged) -> DataFrame:
    def row(name: str, staged: Staged) -> DataFrame:
        acc = wh.read(name).select(F.lit(name).alias("table_name"), F.lit(1).alias("a"), F.lit(0).alias("r"))
        rej = staged.rejected.select(F.lit(name).alias("table_name"), F.lit(0).alias("a"), F.lit(1).alias("r"))
        return acc.unionByName(rej)

    both = row("staging_events", log).unionByName(row("staging_songs", songs))
    return both.groupBy("table_name").agg(
        F.sum("a").cast("bigint").alias("rows"), F.sum("r").cast("bigint").alias("rejected")
    )


# -- whole job ---------------------------------------------------------------------------------

REQUIRED_BREAK = "breaks_required"


def without_star_breaking(log: Staged, songs: Staged, extra_catalog: DataFrame | None = None) -> tuple[Staged, Staged]:
    """Move records that would break a star NOT NULL column from accepted to rejected.

    Songs with an id but no title, artist id or duration; plays without ``ts``; plays that
    match an accepted song but have no user id. Each copy of a repeated record moves by
    itself and keeps its raw text. Only the incomplete plays are joined with the catalog.
    """
    missing = _missing_song_column()
    bad_songs = songs.rows.where(missing.isNotNull()).select(
        F.col("src_file").alias("file_path"), F.lit(1).cast("bigint").alias("line_no"), missing.alias("column_name"), "line"
    )
    songs = Staged(songs.rows.where(missing.isNull()), songs.rejected.unionByName(_breaking(bad_songs)))
    incomplete = log.rows.where(_incomplete_play(log.rows))
    anonymous = incomplete.where(F.col("ts").isNotNull())
    known = match_catalog(songs, extra_catalog)
    matches = [
        anonymous["artist"] == known["artist_name"],
        anonymous["song"] == known["title"],
        anonymous["length"] == known["duration"],
    ]
    bad_lines = incomplete.where(F.col("ts").isNull()).withColumn("column_name", F.lit("ts")).unionByName(
        anonymous.join(known, matches, "left_semi").withColumn("column_name", F.lit("userId"))
    )
    kept = log.rows.where(~_incomplete_play(log.rows)).unionByName(anonymous.join(known, matches, "left_anti"))
    return Staged(kept, log.rejected.unionByName(_breaking(bad_lines))), songs


def _breaking(rows: DataFrame) -> DataFrame:
    """Rows in the quarantine layout."""
    return rows.select("file_path", "line_no", F.lit(REQUIRED_BREAK).alias("reason"), "column_name", "line")


def match_catalog(songs: Staged, extra_catalog: DataFrame | None) -> DataFrame:
    """The songs that plays can match: the accepted ones and those already known."""
    catalog = songs_of(songs)
    return catalog if extra_catalog is None else catalog.unionByName(extra_catalog.select(*STAGING_SONGS.names))


def run_etl(
    wh: Warehouse, lines: DataFrame, paths: list[tuple[str, str]], bodies: DataFrame,
    max_errors: int | None = 0,
) -> DataFrame:
    """Raw drops to a filled star; (table_name, rows) for the seven written tables."""
    staged = run_concurrently({
        "log": lambda: stage_log(lines, paths, None),
        "songs": lambda: stage_songs(bodies, None),
    })
    log, songs = without_star_breaking(staged["log"], staged["songs"])
    _check_budget([log.rejected, songs.rejected], max_errors, "etl")
    frames = build_checked_star(events_of(log), songs_of(songs))
    write_staging(wh, log, songs)
    publish_star(wh, frames)
    return star_counts(wh, ["staging_events", "staging_songs"] + STAR_ORDER)


def reload_from_scratch(
    wh: Warehouse, lines: DataFrame, paths: list[tuple[str, str]], bodies: DataFrame, max_errors: int | None = 0
) -> DataFrame:
    """Drop all tables, create them empty, load the drops and create once more.

    One row per table tells what was there after each step: nothing after the drop, an empty
    typed table, the loaded rows, and the same rows after the second creation.
    """
    for spec in ALL_TABLES:
        wh.drop(spec.name)
    seen = {spec.name: [wh.exists(spec.name)] for spec in ALL_TABLES}
    for spec in ALL_TABLES:
        wh.create(spec)
        table = wh.read(spec.name)
        columns = [f"{f.name} {f.dataType.simpleString()}" for f in table.schema if f.name != "src_file"]
        seen[spec.name] += [columns, table.count()]
    loaded = {r["table_name"]: r["rows"] for r in run_etl(wh, lines, paths, bodies, max_errors).collect()}
    for spec in ALL_TABLES:
        wh.create(spec)
        seen[spec.name] += [loaded[spec.name], wh.count(spec.name)]
    return wh.spark.createDataFrame(
        [(name, *values) for name, values in seen.items()],
        "table_name string, exists_after_drop boolean, columns array<string>, "
        "rows_created bigint, rows_loaded bigint, rows_kept bigint",
    )


def required_columns_report(
    lines: DataFrame, paths: list[tuple[str, str]], bodies: DataFrame, wh: Warehouse | None = None
) -> DataFrame:
    """NOT NULL counts of the star built from all accepted drops; writes only if clean."""
    log = stage_log(lines, paths, None)
    songs = stage_songs(bodies, None)
    frames = star.build_star(events_of(log), songs_of(songs))
    frames = {n: materialize(df, f"required-{n}") for n, df in frames.items()}
    report = materialize(required_report({n: (frames[n], SPECS[n]) for n in STAR_ORDER}), "required-report")
    if wh is not None and report.where(F.col("violations") > 0).isEmpty():
        publish_star(wh, frames)
    return report


# -- appending -------------------------------------------------------------------------------


def append_star(wh: Warehouse, events: DataFrame, new_songs: DataFrame, match_catalog: DataFrame) -> None:
    """Append one load's star rows; keys continue after the stored maximum."""
    start = next_songplay_id(wh)
    frames = {
        "songplays": star.songplays(events, match_catalog, start),
        "users": materialize(star.users(events), "append-users"),
        "songs": materialize(star.songs(new_songs), "append-songs"),
        "artists": materialize(star.artists(new_songs), "append-artists"),
        "time": materialize(star.time(events), "append-time"),
    }
    enforce(required_report({n: (frames[n], SPECS[n]) for n in STAR_ORDER}), "star append")
    publish_star(wh, frames, mode="append")


def append_new_drops(
    wh: Warehouse, history: DataFrame, catalog: DataFrame, lines: DataFrame,
    paths: list[tuple[str, str]], bodies: DataFrame,
) -> DataFrame:
    """Star from the history, then the newest drops appended; rows before and added."""
    before = populate_star(wh, history, catalog).withColumnRenamed("rows", "rows_before")
    before = materialize(before, "append-before")
    log, songs = without_star_breaking(stage_log(lines, paths, None), stage_songs(bodies, None), catalog)
    write_staging(wh, log, songs)
    new_songs = songs_of(songs)
    append_star(wh, events_of(log), new_songs, catalog.unionByName(new_songs))
    after = star_counts(wh).withColumnRenamed("rows", "rows_after")
    return before.join(after, "table_name").select(
        "table_name", "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    )


class LostRecords(RuntimeError):
    """A delivery's records do not all end in exactly one place."""


def reconcile_load(
    catalog: DataFrame, lines: DataFrame, paths: list[tuple[str, str]], bodies: DataFrame
) -> DataFrame:
    """Per delivered log file, where each of its lines went; raises where counts do not add up.

    Lines are blank, rejected, of other pages, unmatched plays or matched plays; ``facts``
    are the distinct fact rows that the file's plays give.
    """
    log, songs = without_star_breaking(stage_log(lines, paths, None), stage_songs(bodies, None), catalog)
    known = match_catalog(songs, catalog)
    keys = known.select("artist_name", "title", "duration").distinct().withColumn("known", F.lit(True))
    play = F.coalesce(F.col("page") == star.PLAY_PAGE, F.lit(False))
    triple = ["file_path", "artist", "song", "length"]
    plays = log.rows.where(play).groupBy(*triple).agg(F.count(F.lit(1)).alias("n"))
    found = plays.join(
        keys,
        (plays["artist"] == keys["artist_name"]) & (plays["song"] == keys["title"]) & (plays["length"] == keys["duration"]),
        "left",
    )
    facts = (
        star.match_plays(log.rows, known)
        .select(
            "e.file_path", millis_to_second(F.col("e.ts")).alias("start_time"), "e.userId", "e.level", "s.song_id",
            "s.artist_id", "e.sessionId", "e.location", "e.userAgent",
        )
        .distinct()
    )
    one = F.lit(1)
    counted = {
        "lines": lines.groupBy("file_path").agg(F.count(one).alias("n")),
        "blank": lines.where(J.is_blank(F.col("line"))).groupBy("file_path").agg(F.count(one).alias("n")),
        "rejected": log.rejected.groupBy("file_path").agg(F.count(one).alias("n")),
        "other_pages": log.rows.where(~play).groupBy("file_path").agg(F.count(one).alias("n")),
        "unmatched": found.where(F.col("known").isNull()).groupBy("file_path").agg(F.sum("n").alias("n")),
        "matched": found.where(F.col("known")).groupBy("file_path").agg(F.sum("n").alias("n")),
        "facts": facts.groupBy("file_path").agg(F.count(one).alias("n")),
    }
    parts = [df.select("file_path", F.lit(name).alias("part"), "n") for name, df in counted.items()]
    report = reduce(DataFrame.unionByName, parts).groupBy("file_path").agg(
        *[F.coalesce(F.sum(F.when(F.col("part") == name, F.col("n"))), F.lit(0)).alias(name) for name in counted]
    )
    report = materialize(report, "reconciled")
    ends = reduce(Column.__add__, [F.col(c) for c in ("blank", "rejected", "other_pages", "unmatched", "matched")])
    lost = report.where(F.col("lines") != ends).count()
    if lost:
        raise LostRecords(f"{lost} files have lines that are not accounted for exactly once")
    return report


def rerun_append(wh: Warehouse, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Two star builds appended to the same tables without a reset."""
    once = materialize(populate_star(wh, events, catalog, mode="append"), "rerun-once")
    twice = populate_star(wh, events, catalog, mode="append")
    return once.withColumnRenamed("rows", "rows_once").join(
        twice.withColumnRenamed("rows", "rows_twice"), "table_name"
    )


# -- catalog merge -----------------------------------------------------------------------------


def merge_catalog(catalog: DataFrame, drops: DataFrame) -> DataFrame:
    """Upsert accepted drop records into the catalog by ``song_id``.

    For each song id the drop with the greatest file path wins and replaces every catalog
    row of that id; catalog rows with a NULL id or an id absent from the drops stay.
    """
    cols = ["src_file", "song_id", "title", "artist_id", "artist_name", "artist_location",
            "artist_latitude", "artist_longitude", "duration", "year"]
    keyed = drops.where(F.col("song_id").isNotNull())
    latest = keyed.groupBy("song_id").agg(
        F.max_by(F.struct(*[c for c in cols if c != "song_id"]), F.col("src_file")).alias("r")
    ).select("song_id", "r.*")
    kept = catalog.join(latest.select("song_id"), "song_id", "left_anti")
    return kept.select(*cols).unionByName(latest.select(*cols))


# -- resumable loads ---------------------------------------------------------------------------

MANIFEST = "load_manifest"
# Tables that loads fill part by part, with the column that names a row's file.
FILE_COLUMNS = {"staging_events": "file_path", "staging_songs": "src_file", "quarantine_loads": "file_path"}


def record_files(wh: Warehouse, files: DataFrame, load_id: str, state: str, when: dt.datetime | None = None) -> None:
    """Append manifest rows (file_path, kind, loaded_at, state, load_id)."""
    when = when or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    rows = files.select(
        "file_path", "kind", F.lit(when).cast("timestamp_ntz").alias("loaded_at"),
        F.lit(state).alias("state"), F.lit(load_id).alias("load_id"),
    )
    rows.write.mode("append").parquet(wh.path(MANIFEST))


def manifest_state(wh: Warehouse) -> DataFrame:
    """Latest manifest row per file."""
    m = wh.read(MANIFEST)
    return m.groupBy("file_path").agg(
        F.max_by(F.struct("kind", "state", "load_id", "loaded_at"), F.col("loaded_at")).alias("s")
    ).select("file_path", "s.*")


def visible_staging(wh: Warehouse, name: str) -> DataFrame:
    """The rows of a table loaded in parts whose file is recorded done by the load that wrote them.

    Rows that a stopped load left are never among them.
    """
    done = manifest_state(wh).where(F.col("state") == "done")
    key = FILE_COLUMNS[name]
    done = done.select(F.col("file_path").alias(key), "load_id")
    return wh.read(name).join(done, [key, "load_id"], "left_semi")


def remove_stopped_loads(wh: Warehouse) -> None:
    """Empty the parts of loads that stopped before any of their files was done.

    One small write per stopped load and table; finished loads are not touched.
    """
    finished = F.bool_or(F.col("state") == "done").alias("finished")
    for load in manifest_state(wh).groupBy("load_id").agg(finished).where(~F.col("finished")).collect():
        for name in FILE_COLUMNS:
            if wh.exists(name):
                wh.write_part(wh.read(name).drop("load_id").limit(0), name, load["load_id"])


def stage_files(
    wh: Warehouse, lines: DataFrame, paths: list[tuple[str, str]], bodies: DataFrame, load_id: str,
) -> tuple[Staged, Staged]:
    """Stage the given lines and bodies as the part ``load_id`` of each table (no error budget).

    Event ids continue after the largest id already staged, so ids stay unique across loads
    (one writer at a time).
    """
    base = 0
    if wh.exists("staging_events"):
        top = wh.read("staging_events").agg(F.max("event_id")).first()[0]
        base = 0 if top is None else int(top) + 1
    log = stage_log(lines, paths, None, id_base=base)
    songs = stage_songs(bodies, None)
    wh.write_part(log.accepted, "staging_events", load_id)
    wh.write_part(songs.accepted, "staging_songs", load_id)
    wh.write_part(log.rejected.unionByName(songs.rejected), "quarantine_loads", load_id)
    return log, songs


def resume_load(
    wh: Warehouse, lines: DataFrame, paths: list[tuple[str, str]], bodies: DataFrame
) -> DataFrame:
    """Load every drop file not recorded as done; one row per loaded file.

    Rows that a stopped load left are removed first, so reloading a file cannot stage a
    record twice. Only new rows are written; ``visible_staging`` reads the whole table. A
    second call right after finds nothing to load and returns no rows.
    """
    state = None
    if wh.exists(MANIFEST):
        remove_stopped_loads(wh)
        state = manifest_state(wh)
    files = (
        lines.select("file_path", F.lit("log").alias("kind"))
        .unionByName(bodies.select("file_path", F.lit("song").alias("kind")))
        .distinct()
    )
    if state is not None:
        done = state.where(F.col("state") == "done").select("file_path")
        files = files.join(done, "file_path", "left_anti")
    files = materialize(files, "resume-files")
    if files.isEmpty():
        return files.select("file_path", "kind", F.lit(0).cast("bigint").alias("accepted"), F.lit(0).cast("bigint").alias("rejected"))
    load_id = f"load-{uuid.uuid4().hex}"
    record_files(wh, files, load_id, "started")
    todo_lines = lines.join(files.where(F.col("kind") == "log").select("file_path"), "file_path", "left_semi")
    todo_bodies = bodies.join(files.where(F.col("kind") == "song").select("file_path"), "file_path", "left_semi")
    log, songs = stage_files(wh, todo_lines, paths, todo_bodies, load_id)
    record_files(wh, files, load_id, "done")
    acc = (
        log.accepted.groupBy("file_path").agg(F.count(F.lit(1)).alias("accepted"))
        .unionByName(songs.accepted.groupBy(F.col("src_file").alias("file_path")).agg(F.count(F.lit(1)).alias("accepted")))
    )
    rej = log.rejected.unionByName(songs.rejected).groupBy("file_path").agg(F.count(F.lit(1)).alias("rejected"))
    return (
        files.join(acc, "file_path", "left")
        .join(rej, "file_path", "left")
        .select(
            "file_path", "kind",
            F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        )
    )


