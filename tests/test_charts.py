"""Charts, extracts and overlapping sessions against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playmart.plans import charts, jobs, reports
from playmart.sources.tables import read_table, staged_catalog


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekly_chart(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    weeks = defaultdict(Counter)
    for r in jobs.fact_rows(spark, base).where("song_id is not null").collect():
        day = r["start_time"].date()
        weeks[day - dt.timedelta(days=day.weekday())][r["song_id"]] += 1
    titles = defaultdict(set)
    for r in read_table(spark, base, "song_catalog").collect():
        titles[r["song_id"]].add(r["title"])
    ranks, want = defaultdict(dict), set()
    for week in sorted(weeks):
        top = sorted(weeks[week].items(), key=lambda x: (-x[1], x[0]))[:7]
        for rank, (song, plays) in enumerate(top, 1):
            earlier = ranks[song].get(week - dt.timedelta(days=7))
            ranks[song][week] = rank
            title = min((t for t in titles[song] if t is not None), key=str.encode, default=None)
            want.add((week, rank, song, title, plays, earlier, min(ranks[song].values()), len(ranks[song])))
    got = jobs.weekly_song_chart(spark, base, size=7).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_plays_per_recording(spark, data_root, folder):
    base = f"{data_root}/{folder}"

    def loose(text):
        return None if text is None else " ".join(unicodedata.normalize("NFC", text).lower().split())

    rows = [r for r in staged_catalog(spark, base).collect() if r["song_id"] is not None]
    by_name = defaultdict(list)
    for r in rows:
        if None not in (r["artist_name"], r["title"], r["duration"]):
            by_name[loose(r["artist_name"]), loose(r["title"])].append(r)
    label = {r["song_id"]: r["song_id"] for r in rows}
    links = [(a["song_id"], b["song_id"]) for g in by_name.values() for a in g for b in g if abs(a["duration"] - b["duration"]) <= 1]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    members, facts, plays = defaultdict(set), Counter(), defaultdict(set)
    for song, recording in label.items():
        members[recording].add(song)
    for r in jobs.fact_rows(spark, base).collect():
        if r["song_id"] is not None:
            facts[label[r["song_id"]]] += 1
            plays[label[r["song_id"]]].add(tuple(r[c] for c in charts.PLAY_COLUMNS))
    got = {r["recording_id"]: (r["song_ids"], r["facts"], r["plays"]) for r in jobs.plays_per_recording(spark, base).collect()}
    assert got == {k: (sorted(m), facts[k], len(plays[k])) for k, m in members.items()}


def test_release_links_chain_through_durations(spark):
    """Rows made up for the test: 200.0, 200.9 and 201.8 s connect, 203.0 s does not."""
    rows = [("d", " The  Band", "Song", 200.0), ("c", "the band", "SONG", 200.9), ("b", "The Band", "song ", 201.8),
            ("a", "The Band", "Song", 203.0), ("e", None, "Song", 200.0)]
    catalog = spark.createDataFrame(rows, "song_id string, artist_name string, title string, duration double")
    catalog = catalog.withColumn("duration", F.col("duration").cast("decimal(18,5)"))
    links = {frozenset(r) for r in charts.release_links(catalog).collect()}
    assert links == {frozenset("dc"), frozenset("cb")}


def test_dashboard_extract(spark, small_dir):
    def last_null(row):
        return [x for v in row for x in (v is None, v.encode() if isinstance(v, str) else v if v is not None else 0)]

    wh = jobs.built_star(spark, small_dir, "dashboard_check")
    first = {}
    for name in ("users", "songs", "artists", "time"):
        groups = defaultdict(list)
        for r in wh.read(name).collect():
            groups[r[0]].append(r)
        first[name] = {k: min(rs, key=last_null) for k, rs in groups.items()}
    got = {r["songplay_id"]: r for r in jobs.dashboard_extract(spark, small_dir).collect()}
    facts = wh.read("songplays").collect()
    assert len(got) == len(facts) and facts
    for f in facts:
        row, song, artist = got[f["songplay_id"]], first["songs"].get(f["song_id"]), first["artists"].get(f["artist_id"])
        time = first["time"][f["start_time"]]
        assert (row["hour"], row["weekday"], row["gender"]) == (time["hour"], time["weekday"], first["users"][f["user_id"]]["gender"])
        assert (row["title"], row["year"]) == ((song["title"], song["year"]) if song else (None, None))
        want = (artist["name"], artist["latitude"], artist["longitude"]) if artist else (None, None, None)
        assert (row["artist_name"], row["latitude"], row["longitude"]) == want


def _overlaps(rows):
    spans, sessions = defaultdict(dict), defaultdict(set)
    for user, session, ts in rows:
        lo, hi = spans[user].get(session, (ts, ts))
        spans[user][session] = (min(lo, ts), max(hi, ts))
        sessions[user].add(session)
    out = {}
    for user, open_spans in spans.items():
        points = sorted({t for s in open_spans.values() for t in s})
        counts = [(b - a, sum(lo <= a < hi for lo, hi in open_spans.values())) for a, b in zip(points, points[1:], strict=False)]
        out[user] = (len(sessions[user]), max((n for _, n in counts), default=0), sum(d for d, n in counts if n > 1))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_overlapping_sessions(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    log = read_table(spark, base, "listen_log").where("userId != ''").collect()
    got = {r["user_id"]: tuple(r)[1:] for r in jobs.overlapping_sessions(spark, base).collect()}
    assert got == _overlaps((int(r["userId"]), r["sessionId"], r["ts"]) for r in log)


def test_overlaps_across_days_and_touching_ends(spark):
    """Sessions made up for the test: open for days, touching ends, and single moments."""
    day = 86_400_000
    rows = [("1", 1, 0), ("1", 1, 3 * day), ("1", 2, day // 2), ("1", 2, 2 * day), ("1", 3, 3 * day), ("1", 3, 4 * day),
            ("1", 4, 5), ("2", 5, 7), ("3", 6, 1), ("3", 6, 9), ("3", 7, 9), ("3", 7, 12)]
    log = spark.createDataFrame(rows, "userId string, sessionId bigint, ts bigint")
    got = {str(r["user_id"]): tuple(r)[1:] for r in reports.overlapping_sessions(log).collect()}
    assert got == _overlaps(rows) and got["1"] == (4, 2, 3 * day // 2) and got["3"] == (2, 1, 0)
