"""Clustered storage and the sources of fact rows, recounted in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from playmart.operators import star
from playmart.plans import jobs
from playmart.sources.tables import log_as_staging, read_table, staged_catalog


@pytest.mark.parametrize("files", [64, 9])
def test_filters_skip_most_of_the_clustered_fact(spark, mid_dir, monkeypatch, files):
    kept = []
    monkeypatch.setattr(jobs, "_warehouse", lambda *a, make=jobs._warehouse: kept.append(make(*a)) or kept[-1])
    got = {r["column_name"]: r["read_share"] for r in jobs.write_clustered_songplays(spark, mid_dir, files).collect()}
    stored = kept[0].read("songplays")
    by_file = defaultdict(list)
    for r in stored.select("_metadata.file_path", F.to_date("start_time").alias("start_time"), "song_id").collect():
        by_file[r[0]].append(r)
    assert len(by_file) <= files
    total = sum(map(len, by_file.values()))
    for column in ("start_time", "song_id"):
        spans = []
        for rows in by_file.values():
            known = [r[column] for r in rows if r[column] is not None]
            spans += [(min(known), max(known), len(rows))] if known else []
        values = {r[column] for rows in by_file.values() for r in rows} - {None}
        share = sum(n for v in values for low, high, n in spans if low <= v <= high) / total / len(values)
        assert got[column] == pytest.approx(share)
        assert files < 64 or share <= 0.35
    fact = jobs.assign_songplay_ids(spark, mid_dir)
    assert stored.count() == fact.count() and stored.exceptAll(fact).isEmpty()


def test_every_fact_row_names_its_files(spark, small_dir):
    got = {r["songplay_id"]: (r["log_records"], r["log_files"], r["song_files"]) for r in jobs.trace_fact_sources(spark, small_dir).collect()}
    log = log_as_staging(read_table(spark, small_dir, "listen_log"), F.col("src_file")).where("page = 'NextSong'")
    songs = defaultdict(lambda: defaultdict(set))
    for s in staged_catalog(spark, small_dir).collect():
        songs[s["artist_name"], s["title"], s["duration"]][s["song_id"], s["artist_id"]].add(s["src_file"])
    want = defaultdict(lambda: [0, set(), set()])
    for e in log.select("*", star.millis_to_second(F.col("ts")).alias("second")).collect():
        for (song, artist), files in songs.get((e["artist"], e["song"], e["length"]), {}).items():
            row = want[e["second"], e["userId"], e["level"], song, artist, e["sessionId"], e["location"], e["userAgent"]]
            row[0] += 1
            row[1].add(e["src_file"])
            row[2] |= files
    keys = {r["songplay_id"]: tuple(r[c] for c in star.FACT_COLUMNS) for r in jobs.assign_songplay_ids(spark, small_dir).collect()}
    assert got == {i: (want[k][0], sorted(want[k][1]), sorted(want[k][2])) for i, k in keys.items()} and len(want) == len(keys)
