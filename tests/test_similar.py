"""Songs that sound alike against all distances; timbres are made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from playmart.plans import jobs
from playmart.sources.tables import read_table


def _check(result, songs: dict[str, tuple[int, np.ndarray]], k: int = 10) -> float:
    """Checks lists and distances; the share of rows no farther than the exact last neighbour."""
    lists: dict[str, list] = {}
    for r in result.collect():
        lists.setdefault(r["song_id"], []).append((r["rank"], r["distance"], r["similar_song_id"]))
    ids = sorted(songs)
    profile = np.array([songs[s][0] for s in ids])
    at = np.stack([songs[s][1] for s in ids])
    good = total = 0
    for i, song in enumerate(ids):
        apart = np.sqrt(((at - at[i]) ** 2).sum(1))
        candidates = np.sort(apart[profile != profile[i]])[:k]
        found = sorted(lists.pop(song, []))
        assert [rank for rank, _, _ in found] == list(range(1, len(candidates) + 1))
        assert len({other for _, _, other in found}) == len(found) and [d for _, d, _ in found] == sorted(d for _, d, _ in found)
        for _, distance, other in found:
            assert songs[other][0] != songs[song][0]
            assert abs(distance - apart[ids.index(other)]) < 1e-9
            good += distance <= candidates[-1] + 1e-9
            total += 1
    assert not lists
    return good / max(total, 1)


def _tables(spark, songs):
    links = spark.createDataFrame([(s, p) for s, (p, _) in songs.items()], "song_id string, profile_id long")
    timbres = {p: at.tolist() for p, at in songs.values()}
    return links, timbres, "profile_id long, timbre array<double>"


def test_catalog(spark, small_dir):
    timbre = F.col("timbre")
    rows = jobs.link_track_profiles(spark, small_dir).join(read_table(spark, small_dir, "track_profiles"), "profile_id").where(timbre.isNotNull())
    songs = {r["song_id"]: (r["profile_id"], np.array(r["timbre"])) for r in rows.collect() if len(r["timbre"]) == 12 and None not in r["timbre"]}
    assert _check(jobs.soundalike_songs(spark, small_dir), songs) >= 0.9
