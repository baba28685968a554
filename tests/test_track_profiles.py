"""Links despite typing errors, against a comparison of all pairs."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from playmart.plans import jobs
from playmart.sources.tables import read_table


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain(text: str) -> str:
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


def seconds(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.00001"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_links_are_the_best_of_all_pairs(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    songs = defaultdict(set)
    for r in read_table(spark, base, "song_catalog").collect():
        if r["song_id"] and r["artist_name"] is not None and r["title"] is not None and r["duration"] is not None:
            songs[int(r["duration"])].add((r["song_id"], plain(r["artist_name"]), plain(r["title"]), seconds(r["duration"])))
    best: dict[str, tuple] = {}
    for p in read_table(spark, base, "track_profiles").collect():
        if p["artist"] is None or p["title"] is None or p["length"] is None:
            continue
        artist, title, length = plain(p["artist"]), plain(p["title"]), seconds(p["length"])
        for song_id, of, name, duration in {s for t in range(int(length) - 3, int(length) + 4) for s in songs[t]}:
            if abs(duration - length) > 2 or abs(len(of) - len(artist)) > 2 or abs(len(name) - len(title)) > 2:
                continue
            a, t = distance(of, artist), distance(name, title)
            if a <= min(2, len(of) // 5) and t <= min(2, len(name) // 5):
                way = (a + t, abs(duration - length), p["profile_id"], a, t)
                best[song_id] = min(way, best.get(song_id, way))
    got = {r["song_id"]: tuple(r)[1:] for r in jobs.link_track_profiles(spark, base).collect()}
    assert got == {s: (p, a, t, diff) for s, (_, diff, p, a, t) in best.items()} and got


def test_listener_genres(spark, small_dir):
    links = {r["song_id"]: r["profile_id"] for r in jobs.link_track_profiles(spark, small_dir).collect()}
    genres = {r["profile_id"]: {g for g in r["genres"] or () if g is not None} for r in read_table(spark, small_dir, "track_profiles").collect()}
    plays, users, overall, rows = Counter(), Counter(), Counter(), 0
    for r in jobs.fact_rows(spark, small_dir).collect():
        own = genres.get(links.get(r["song_id"]))
        if own:
            rows += 1
            users[r["user_id"]] += 1
            overall.update(own)
            plays.update((r["user_id"], g) for g in own)
    got = {(r["user_id"], r["genre"]): tuple(r)[2:] for r in jobs.listener_genre_profile(spark, small_dir).collect()}
    assert got.keys() == plays.keys()
    for (user, genre), n in plays.items():
        share = n / users[user]
        assert got[user, genre] == (n, pytest.approx(share), pytest.approx(share / (overall[genre] / rows)))
