"""Catalog match diagnostics against a brute-force Python version."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from decimal import Decimal

from playmart.plans import jobs
from playmart.sources.tables import read_table


def _norm(s):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", s).lower().strip())


def _dec(x):
    return None if x is None else Decimal(repr(x)).quantize(Decimal("0.00001"))


def _load(spark, base):
    log = [r for r in read_table(spark, base, "listen_log").collect() if r["page"] == "NextSong"]
    cat = read_table(spark, base, "song_catalog").collect()
    return log, cat


def test_unmatched_reasons(spark, data_root):
    for folder in ("sf0.001", "odd"):
        base = f"{data_root}/{folder}"
        log, cat = _load(spark, base)
        exact = {(c["artist_name"], c["title"], _dec(c["duration"])) for c in cat}
        names = {(c["artist_name"], c["title"]) for c in cat}
        normed = {(_norm(a), _norm(t)) for a, t in names if a is not None and t is not None}
        plays, songs = defaultdict(int), defaultdict(set)
        for r in log:
            a, s, n = r["artist"], r["song"], _dec(r["length"])
            if a is not None and s is not None and n is not None and (a, s, n) in exact:
                why = "matched"
            elif a is None or s is None or n is None:
                why = "null_field"
            elif (a, s) in names:
                why = "length_differs"
            elif (_norm(a), _norm(s)) in normed:
                why = "text_differs"
            else:
                why = "unknown"
            plays[why] += 1
            if a is not None and s is not None:
                songs[why].add((a, s))
        want = {k: (plays[k], len(songs[k])) for k in plays}
        got = {r["reason"]: (r["plays"], r["songs"]) for r in jobs.unmatched_plays_report(spark, base).collect()}
        assert got == want


def test_near_matches(spark, small_dir):
    log, cat = _load(spark, small_dir)
    exact = {(c["artist_name"], c["title"], _dec(c["duration"])) for c in cat}
    triples = defaultdict(int)
    for r in log:
        t = (r["artist"], r["song"], _dec(r["length"]))
        if None not in t and t not in exact:
            triples[t] += 1
    want = {}
    for (a, s, n), count in triples.items():
        for c in cat:
            if c["song_id"] is None or c["artist_name"] is None or c["title"] is None:
                continue
            d = _dec(c["duration"])
            if (_norm(c["artist_name"]), _norm(c["title"])) == (_norm(a), _norm(s)) and abs(n - d) <= 1:
                key = (a, s, n, c["song_id"])
                want[key] = (min(d, want.get(key, (d,))[0]), count)
    got = {(r["artist"], r["song"], r["length"], r["song_id"]): (r["duration"], r["plays"])
           for r in jobs.near_match_plays(spark, small_dir).collect()}
    assert got == want
