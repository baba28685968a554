"""Paths before cancelling against a plain count; the log rows are made up for the first test."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, groupby

from pyspark.sql import functions as F

from playmart.operators.page_paths import paths_to_cancelling
from playmart.sources.tables import read_table

CONFIRMED = "Cancellation Confirmation"


def _expected(rows, min_share, max_length):
    by_user = defaultdict(set)
    for r in rows:
        if r["userId"] and r["page"]:
            by_user[r["userId"]].add((r["ts"], r["itemInSession"], r["page"], r["sessionId"]))
    leaving, others = [], []
    for visits in by_user.values():
        sessions = defaultdict(list)
        for ts, item, page, session in sorted(visits):
            sessions[session].append((ts, item, page))
        if any(page == CONFIRMED for _, _, page, _ in visits):
            first = min(v for v in visits if v[2] in ("Cancel", CONFIRMED))
            leaving.append([v[2] for v in sessions[first[3]] if v < first[:3]])
        else:
            others += [[v[2] for v in s] for s in sessions.values()]

    def counts(sequences):
        n = Counter()
        for pages in sequences:
            pages = [page for page, _ in groupby(pages)]
            n.update({path for size in range(1, max_length + 1) for path in combinations(pages, size)})
        return n

    ours, theirs = counts(leaving), counts(others)
    return {
        path: (n, n / len(leaving), theirs[path] / max(len(others), 1)) for path, n in ours.items() if n / len(leaving) >= min_share
    }


def _found(df):
    return {tuple(r["path"]): (r["leaving"], r["leaving_share"], r["other_share"]) for r in df.collect()}


def _visits(spark, visits):
    rows = [(user, session, ts, ts, page) for user, session, pages in visits for ts, page in enumerate(pages)]
    return spark.createDataFrame(rows, "userId string, sessionId long, ts long, itemInSession long, page string")


def test_small_log(spark):
    log = _visits(spark, [
        ("1", 1, ["Home", "Help", "Help", "Home", "Cancel", CONFIRMED, "Home"]),
        ("2", 2, ["Cancel", CONFIRMED]),
        ("3", 3, ["Help", "Home", CONFIRMED]),
        ("4", 4, ["Home", "Cancel", "Help", "Home"]),
        ("4", 5, ["Home"]),
        ("", 6, ["Help", "Home"]),
        (None, 6, ["Help", "Home"]),
    ])
    log = log.unionByName(log.limit(3))
    found = _found(paths_to_cancelling(log, 0.5, 3))
    assert found == {("Home",): (2, 2 / 3, 1.0), ("Help",): (2, 2 / 3, 0.5), ("Help", "Home"): (2, 2 / 3, 0.5)}
    assert found == _expected(log.collect(), 0.5, 3)


def test_nobody_left_or_nobody_else(spark):
    assert _found(paths_to_cancelling(_visits(spark, [("1", 1, ["Home", "Cancel"])]))) == {}
    assert _found(paths_to_cancelling(_visits(spark, [("1", 1, [CONFIRMED])]))) == {}
    assert _found(paths_to_cancelling(_visits(spark, [("1", 1, ["Home", CONFIRMED])]))) == {("Home",): (1, 1.0, 0.0)}


def test_log_with_short_paths(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        log = read_table(spark, folder, "listen_log").select("userId", "sessionId", "ts", "itemInSession", "page")
        log = log.where(F.col("page") != "NextSong")  # the plain count lists all choices of pages, so sessions must be short
        assert _found(paths_to_cancelling(log, 0.1, 3)) == _expected(log.collect(), 0.1, 3)
