"""Graphs against brute force; sketches and samples within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from playmart.operators import graph, sketches
from playmart.plans import jobs
from playmart.sources.tables import read_table


def _fact_pairs(spark, base):
    fact = jobs.fact_rows(spark, base)
    nodes = sorted(r[0] for r in graph.nodes_of(fact).collect())
    edges = [(r["src"], r["dst"], r["w"]) for r in graph.transitions(fact).collect()]
    return nodes, edges


def test_pagerank_matches_power_iteration(spark, small_dir):
    nodes, edges = _fact_pairs(spark, small_dir)
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        nr = 0.15 / n + 0.85 * (m @ np.divide(r, out, out=np.zeros(n), where=out > 0) + dangling / n)
        if np.abs(nr - r).sum() < 1e-13:
            r = nr
            break
        r = nr
    got = {row["artist_id"]: row["rank"] for row in jobs.artist_transition_pagerank(spark, small_dir).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_long_chain_and_hub_reach_their_smallest_node(spark):
    chain = [(i, i + 1) for i in range(100, 3100)]
    hub = [(5000, i) for i in range(5001, 5400)] + [(7, 5399), (9, 9)]
    got = dict(graph.smallest_reachable(spark.createDataFrame(chain + hub, "src long, dst long")).collect())
    expected = {i: 100 for i in range(101, 3101)} | {i: 7 for i in range(5000, 5400)}
    assert got == expected


def test_no_edges_give_no_labels(spark):
    assert graph.smallest_reachable(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_components_match_union_find(spark, small_dir):
    nodes, edges = _fact_pairs(spark, small_dir)
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r["artist_id"]: (r["component"], r["size"]) for r in jobs.artist_components(spark, small_dir).collect()}
    assert got == want


def test_cooccurrence_pairs_brute_force(spark, small_dir):
    fact = jobs.fact_rows(spark, small_dir).where(F.col("song_id").isNotNull())
    sessions = defaultdict(set)
    for r in fact.select("user_id", "session_id", "song_id").collect():
        sessions[(r[0], r[1])].add(r[2])
    counts = Counter()
    for songs in sessions.values():
        s = sorted(songs)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                counts[(s[i], s[j])] += 1
    want = {k: v for k, v in counts.items() if v >= 3}
    got = {(r[0], r[1]): r[2] for r in jobs.song_cooccurrence_pairs(spark, small_dir).collect()}
    assert got == want


def test_approx_distinct_within_ten_percent(spark, mid_dir):
    exact = {r["day"]: r["active_users"] for r in jobs.daily_active_users(spark, mid_dir).collect()}
    for r in jobs.approx_distinct_listeners_daily(spark, mid_dir).collect():
        assert abs(r["listeners"] - exact[r["day"]]) <= 0.1 * exact[r["day"]]
    log = read_table(spark, mid_dir, "listen_log")
    plays = log.where((F.col("page") == "NextSong") & (F.col("userId") != "") & F.col("artist").isNotNull() & F.col("song").isNotNull())
    exact = {r[0]: r[1] for r in plays.groupBy(F.col("userId").cast("int")).agg(F.countDistinct("artist", "song")).collect()}
    for r in jobs.approx_distinct_songs_per_user(spark, mid_dir).collect():
        assert abs(r["songs"] - exact[r["user_id"]]) <= 0.1 * exact[r["user_id"]]


def test_quantile_ranks(spark, mid_dir):
    log = read_table(spark, mid_dir, "listen_log")
    rows = log.where((F.col("page") == "NextSong") & F.col("length").isNotNull() & F.col("level").isin("free", "paid"))
    values = defaultdict(list)
    for r in rows.select("level", "length").collect():
        values[r[0]].append(r[1])
    got = jobs.approx_play_length_quantiles(spark, mid_dir).collect()
    assert len(got) == 6
    for r in got:
        v = np.array(values[r["level"]])
        n = len(v)
        assert (v <= r["value"]).sum() >= (r["p"] - 0.01) * n
        assert (v < r["value"]).sum() <= (r["p"] + 0.01) * n


def test_heavy_hitters(spark, mid_dir):
    log = read_table(spark, mid_dir, "listen_log")
    plays = log.where((F.col("page") == "NextSong") & F.col("artist").isNotNull() & F.col("song").isNotNull())
    n = plays.count()
    exact = {(r[0], r[1]): r[2] for r in plays.groupBy("artist", "song").count().collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_heavy_hitter_songs(spark, mid_dir).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    for k, est in got.items():
        assert exact[k] >= 0.005 * n and abs(est - exact[k]) <= 0.005 * n


def test_stratified_sample(spark, mid_dir):
    log = read_table(spark, mid_dir, "listen_log")
    a = jobs.sample_plays_by_level(spark, mid_dir)
    b = jobs.sample_plays_by_level(spark, mid_dir)
    assert sorted(a.collect()) == sorted(b.collect())
    eligible = log.where((F.col("page") == "NextSong") & F.col("level").isin("free", "paid"))
    sizes = dict(eligible.groupBy("level").count().collect())
    kept = dict(a.groupBy("level").count().collect())
    for level, f in {"free": 0.01, "paid": 0.05}.items():
        n = sizes[level]
        assert abs(kept.get(level, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    key = ["userId", "sessionId", "itemInSession", "ts", "level"]
    pool = Counter(tuple(r) for r in eligible.select(*key).collect())
    assert not Counter(tuple(r) for r in a.select(*key).collect()) - pool


def test_copies_of_a_play_are_drawn_one_by_one(spark):
    play = ["NextSong", "1", 1, 1, 1, "paid"]
    log = spark.createDataFrame([play], "page string, userId string, sessionId long, itemInSession long, ts long, level string")
    log = log.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))).drop("copy")
    kept = sketches.sample_plays_by_level(log)
    assert kept.columns == ["userId", "sessionId", "itemInSession", "ts", "level"]
    assert abs(kept.count() - 1000) <= 4 * math.sqrt(20_000 * 0.05 * 0.95)


def test_sketches_have_no_python_udf(spark, mid_dir):
    log = read_table(spark, mid_dir, "listen_log")
    plan = sketches.approx_distinct_listeners_daily(log)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_transitions_brute_force(spark, small_dir):
    fact = jobs.fact_rows(spark, small_dir).where(F.col("artist_id").isNotNull())
    rows = sorted(
        (r["user_id"], r["session_id"], r["start_time"], r["song_id"] or "", r["song_id"] is not None, r["artist_id"])
        for r in fact.collect()
    )
    want = Counter()
    for a, b in zip(rows, rows[1:]):
        if a[:2] == b[:2] and a[5] != b[5]:
            want[(a[5], b[5])] += 1
    got = {(r["src"], r["dst"]): r["w"] for r in graph.transitions(fact).collect()}
    assert got == dict(want)
