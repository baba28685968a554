"""The artist transition graph: edges, PageRank and connected components.

Edges come from consecutive plays within a listening session. Iterative algorithms run as
one DataFrame job per step over the edge list, which is small next to the log (bounded by
distinct artist pairs). Each step's result is written to the shared checkpoint folder, so
plans stay short and a lost executor only reruns the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.timefns import epoch
from playmart.operators.sequences import with_next
from playmart.runtime import materialize, release


def transitions(fact: DataFrame) -> DataFrame:
    """Weighted directed edges a -> b between consecutive different artists of a session."""
    rows = fact.where(F.col("artist_id").isNotNull()).select(
        "user_id", "session_id", "song_id", "artist_id",
        F.timestamp_diff("MILLISECOND", epoch(), F.col("start_time")).alias("t"),
    )
    order = [F.col("t").asc_nulls_first(), F.col("song_id").asc_nulls_first(), F.col("artist_id")]
    nxt = with_next(rows, ["user_id", "session_id"], "t", order, ["artist_id"], prefix="next_")
    pairs = nxt.select(F.col("artist_id").alias("src"), F.col("next_artist_id").alias("dst"))
    pairs = pairs.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def nodes_of(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("artist_id").isNotNull()).select(F.col("artist_id").alias("id")).distinct()


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10
) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    Iterates until the total absolute change is below ``tol``; every step shrinks the change
    by at least ``damping``, so that point is always reached. Per step the only values
    brought to the driver are two scalars (the change and the dangling mass).
    """
    nodes = materialize(nodes, "pr-nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("artist_id"), F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    norm = materialize(
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")), "pr-edges"
    )
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = materialize(
        nodes.join(has_out, "id", "left").select(
            "id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("r")
        ),
        "pr-ranks",
    )
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
    previous = ranks
    while True:
        contrib = ranks.join(norm, ranks["id"] == norm["src"]).groupBy("dst").agg(
            F.sum(F.col("r") * F.col("p")).alias("c")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib, ranks["id"] == contrib["dst"], "left").select(
            "id", "has_out", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("r"),
            F.col("r").alias("old"),
        )
        new = materialize(new, "pr-ranks")
        stats = new.agg(
            F.sum(F.abs(F.col("r") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("r"))), F.lit(0.0)).alias("dangling"),
        ).first()
        release(previous)
        previous = new
        ranks = new.drop("old")
        dangling = stats["dangling"]
        if stats["delta"] < tol:
            break
    return ranks.select(F.col("id").alias("artist_id"), F.col("r").alias("rank"))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Columns ``id, label``: for every node of ``edges (src, dst)``, the smallest node it reaches.

    Edges count in both directions. A node that is itself the smallest of its component has
    no row. Alternates two contractions until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. The number of steps
    grows with the logarithm of the component size, and each step only aggregates and joins
    on node keys, so hubs are combined before the shuffle and split by adaptive joins.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    )
    current = materialize(pairs.distinct(), "cc-edges")
    seen = _edge_mark(current)
    while seen["n"]:
        both = current.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            current.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where(F.col("v") > F.col("u")).join(nearest, "u").select(
            F.col("v").alias("hi"), F.col("m").alias("lo")
        ).distinct()
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(lowest, "hi").where(F.col("lo") != F.col("m")).select(
            F.col("lo").alias("hi"), F.col("m").alias("lo")
        )
        contracted = smaller.unionByName(lowest.select("hi", F.col("m").alias("lo"))).distinct()
        following = materialize(contracted, "cc-edges")
        release(current)
        current = following
        mark = _edge_mark(current)
        if mark == seen:
            break
        seen = mark
    return current.select(F.col("hi").alias("id"), F.col("lo").alias("label"))


def _edge_mark(edges: DataFrame) -> dict:
    """Count and order-free checksum of an edge list; equal marks mean equal lists."""
    h = F.xxhash64("hi", "lo")
    return edges.agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(h).alias("x"), F.sum(h.cast("decimal(38,0)")).alias("s")
    ).first().asDict()


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components (undirected) labelled by their smallest id, with sizes."""
    labels = nodes.join(smallest_reachable(edges), "id", "left").select(
        "id", F.coalesce("label", "id").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("artist_id"), F.col("label").alias("component"), "size"
    )


def cooccurring_pairs(fact: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Pairs of songs in the same session and the number of sessions holding both.

    A song held by fewer than ``min_sessions`` sessions cannot be in a qualifying pair, so
    such songs are removed before the self-join; only songs of one session are paired.
    """
    held = fact.where(F.col("song_id").isNotNull()).select("user_id", "session_id", "song_id").distinct()
    frequent = held.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sessions)
    held = materialize(held.join(frequent.select("song_id"), "song_id", "left_semi"), "cooc-held")
    a = held.select("user_id", "session_id", F.col("song_id").alias("song_a"))
    b = held.select("user_id", "session_id", F.col("song_id").alias("song_b"))
    pairs = a.join(b, ["user_id", "session_id"]).where(F.col("song_a") < F.col("song_b"))
    return (
        pairs.groupBy("song_a", "song_b")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .where(F.col("sessions") >= min_sessions)
    )
