"""Page sequences that often come before users cancel, compared with all other sessions.

Each session becomes the list of its pages. The frequent paths of those who left are mined with
PrefixSpan. How many of the other sessions contain each path is counted by following all paths from
their common beginnings: a session that lacks a beginning is never looked at for its continuations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.plans.erasure import CANCELLED
from playmart.plans.reports import signed_in
from playmart.runtime import materialize, release

LEAVING_PAGES = ("Cancel", CANCELLED)
PATHS_SCHEMA = "path array<string>, leaving bigint, leaving_share double, other_share double"


def session_pages(log: DataFrame) -> tuple[DataFrame, int]:
    """(``leaver, pages``: a row per session with its pages in order, the number of users who left).

    Equal neighbours count as one page. Of a user with a confirmed cancellation there is only the
    session with the first step of leaving, up to that step; if nothing came before, there is no
    row. Rows without user or page are left out, and repeated rows change nothing.
    """
    rows = log.where(signed_in() & F.col("page").isNotNull()).select(
        "userId", "sessionId", F.struct("ts", "itemInSession", "page").alias("at")
    )
    steps = rows.where(F.col("at.page").isin(*LEAVING_PAGES)).groupBy("userId").agg(
        F.max(F.col("at.page") == CANCELLED).alias("left"), F.min(F.struct("at", "sessionId")).alias("first")
    )
    leavers = materialize(steps.where("left").select("userId", "first"), "leavers")
    own = F.col("sessionId").eqNullSafe(F.col("first.sessionId")) & (F.col("at") < F.col("first.at"))
    kept = rows.join(leavers, "userId", "left").where(F.col("first").isNull() | own)
    in_order = Window.partitionBy("userId", "sessionId").orderBy("at")
    changes = kept.withColumn("before", F.lag("at.page").over(in_order)).where(~F.col("at.page").eqNullSafe(F.col("before")))
    sessions = changes.groupBy("userId", "sessionId").agg(
        F.max(F.col("first").isNotNull()).alias("leaver"), F.array_sort(F.collect_list("at")).alias("visits")
    )
    stored = materialize(sessions.select("leaver", F.col("visits.page").alias("pages")), "session-pages")
    n_leavers = leavers.count()
    release(leavers)
    return stored, n_leavers


def frequent_paths(sequences: DataFrame, at_least: float, max_length: int) -> dict[tuple[str, ...], int]:
    """Paths of up to ``max_length`` pages that ``at_least`` so many rows' ``pages`` contain in order, with gaps.

    They are kept on the driver: there are at most as many as ways to line up ``max_length`` page names.
    """
    rows = sequences.count()
    if not rows:
        return {}
    # A little below the wanted number, which a product of rounded numbers could miss.
    share = max(at_least - 0.5, 0.5) / rows
    found = PrefixSpan(minSupport=share, maxPatternLength=max_length).findFrequentSequentialPatterns(
        sequences.select(F.transform("pages", lambda page: F.array(page)).alias("sequence"))
    )
    return {tuple(r["path"]): r["freq"] for r in found.select(F.flatten("sequence").alias("path"), "freq").collect()}


def containing(sequences: DataFrame, paths: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """How many rows' ``pages`` contain each path. With a path, ``paths`` must hold its beginnings, also the empty one."""
    number = {path: i for i, path in enumerate(paths)}
    longer = defaultdict(list)
    for path in paths:
        if path:
            longer[path[:-1]].append(path)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(len(paths), np.int64)
        for batch in batches:
            lengths = batch["pages"].map(len).to_numpy()
            ends = lengths.cumsum()
            pages = pd.Series(np.concatenate([*batch["pages"], np.array([], object)]))
            places = {page: np.append(where, len(pages)) for page, where in pages.groupby(pages).indices.items()}
            totals[number[()]] += len(batch)
            todo = [((), ends - lengths, ends)]
            while todo:
                path, start, end = todo.pop()
                for next_path in longer[path]:
                    where = places.get(next_path[-1])
                    if where is None:
                        continue
                    found = where[np.searchsorted(where, np.minimum(start, len(pages)))]
                    inside = found < end
                    totals[number[next_path]] += inside.sum()
                    if inside.any():
                        todo.append((next_path, found[inside] + 1, end[inside]))
        yield pd.DataFrame({"i": np.arange(len(paths)), "n": totals})

    counts = sequences.select("pages").mapInPandas(count, "i int, n long").groupBy("i").agg(F.sum("n").alias("n"))
    return dict.fromkeys(paths, 0) | {paths[r["i"]]: r["n"] for r in counts.collect()}


def paths_to_cancelling(log: DataFrame, min_share: float = 0.1, max_length: int = 4) -> DataFrame:
    """Paths that at least ``min_share`` of the users who left took before it, and how common they are elsewhere.

    ``other_share`` is the share of all other users' sessions with the path, 0 without such sessions.
    """
    sessions, leavers = session_pages(log)
    leaving = frequent_paths(sessions.where("leaver"), min_share * leavers, max_length)
    leaving = {path: n for path, n in leaving.items() if n / leavers >= min_share}
    others = containing(sessions.where("not leaver"), [(), *leaving])
    release(sessions)
    rows = [(list(path), n, n / leavers, others[path] / max(others[()], 1)) for path, n in leaving.items()]
    return log.sparkSession.createDataFrame(rows, PATHS_SCHEMA)
