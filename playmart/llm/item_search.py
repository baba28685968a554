"""The documents that best match each item of a query set, by one scan for all items' terms.

The terms of all items form an Aho-Corasick automaton, each with a blank at both ends, so that
only whole terms match. Every task scans its documents with it and gets each term's number of
occurrences straight from the text; there is no index of the documents. A first scan counts how
common the terms are, a second one scores the documents and keeps each item's best ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.runtime import materialize, release

#: Bytes that are part of terms: ASCII letters and digits, and all of other characters.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Lower-cases A-Z and turns what separates terms into blanks.
PLAIN = bytes(b if TERM.fullmatch(bytes([b])) else 0x20 for b in bytes(range(256)).lower())
#: Items of one automaton, and the bytes of their texts; larger query sets take several scans.
ITEMS_AT_ONCE, BYTES_AT_ONCE = 5_000, 20_000_000
#: Documents scored at once.
ROWS = 256
#: Groups in which an item's best documents of all tasks are ranked before the final ranking.
GROUPS = 64


class _Terms:
    """The terms of some items: their numbers, an automaton, and for each the items it is in."""

    def __init__(self, texts: list[bytes]) -> None:
        counts = [Counter(text.translate(PLAIN).split()) for text in texts]
        self.number = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
        rows = sorted((self.number[t], item, n) for item, own in enumerate(counts) for t, n in own.items())
        term, self.item, self.repeats = np.array(rows, np.int64).reshape(-1, 3).T.copy()
        self.first = np.searchsorted(term, np.arange(len(self.number) + 1))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for t, i in self.number.items():
            self.automaton.add_word(f" {t.decode('latin-1')} ", i)
        if self.number:
            self.automaton.make_automaton()

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``row, term, tf`` of the terms found, and each text's number of terms of any kind."""
        lengths, per_row, terms, tfs = [], [], [], []
        for text in texts:
            words = (text.as_py() or b"").translate(PLAIN).split()
            lengths.append(len(words))
            line = f" {b' '.join(words).decode('latin-1')} "
            found = Counter(map(itemgetter(1), self.automaton.iter(line))) if self.number else {}
            per_row.append(len(found))
            terms += found.keys()
            tfs += found.values()
        rows = np.repeat(np.arange(len(lengths)), per_row)
        return rows, np.array(terms, np.int64), np.array(tfs, np.int64), np.array(lengths, np.int64)


def _statistics(batches: Iterator[pa.RecordBatch], terms: Broadcast) -> Iterator[pa.RecordBatch]:
    """``term, n``: documents that hold each term; at -1 those with any term, at -2 all their terms."""
    df = np.zeros(len(terms.value.number), np.int64)
    n_docs = n_terms = 0
    for batch in batches:
        _, term, _, lengths = terms.value.found(batch.column("text"))
        df += np.bincount(term, minlength=len(df))
        n_docs += int((lengths > 0).sum())
        n_terms += int(lengths.sum())
    held = np.flatnonzero(df)
    yield pa.RecordBatch.from_arrays([pa.array([*held, -1, -2], pa.int64()), pa.array([*df[held], n_docs, n_terms], pa.int64())], ["term", "n"])


def _best(rows: pa.Table, k: int) -> pa.Table:
    """Each item's ``k`` highest scores, equal ones by key, null keys last."""
    rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("key", "ascending")])
    item = rows.column("item").to_numpy()
    place = np.arange(len(item)) - np.searchsorted(item, item)
    return rows.filter(pa.array(place < k))


def _scores(batches: Iterator[pa.RecordBatch], terms: Broadcast, weight: np.ndarray, n_docs: int, n_terms: int, n_items: int, k: int) -> Iterator[pa.RecordBatch]:
    """``item, key, score`` of each item's best documents among those of the task."""
    own, best = terms.value, None
    width = np.diff(own.first)
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS):
            batch = whole.slice(start, ROWS)
            row, term, tf, lengths = own.found(batch.column("text"))
            m = 25 + 75 * lengths * n_docs // max(n_terms, 1)
            gain = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
            # Each term found counts for all items that have it.
            times = width[term]
            at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - own.first[term], times)
            scores = np.zeros(batch.num_rows * n_items, np.int64)
            np.add.at(scores, np.repeat(row * n_items, times) + own.item[at], np.repeat(gain, times) * own.repeats[at])
            scores = scores.reshape(-1, n_items)
            # Only scores that reach an item's k-th best of this batch can be among its best.
            least = np.partition(scores, -k, axis=0)[-k] if len(scores) > k else np.zeros(n_items, np.int64)
            row, item = np.nonzero((scores >= least) & (scores > 0))
            new = pa.table({"item": item, "key": batch.column("key").take(pa.array(row)), "score": scores[row, item]})
            best = _best(new if best is None else pa.concat_tables([best, new]), k)
    if best is not None:
        yield from best.combine_chunks().to_batches()


def best_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", item_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """``item_key, rank, key, score``: each item's ``k`` highest-scoring documents, best first.

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased.
    Rare terms weigh more, repeats in a document count less and less, and long documents are
    marked down; all but the terms' weights is integer arithmetic. Documents without any of an
    item's terms, and those with a score of 0, are left out. Equal scores rank by ascending key,
    null keys last; repeated documents take a rank each. Items that are equal in key and text
    count once; different texts under one key are ranked apart. Null texts have no terms.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    wanted = materialize(items.select(F.col(item_key).alias("item_key"), F.col(text).cast("binary").alias("text")).distinct(), "search-items")
    size = wanted.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    scans = max(1, -(-size[0] // ITEMS_AT_ONCE), -(-size[1] // BYTES_AT_ONCE))
    ranked = None
    for scan in range(scans):
        some = wanted.where(F.pmod(F.xxhash64("item_key", "text"), F.lit(scans)) == scan).collect()
        terms = spark.sparkContext.broadcast(_Terms([r["text"] or b"" for r in some]))
        counts = texts.select("text").mapInArrow(lambda b, t=terms: _statistics(b, t), "term long, n long")
        counts = {r["term"]: r["n"] for r in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        n_docs, n_terms = counts.pop(-1, 0), counts.pop(-2, 0)
        df = np.zeros(len(terms.value.number))
        df[list(counts)] = list(counts.values())
        weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
        scored = texts.mapInArrow(
            lambda b, t=terms, w=weight, n=n_docs, m=n_terms, i=len(some): _scores(b, t, w, n, m, i, k), f"item long, key {kind}, score long"
        )
        names = spark.createDataFrame([(i, r["item_key"]) for i, r in enumerate(some)], f"item long, item_key {items.schema[item_key].dataType.simpleString()}")
        rows = scored.withColumn("item", F.col("item") + F.lit(scan * 2**32)).join(
            F.broadcast(names.withColumn("item", F.col("item") + F.lit(scan * 2**32))), "item"
        )
        ranked = rows if ranked is None else ranked.unionByName(rows)
    release(wanted)
    order = [F.desc("score"), F.asc_nulls_last("key")]
    part = Window.partitionBy("item", F.pmod(F.xxhash64("key"), F.lit(GROUPS))).orderBy(*order)
    few = ranked.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    last = few.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
    return last.select(F.col("item_key").alias(item_key), "rank", F.col("key").alias(key), "score")
