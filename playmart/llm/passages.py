"""Removal of long passages that repeat across documents, by super-k-mer partitioning.

Every window of 50 words has a minimiser: the word group in it with the smallest hash.
Neighbouring windows mostly share one, so a run of them, a super-k-mer, is described by one
short row. Minimisers seen in a single document can't belong to a shared window; for the
others the run's words travel once, as one packed string, to the minimiser's bucket. There
equal runs, and the windows of different ones, meet by sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.columns import identity, let
from playmart.runtime import materialize

WINDOW = 50
#: Words in a minimiser.
GROUP = 12


class _Hashes(dict):
    """XXH64 of each word, computed once while the word stays in memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def minimiser_runs(words: list[bytes], hashes: dict, window: int, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first, last, minimiser``: runs of windows, by their first words, that share a minimiser."""
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    grams = h.copy()
    done = 1
    while done < group:  # the hash of a word group, from those of its halves
        step = min(done, group - done)
        grams = (grams[: len(grams) - step] * np.uint64(0x9E3779B97F4A7C15)) ^ (grams[step:] >> np.uint64(7)) ^ (grams[step:] << np.uint64(13))
        done += step
    smallest, done, across = grams, 1, window - group + 1
    while done < across:  # the smallest of ``across`` neighbours
        step = min(done, across - done)
        smallest = np.minimum(smallest[: len(smallest) - step], smallest[step:])
        done += step
    first = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
    return first, np.append(first[1:], len(smallest)) - 1, smallest[first].view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch], window: int, group: int) -> Iterator[pa.RecordBatch]:
    """``id_a, id_b, key, first, last, minimiser`` for each run of each text."""
    hashes = _Hashes()
    for batch in batches:
        rows, parts = [], []
        for i, text in enumerate(batch.column("text")):
            words = (text.as_py() or b"").split()
            if len(words) >= window:
                parts.append(minimiser_runs(words, hashes, window, group))
                rows += [i] * len(parts[-1][0])
        own = batch.select(["id_a", "id_b", "key"]).take(pa.array(rows, pa.int64()))
        found = [np.concatenate([p[c] for p in parts]) if parts else np.empty(0, np.int64) for c in range(3)]
        yield pa.RecordBatch.from_arrays(
            [*own.columns, pa.array(found[0], pa.int32()), pa.array(found[1], pa.int32()), pa.array(found[2], pa.int64())],
            ["id_a", "id_b", "key", "first", "last", "minimiser"],
        )


def _pack(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of each listed run as one string, words joined by one blank."""
    for batch in batches:
        rows, packed, runs = [], [], []
        for i, (text, own) in enumerate(zip(batch.column("text"), batch.column("runs"))):
            words = text.as_py().split()
            for run in own.as_py():
                rows.append(i)
                runs.append(run)
                packed.append(b" ".join(words[run["first"] : run["last"] + window]))
        own = batch.select(["id_a", "id_b", "key"]).take(pa.array(rows, pa.int64()))
        kinds = {"first": pa.int32(), "last": pa.int32(), "minimiser": pa.int64()}
        yield pa.RecordBatch.from_arrays(
            [*own.columns, *[pa.array([r[name] for r in runs], kind) for name, kind in kinds.items()], pa.array(packed, pa.binary())],
            ["id_a", "id_b", "key", *kinds, "packed"],
        )


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Word counts and the kept words of each text, given its repeated runs."""
    for batch in batches:
        total, removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or b"").split()
            keep = np.ones(len(words), bool)
            for span in spans.as_py() or ():
                keep[span["first"] : span["last"] + window] = False
            gone = len(words) - int(keep.sum())
            total.append(len(words))
            removed.append(gone)
            kept.append(b" ".join([w for w, k in zip(words, keep.tolist()) if k] if gone else words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["key", "n_words", "n_removed", "kept"],
        )


def repeated_runs(texts: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """``id_a, id_b, first, last``: windows of a text that also start in one with a smaller key.

    ``texts`` has ``id_a, id_b, key, text`` with the text as bytes. Rows without a key have no
    place in the order: they neither lose windows nor take them from others.
    """
    kind = texts.schema["key"].dataType.simpleString()
    ids = f"id_a long, id_b long, key {kind}, first int, last int, minimiser long"
    keyed = texts.where(F.col("key").isNotNull())
    runs = materialize(keyed.mapInArrow(lambda b: _runs(b, window, group), ids), "passage-runs")
    seen = runs.groupBy("minimiser").agg(F.min("key").alias("least"), F.max("key").alias("most"))
    shared = runs.join(seen.where(F.col("least") < F.col("most")).select("minimiser"), "minimiser")
    by_text = shared.groupBy("id_a", "id_b").agg(F.collect_list(F.struct("first", "last", "minimiser")).alias("runs"))
    # All texts are dealt here as they are again for the final cut, so one shuffle serves both.
    travelling = texts.join(by_text, ["id_a", "id_b"]).select("id_a", "id_b", "key", "text", "runs").mapInArrow(
        lambda b: _pack(b, window), f"{ids}, packed binary"
    )
    # Equal runs need no look inside: all but those of the smallest key repeat as a whole.
    alike = F.min("key").over(Window.partitionBy("minimiser", "packed"))
    everything = Window.partitionBy("minimiser")
    mixed = F.min("packed").over(everything) != F.max("packed").over(everything)
    bucket = travelling.repartition("minimiser").withColumn("least", alike).withColumn("mixed", mixed)
    whole = bucket.where(F.col("key") > F.col("least")).select("id_a", "id_b", "first", "last")
    # Where different runs share a minimiser, one of each is opened; a window is known by the digest of its words.
    words = F.split(F.col("packed").cast("string"), " ")
    windows = let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.col("last") - F.col("first")), lambda i: F.unhex(F.sha2(F.array_join(F.slice(w, i + 1, window), " "), 256))
    ))
    opened = bucket.where(F.col("mixed") & (F.col("key") == F.col("least"))).select(
        "minimiser", "id_a", "id_b", "key", "first", F.posexplode(windows).alias("at", "window")
    )
    same = Window.partitionBy("minimiser", "window")
    later = opened.withColumn("least", F.min("key").over(same)).where(F.col("key") > F.col("least"))
    single = later.select("id_a", "id_b", (F.col("first") + F.col("at")).alias("first"))
    return whole.unionByName(single.withColumn("last", F.col("first")))


def without_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, group: int = GROUP
) -> DataFrame:
    """``key, n_words, n_removed, kept``: each text without the passages that start elsewhere first.

    A word goes if it lies in a window of ``window`` words whose sequence also starts in a
    document with a smaller key; windows are judged on the texts as they came. ``kept`` has the
    other words, joined by one blank. Null texts have no words. Repeated rows, and different
    texts under one key, don't take windows from each other. Other columns are left out.
    """
    texts = docs.select(*identity(F.col(key), F.col(text)), F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    spans = repeated_runs(texts, window, group).groupBy("id_a", "id_b").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    kind = docs.schema[key].dataType.simpleString()
    cut = texts.join(spans, ["id_a", "id_b"], "left").select("key", "text", "spans").mapInArrow(
        lambda b: _cut(b, window), f"key {kind}, n_words long, n_removed long, kept string"
    )
    return cut.withColumnRenamed("key", key)

