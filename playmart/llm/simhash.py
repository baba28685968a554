"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits. Fifteen bit masks, built from the non-zero vectors of a binary
code, are such that any two fingerprints differing in at most three bits agree on at least
one whole mask, so bucketing by masked bits finds every such pair with certainty. Buckets
with many fingerprints are split again by the same construction over the bits their mask
leaves open; what is left then fits one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import identity, packed
from playmart.operators.graph import smallest_reachable
from playmart.runtime import materialize

BITS = 64
HASH_SEED = 42
#: Buckets with more fingerprints are split by a second set of masks.
CROWDED = 2_000
#: Shingle hashes whose bits are added up at once.
CHUNK = 1 << 18


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit number.

    A-Z are lower-cased; words are what blanks separate; shingles of ``width`` words count as
    often as they occur. A bit is 1 if it is set in more than half of the shingles' XXH64
    values. A shorter text is one shingle; a text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(width, len(words))
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - width + 1].tolist()
    stops = (ends[width - 1 :] - 1).tolist()
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), CHUNK):
        digests = b"".join([xxhash.xxh64_digest(line[a:b], HASH_SEED) for a, b in zip(starts[i : i + CHUNK], stops[i : i + CHUNK])])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(text: Column, width: int = 3) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def covering_masks(radius: int, among: int = (1 << BITS) - 1) -> list[int]:
    """2^(radius + 1) - 1 masks over the bits of ``among``.

    Any set of at most ``radius`` bits lies outside at least one of them: each bit gets a
    non-zero vector of ``radius + 1`` binary digits, each mask belongs to such a vector v and
    holds the bits whose vector has an odd number of digits in common with v. The vectors of
    ``radius`` bits can't span the whole space, so some v is orthogonal to all of them.
    """
    n = (1 << (radius + 1)) - 1
    bits = [b for b in range(BITS) if among >> b & 1]
    vector = {b: 1 + i % n for i, b in enumerate(bits)}
    return [sum(1 << b for b in bits if (vector[b] & v).bit_count() % 2) for v in range(1, n + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _keyed(df: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
    """A row for each fingerprint and mask: ``fp, table, bucket``; masks come with their table number."""
    tables = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(_signed(m)).cast("long").alias("mask")) for t, m in masks])
    return df.select("fp", F.explode(tables).alias("t")).select(
        "fp", F.col("t.table").alias("table"), F.col("fp").bitwiseAND(F.col("t.mask")).alias("bucket")
    )


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the fingerprints of each bucket as far as they differ in at most ``radius`` bits.

    A bucket of n fingerprints gives less than n links: each newly reached fingerprint is linked
    to the one it was reached from.
    """
    for batch in batches:
        src, dst = [], []
        for members in batch.column("members"):
            waiting = np.array(members.as_py(), np.int64)
            while len(waiting) > 1:
                reached, waiting = [waiting[0]], waiting[1:]
                while reached and len(waiting):
                    at = reached.pop()
                    near = np.bitwise_count((waiting ^ at).view(np.uint64)) <= radius
                    found = waiting[near]
                    src += [int(at)] * len(found)
                    dst += found.tolist()
                    reached += found.tolist()
                    waiting = waiting[~near]
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])


def fingerprint_links(fps: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``src, dst`` between distinct fingerprints ``fp`` that connect all within ``radius`` bits.

    Two fingerprints are connected by links exactly if a chain of steps of at most ``radius``
    bits leads from one to the other. ``fps`` should be stored, as it is read twice.
    """
    masks = covering_masks(radius)
    keyed = _keyed(fps, list(enumerate(masks)))
    sizes = keyed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    shared = keyed.join(sizes, ["table", "bucket"])
    small = shared.where(F.col("n") <= CROWDED).select("fp", "table", "bucket")
    # Within a crowded bucket the masked bits are equal, so the open bits decide.
    finer = [
        (1000 * (t + 1) + i, m | inner) for t, m in enumerate(masks)
        for i, inner in enumerate(covering_masks(radius, ~m & ((1 << BITS) - 1)))
    ]
    crowded = shared.where(F.col("n") > CROWDED).select("fp", "table")
    seconds = F.create_map(*[
        x for t in range(len(masks))
        for x in (F.lit(t), F.array(*[F.struct(F.lit(u).alias("table"), F.lit(_signed(m)).cast("long").alias("mask")) for u, m in finer if u // 1000 == t + 1]))
    ])
    split = crowded.select("fp", F.explode(seconds[F.col("table")]).alias("t")).select(
        "fp", F.col("t.table").alias("table"), F.col("fp").bitwiseAND(F.col("t.mask")).alias("bucket")
    )
    buckets = small.unionByName(split).groupBy("table", "bucket").agg(F.collect_list("fp").alias("members"))
    return (
        buckets.where(F.size("members") > 1)
        .select("members")
        .mapInArrow(lambda batches: _bucket_links(batches, radius), "src long, dst long")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, radius: int = 3
) -> DataFrame:
    """``key, fingerprint, component_id, group, id_a, id_b`` for each row of ``docs``.

    Documents are in one group if a chain of steps of at most ``radius`` differing bits joins
    their fingerprints. ``group`` is the group's smallest fingerprint, ``component_id`` its
    smallest key: null only if all its keys are. Null and blank texts share fingerprint zero.
    Repeated rows stay; other columns are left out. ``id_a, id_b`` identify key and text.
    """
    marked = materialize(
        docs.select(F.col(key).alias("key"), *identity(F.col(key), F.col(text)), fingerprints(F.col(text), width).alias("fp")),
        "fingerprints",
    )
    classes = materialize(marked.groupBy("fp").agg(F.min("key").alias("first")), "fingerprint-classes")
    labels = smallest_reachable(fingerprint_links(classes.select("fp"), radius))
    labelled = classes.join(labels, F.col("fp") == F.col("id"), "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("group")
    )
    names = labelled.groupBy("group").agg(F.min("first").alias("component_id"))
    groups = labelled.join(names, "group").select("fp", "group", "component_id")
    return marked.join(groups, "fp").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "group", "id_a", "id_b"
    )


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without near duplicates: of each group, the row with the smallest key stays.

    Rows without a key come last; repeated rows count as one.
    """
    groups = near_duplicate_groups(docs, key, text, **options)
    rank = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), "id_a", "id_b")
    best = groups.groupBy("group").agg(F.min(rank).alias("best")).select("best.id_a", "best.id_b")
    rows = packed(docs).select("row", *identity(F.col(f"row.{key}"), F.col(f"row.{text}")))
    return rows.join(best, ["id_a", "id_b"], "left_semi").dropDuplicates(["id_a", "id_b"]).select("row.*")
