"""Benchmark items that occur inside training documents, by MinHash containment search.

Jaccard similarity can't find a short item in a long document, so each item is searched by
how much of it a document contains. Items are partitioned by size. An item keeps its
smallest shingle hashes, as many as its partition needs: a document that has 80 % of the
item's shingles misses less than that number and so has at least one of them. Documents that
have any are compared with the item shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import identity, let, packed
from playmart.runtime import materialize

#: Anything but letters, marks and digits separates words here; case is ignored.
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"
#: Sketch rows that every executor may hold, about 40 MB; larger sketches are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def _windows(text: Column, width: int, make) -> Column:
    """``make(words of a window)`` for each distinct shingle; a shorter text is one shingle."""
    plain = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")
    return let(plain, lambda w: F.array_distinct(F.slice(
        F.transform(w, lambda x, i: make([x, *[F.get(w, i + k) for k in range(1, width)]])),
        1, F.greatest(F.size(w) - (width - 1), F.lit(1)),
    )))


def shingle_hashes(text: Column, width: int) -> Column:
    return _windows(text, width, lambda window: F.xxhash64(*window))


def shingles(text: Column, width: int) -> Column:
    return _windows(text, width, lambda window: F.concat_ws(" ", *window))


def sketches(items: DataFrame, width: int, share: float) -> DataFrame:
    """``item, hash``: the smallest shingle hashes of each item, enough for its size partition.

    Partition p holds items of 2^p to 2^(p + 1) - 1 shingles. Lacking at most a part of
    ``1 - share`` of its shingles, a document can't lack more than that part of the largest
    item, so one hash more suffices.
    """
    sized = items.select("item", F.sort_array(shingle_hashes(F.col("text"), width)).alias("hashes")).where(F.size("hashes") > 0)
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    enough = (F.floor(F.lit(1 - share + 1e-9) * largest) + 1).cast("int")
    return sized.select("item", F.explode(F.slice("hashes", F.lit(1), enough)).alias("hash"))


def contained_items(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text",
    width: int = 5, share: float = 0.8,
) -> DataFrame:
    """``key, item_key, n_shingles, n_shared, containment, id_a, id_b`` of the items found.

    An item is found in a document that has at least ``share`` of its distinct shingles of
    ``width`` words. An item of fewer than ``width`` words is a single shorter shingle, so it is
    found only in documents of just these words, never inside a longer one. Items and
    documents without words match nothing. Repeated items count once, each of repeated
    documents is reported; null keys are reported as they are.
    """
    tests = items.select(F.col(item_key).alias("item_key"), F.xxhash64(item_key, text).alias("item"), F.col(text).alias("text")).distinct()
    sketch = sketches(tests, width, share)
    if sketch.count() <= BROADCAST_ROWS:
        sketch = F.broadcast(sketch)
    hashed = docs.select(*identity(F.col(key), F.col(text)), F.explode(shingle_hashes(F.col(text), width)).alias("hash"))
    candidates = materialize(hashed.join(sketch, "hash").select("id_a", "id_b", "item").distinct(), "item-candidates")
    named = candidates.join(tests.select("item", "item_key", shingles(F.col("text"), width).alias("wanted")), "item")
    whole = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *identity(F.col(key), F.col(text)))
    wanted = named.groupBy("id_a", "id_b").agg(F.collect_list(F.struct("item_key", "wanted")).alias("items"))
    met = whole.join(wanted, ["id_a", "id_b"]).select(
        "key", "id_a", "id_b",
        F.explode(let(shingles(F.col("text"), width), lambda own: F.transform("items", lambda i: F.struct(
            i["item_key"].alias("item_key"),
            F.size(i["wanted"]).alias("n_shingles"),
            F.size(F.array_intersect(i["wanted"], own)).alias("n_shared"),
        )))).alias("i"),
    )
    return met.select(
        F.col("key").alias(key), F.col("i.item_key").alias(item_key), "i.n_shingles", "i.n_shared",
        (F.col("i.n_shared") / F.col("i.n_shingles")).alias("containment"), "id_a", "id_b",
    ).where(F.col("containment") >= share)


def without_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    found = materialize(contained_items(docs, items, key=key, text=text, **options).select("id_a", "id_b").distinct(), "contaminated")
    rows = packed(docs).select("row", *identity(F.col(f"row.{key}"), F.col(f"row.{text}")))
    return rows.join(found, ["id_a", "id_b"], "left_anti").select("row.*")
