"""The join that takes frequent keys apart gives what a plain join gives."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.operators import joins
from playmart.plans import jobs


@pytest.mark.parametrize("limit", [joins.BROADCAST_ROWS, 1])
def test_equals_a_plain_join(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    rows = spark.range(4000).select(
        F.col("id").alias("n"), F.when(F.col("id") % 3 > 0, F.lit("hit")).when(F.col("id") % 7 > 0, (F.col("id") % 50).cast("string")).alias("a"),
        F.when(F.col("id") % 11 > 0, F.lit(1)).alias("b"),
    )
    others = spark.createDataFrame(
        [("hit", 1, "x"), ("hit", 1, "y"), ("hit", 2, "z"), ("hit", None, "w"), (None, 1, "v"), (None, None, "u"), *[(str(i), 1, "t") for i in range(40)]],
        "c string, d int, e string",
    )
    got = joins.join_hot_keys_apart(rows, others, [("a", "c"), ("b", "d")], share=0.05)
    want = rows.join(others, (F.col("a") == F.col("c")) & (F.col("b") == F.col("d")))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect())) and want.count() > 4000
    assert joins.join_hot_keys_apart(rows.limit(0), others, [("a", "c"), ("b", "d")]).count() == 0


def test_plays_match_as_without_it(spark, mid_dir):
    columns = ["ts", "userId", "sessionId", "itemInSession", "song_id", "artist_id"]
    got = jobs.plays_with_hot_songs_apart(spark, mid_dir)
    want = jobs.match_plays_to_catalog(spark, mid_dir).select(*[F.col(c).cast(got.schema[c].dataType) for c in columns])
    assert Counter(map(tuple, got.select(*columns).collect())) == Counter(map(tuple, want.collect()))
