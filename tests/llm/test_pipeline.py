"""The pipeline's stages one by one on made-up documents, and its order of training."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playmart.llm import byte_bpe, token_totals
from playmart.llm.mixture import training_order
from playmart.llm.sharding import shards_in_order
from playmart.runtime import materialize


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts of three sources, each text different, with odd rows."""
    rng = random.Random(8)
    rows = [(i, f"{i} " + "word " * rng.randint(5, 60), "en", f"s{min(i % 7, 2)}", 0) for i in range(900)]
    rows += [(None, "no key", "en", "s1", 0), (900, None, None, None, 0), (901, "", "en", "s0", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4)


def test_slots_follow_the_training_order(docs):
    stored = materialize(training_order(docs), "ordered")
    due = [tuple(r) for r in stored.select("_metadata.file_name", "_metadata.row_index", "doc_id", "source").collect()]
    order = defaultdict(list)
    for place, (_, _, key, _) in enumerate(sorted(due, key=lambda r: r[:2])):
        order[key].append(place)
    got = shards_in_order(stored, 4).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[2] for r in due)
    for shard in range(4):
        own = sorted((r for r in got if r["shard"] == shard), key=lambda r: r["slot"])
        assert [r["slot"] for r in own] == list(range(len(own))) and abs(len(own) - len(got) / 4) <= 1
        last, seen = -1, Counter()
        for r in own:
            place = min(p for p in order[r["doc_id"]] if p > last)
            last = place
            seen[r["source"]] += 1
        for source, n in seen.items():
            assert abs(n - sum(r["source"] == source for r in got) / 4) <= 2
    twice = [p for p in order.values() if len(p) == 2]
    assert twice and min(b - a for a, b in twice) > len(got) / 10
    assert shards_in_order(materialize(docs.limit(0), "empty"), 4).count() == 0


def test_whole_pipeline(spark, small_dir):
    before = None
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, materialize(stage(spark, docs, small_dir), "stage")
        if name != "sharding":
            assert docs.columns == columns
        if name not in ("source mixture", "sharding"):
            assert docs.exceptAll(before).isEmpty() and 0 < docs.count() <= before.count()
    assert docs.columns == [*columns, "shard", "slot"] and docs.count() == before.count()
    whole = corpus_pipeline.run(spark, small_dir)
    assert whole.exceptAll(docs).isEmpty() and whole.count() == docs.count()


def test_long_white_space_is_counted(spark):
    texts = ["a b", " " * 1_000_000, "x" + "\n" * 50_000 + " y", None, " " * 12_000 + "tail"]
    vocabulary = token_totals.default_vocabulary()
    with open(vocabulary, "rb") as file:
        codec = byte_bpe.Codec(file.read())
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r[0]: r[1] for r in frame.select("text", token_totals.token_count(spark, F.col("text"), vocabulary)).collect()}
    assert got == {t: len(next(codec.encode([t or ""]))) // 4 for t in texts}


def test_empty_batches_are_noted(spark, tmp_path):
    docs = spark.createDataFrame([("s", "en", "a b")], "source string, lang string, text string")
    signed = token_totals.changes(docs, 1, "t", token_totals.default_vocabulary())
    assert token_totals.commit(signed.limit(0), str(tmp_path / "store"), "first")
    assert not token_totals.commit(signed, str(tmp_path / "store"), "first")
    assert token_totals.totals(spark, str(tmp_path / "store")).count() == 0
    assert token_totals.commit(signed, str(tmp_path / "store"), "second")
    assert token_totals.totals(spark, str(tmp_path / "store")).first()["n_docs"] == 1
