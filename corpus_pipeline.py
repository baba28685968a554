"""From raw documents to training shards: the corpus stages in the order in which they run.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that go on. All but the
last keep the columns of the input; the last adds each row's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import jobs
from playmart.llm.contamination import without_items
from playmart.llm.mixture import training_order
from playmart.llm.quality_model import quality_score, train
from playmart.llm.sharding import shards_in_order
from playmart.llm.simhash import one_of_each_group
from playmart.runtime import materialize, release


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = train(docs, jobs.table(spark, base_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= jobs.GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group with nearly equal SimHash fingerprints."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    return without_items(docs, jobs.table(spark, base_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeats and leaves out documents to meet each source's target, in training order."""
    return training_order(docs)


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Deals the rows into shards that each hold the mixture, in training order."""
    return shards_in_order(docs, jobs.SHARDS)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is stored before the next stage reads it.

    Once it is, the stored result of the stage before is deleted.
    """
    docs = jobs.table(spark, base_dir, "documents")
    for name, stage in STAGES:
        before, docs = docs, materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
        release(before)
    return docs
