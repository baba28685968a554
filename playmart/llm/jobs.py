"""Corpus jobs over a folder with ``documents``, ``pages``, ``benchmark`` and ``labels`` tables.

Each takes ``(spark, base_dir)`` and applies one operator, with production settings, to the
whole table that it is meant for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import byte_bpe, quality_rules
from playmart.llm.columns import count_words
from playmart.llm.contamination import contained_items
from playmart.llm.item_search import best_documents
from playmart.llm.main_text import extracted
from playmart.llm.mixture import plan_mixture
from playmart.llm.page_archive import read_archive, write_archive
from playmart.llm.passages import without_repeats
from playmart.llm.quality_model import in_held_out_fold, quality_score, train
from playmart.llm.sharding import interleaved_shards
from playmart.llm.simhash import near_duplicate_groups
from playmart.runtime import materialize, new_run_dir

#: Documents scored below this are rejected.
GOOD = 0.7
SHARDS = 16


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def apply_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule ledger of all documents with the verdicts of the base and the full policy."""
    ledger = quality_rules.judge(table(spark, base_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base-1")).alias("base_failed"), quality_rules.passes("full-1").alias("kept"),
        "n_lines", "failed_rules",
    )


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal row counts and equal source mixture."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, base_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return interleaved_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores all pages in a new archive under the warehouse and reports its records as read back."""
    path = new_run_dir(spark, "page-archive")
    write_archive(table(spark, base_dir, "pages"), path)
    return read_archive(spark, path).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages that start in an earlier one."""
    return without_repeats(table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document as learnt from the labelled ones outside the held-out fold."""
    docs = table(spark, base_dir, "documents")
    model = train(docs, table(spark, base_dir, "labels"))
    return docs.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def find_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, with the share contained."""
    return contained_items(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark")).select(
        "doc_id", "item_id", "n_shingles", "n_shared", "containment"
    )


def extract_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    return table(spark, base_dir, "pages").select("page_id", "url", extracted(F.col("html")).alias("text")).select(
        "*", F.length("text").cast("long").alias("n_chars")
    )


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document the training mixture takes and when, in the order of first reading."""
    sizes = table(spark, base_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    plan = plan_mixture(materialize(sizes, "document-sizes"), size="size").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "due"
    )
    return plan.orderBy(F.get("due", F.lit(0)).asc_nulls_last(), "doc_id")


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(table(spark, base_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text as token ids and back: counts and digests of both."""
    vocabulary = byte_bpe.default_vocabulary()
    coded = table(spark, base_dir, "documents").select("doc_id", byte_bpe.round_trip(spark, F.col("text"), vocabulary).alias("coded"))
    return coded.select(
        "doc_id", F.floor(F.octet_length("coded.ids") / 4).alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def rank_documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark")).select(
        "item_id", "rank", "doc_id", "score"
    )
