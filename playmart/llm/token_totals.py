"""Token totals by source, language and tokenizer version, maintained by signed changes.

Totals are sums, so a change needs no look at the rest of the corpus: an insert adds a
document's counts, a delete takes them away, a revised document does both. A batch of changes
is reduced to its own totals and appended to the store. It may be committed any number of
times, by repeated or overlapping runs, and counts once.
"""

from __future__ import annotations

import base64
import os
import re
import uuid

import pandas as pd
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.byte_bpe import SPLIT, codec_of
from playmart.runtime import materialize, release

VOCABULARY = "byte_bpe_50k.tiktoken"
LONG_BLANK = re.compile(r"\s{10000}")

KEYS = ["source", "lang", "tokenizer"]
TOTALS = ["n_docs", "n_tokens", "n_chars"]

_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(name: str, ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per Python process."""
    if name not in _encodings:
        pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=pairs, special_tokens={})
    return _encodings[name]


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Tokens of a whole text; none for null. ``vocabulary`` is a rank file that the driver can read."""
    with open(vocabulary, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoding = _encoding(vocabulary, ranks.value)

        def tokens(text: str) -> int:
            if LONG_BLANK.search(text):  # more than the library's splitter can step back over
                return len(next(codec_of(vocabulary, ranks).encode([text]))) // 4
            return len(encoding.encode_to_numpy(text, disallowed_special=()))

        return pd.Series([tokens(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def changes(docs: DataFrame, sign: int, tokenizer: str, vocabulary: str, text: str = "text") -> DataFrame:
    """Signed counts of ``docs``: ``sign`` 1 for inserted documents, -1 for deleted ones.

    A revised document is its old version with -1 and its new one with 1; the same holds for
    documents counted anew by another tokenizer version.
    """
    n = F.lit(sign).cast("long")
    return docs.select(
        "source", "lang", F.lit(tokenizer).alias("tokenizer"), n.alias("n_docs"),
        (n * token_count(docs.sparkSession, F.col(text), vocabulary)).alias("n_tokens"),
        (n * F.coalesce(F.length(text), F.lit(0))).alias("n_chars"),
    )


def _complete(store: DataFrame) -> DataFrame:
    """``batch, attempt``: for each batch, one attempt of which no row is missing."""
    whole = store.groupBy("batch", "attempt").agg(F.count(F.lit(1)).alias("there"), F.max("n_rows").alias("n_rows"))
    return whole.where("there = n_rows").groupBy("batch").agg(F.min("attempt").alias("attempt"))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def commit(signed: DataFrame, path: str, batch: str) -> bool:
    """Adds a batch of ``changes`` to the store at ``path``; False if it was there already.

    An attempt carries its number of rows, so one that broke off is never counted, and of
    attempts that ran at the same time only the first by name is. A batch without rows is noted, too.
    """
    spark = signed.sparkSession
    store = _stored(spark, path)
    if store is not None and _complete(store).where(F.col("batch") == batch).count():
        return False
    added = materialize(signed.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in TOTALS]), "token-batch")
    n_rows = added.count()
    rows = added if n_rows else spark.createDataFrame([(None, None, None, 0, 0, 0)], added.schema)
    marks = {"batch": batch, "attempt": uuid.uuid4().hex}
    rows.select(
        "*", *[F.lit(v).alias(k) for k, v in marks.items()], F.lit(max(n_rows, 1)).cast("long").alias("n_rows")
    ).write.mode("append").parquet(path)
    release(added)
    return True


def totals(spark: SparkSession, path: str) -> DataFrame:
    """``source, lang, tokenizer, n_docs, n_tokens, n_chars`` over all committed batches.

    Null sources and languages have totals of their own; keys without documents left are omitted.
    """
    store = spark.read.parquet(path)
    return (
        store.join(_complete(store), ["batch", "attempt"])
        .groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in TOTALS])
        .where("n_docs != 0 or n_tokens != 0")
    )


def default_vocabulary() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
