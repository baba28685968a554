"""The rank-queue encoder against the tokenizer library, on made-up texts with odd characters."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from playmart.llm import byte_bpe


@pytest.fixture(scope="module")
def codec():
    with open(byte_bpe.default_vocabulary(), "rb") as file:
        return byte_bpe.Codec(file.read())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})


def made_up(seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    odd = [chr(c) for c in byte_bpe._reclassified()]
    pools = [
        [chr(c) for c in range(1, 0x3000)], [*odd, *"ab 1.\n"], list("aab \t\n'"), ["ü", "字", "漢", " ", "e", "n", "́"],
        ["<|endoftext|>", "'re", " the", "ing", "\r\n", "  "],
    ]
    texts = ["".join(rng.choices(rng.choice(pools), k=rng.randint(1, 60))) for _ in range(4000)]
    return [*texts, "", " ", "a" * 5000, "".join(rng.choices("abcdeiourstln", k=4000))]


def test_ids_are_those_of_the_library(codec, library):
    texts = made_up()
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert codec.decode(ids).decode() == text


def test_any_ranks_merge_lowest_first():
    """Random ranks, where a merge can bring up a lower one, against a plain search for the next pair."""
    rng = random.Random(2)
    for _ in range(300):
        tokens = {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(25)}
        ranks = {bytes([b]): i for i, b in enumerate(range(256))} | {t: 256 + i for i, t in enumerate(rng.sample(sorted(tokens), len(tokens)))}
        pieces = [bytes(rng.choices(b"abc", k=rng.randint(1, 30))) for _ in range(12)]
        for piece, ids in zip(pieces, byte_bpe.merged(pieces, ranks, byte_bpe.RankQueue(300)), strict=True):
            parts = [bytes([b]) for b in piece]
            while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
                i = min(pairs)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            assert list(ids) == [ranks[p] for p in parts]


def test_very_long_pieces_take_linear_time(codec):
    text = " " * 1_000_000 + "x" + "ab" * 300_000
    assert codec.decode(next(codec.encode([text]))).decode() == text


def test_columns_keep_odd_rows(spark):
    rows = [(1, "two words"), (None, "two words"), (2, None), (3, ""), (3, " \n\n a")]
    vocabulary = byte_bpe.default_vocabulary()
    docs = spark.createDataFrame(rows, "ids long, text string")
    coded = docs.select("ids", "text", byte_bpe.encoded(spark, F.col("text"), vocabulary).alias("coded"))
    got = coded.select("text", byte_bpe.decoded(spark, F.col("coded"), vocabulary).cast("string").alias("back")).collect()
    assert [r["back"] for r in got] == [r["text"] or "" for r in got] and len(got) == len(rows)
    both = docs.select("text", byte_bpe.round_trip(spark, F.col("text"), vocabulary).alias("r")).select("text", "r.*").collect()
    assert [bytes(r["decoded"]).decode() for r in both] == [r["text"] or "" for r in both]
    assert coded.limit(0).count() == 0
