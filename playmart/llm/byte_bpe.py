"""Byte-level BPE encoding and decoding of whole texts, however long their words are.

A text is split by the vocabulary's pattern. New pieces are laid end to end as one linked list
of parts. Pairs of neighbouring parts wait in one bucket per merge rank; a bitmap in three
levels tells which buckets are filled, so the next rank takes three find-first-set steps instead
of a scan. A merge changes the pairs at both sides; their old entries stay in the buckets and
are skipped when they come up. So even a piece of a million bytes takes few steps per byte.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How texts are split before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Pieces whose ids a Python process remembers before it starts anew.
REMEMBERED = 200_000
#: Characters of texts that are split at once, and of new pieces that are merged at once.
SPLIT_TOGETHER, MERGED_TOGETHER = 500_000, 200_000


class RankQueue:
    """Positions by merge rank. Bit r of the three levels together is set while bucket r is filled."""

    def __init__(self, n_ranks: int) -> None:
        self.buckets: list[list[int] | None] = [None] * n_ranks
        self.low = [0] * ((n_ranks >> 6) + 1)
        self.middle = [0] * ((n_ranks >> 12) + 1)
        self.top = 0

    def open(self, rank: int, positions: list[int]) -> None:
        """Fills an empty bucket."""
        self.buckets[rank] = positions
        word = rank >> 6
        self.low[word] |= 1 << (rank & 63)
        self.middle[word >> 6] |= 1 << (word & 63)
        self.top |= 1 << (word >> 6)

    def take_lowest(self) -> tuple[int, list[int]]:
        """The lowest rank with its positions from left to right; the bucket is empty then."""
        block = (self.top & -self.top).bit_length() - 1
        bits = self.middle[block]
        word = (block << 6) + (bits & -bits).bit_length() - 1
        bits = self.low[word]
        rank = (word << 6) + (bits & -bits).bit_length() - 1
        self.low[word] &= bits - 1
        if not self.low[word]:
            self.middle[block] &= self.middle[block] - 1
            if not self.middle[block]:
                self.top &= self.top - 1
        positions, self.buckets[rank] = self.buckets[rank], None
        positions.sort()
        return rank, positions


def merged(pieces: list[bytes], ranks: dict[bytes, int], queue: RankQueue) -> list[array]:
    """The ids of each piece: the lowest rank of any two neighbours merges first, leftmost first.

    Pieces must not be empty. ``queue`` is empty before and after.
    """
    line, rank_of, buckets = b"".join(pieces), ranks.get, queue.buckets
    n = len(line)
    # Part i spans line[i:after[i]] and has the id own[i]; pair[i] is the rank of it and the next part together.
    single = [ranks[bytes([b])] for b in range(256)]
    own = [single[b] for b in line]
    after, before = list(range(1, n + 2)), list(range(-1, n))
    pair = [rank_of(line[i : i + 2]) for i in range(n)]
    border, at = bytearray(n + 1), 0  # where a piece begins
    for piece in pieces:
        border[at], before[at] = 1, -1
        at += len(piece)
        pair[at - 1] = None
    border[n] = 1
    for i, rank in enumerate(pair):
        if rank is not None:
            if (bucket := buckets[rank]) is None:
                queue.open(rank, [i])
            else:
                bucket.append(i)
    while queue.top:
        lowest, positions = queue.take_lowest()
        for done, i in enumerate(positions, 1):
            if pair[i] != lowest:  # a neighbour has merged since
                continue
            middle = after[i]
            end = after[i] = after[middle]
            own[i], pair[middle], least = lowest, None, lowest
            if border[end]:
                pair[i] = None
            else:
                before[end] = i
                rank = pair[i] = rank_of(line[i : after[end]])
                if rank is not None:
                    least = min(least, rank)
                    if (bucket := buckets[rank]) is None:
                        queue.open(rank, [i])
                    else:
                        bucket.append(i)
            left = before[i]
            if left >= 0:
                rank = pair[left] = rank_of(line[left:end])
                if rank is not None:
                    least = min(least, rank)
                    if (bucket := buckets[rank]) is None:
                        queue.open(rank, [left])
                    else:
                        bucket.append(left)
            if least < lowest and done < len(positions):  # the new pair goes first
                queue.open(lowest, positions[done:])
                break
    ids, i = [], 0
    for piece in pieces:
        stop, row = i + len(piece), array("I")
        while i < stop:
            row.append(own[i])
            i = after[i]
        ids.append(row)
    return ids


@cache
def _reclassified() -> dict[int, str]:
    """Characters that the splitter here and the vocabulary's tokenizer class differently, with a stand-in.

    The two know different versions of Unicode, and the tokenizer's decides.
    """
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    stand_in: dict[int, str] = {}
    for kind, example in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        theirs = tiktoken.Encoding(kind, pat_str=f"{kind}+", mergeable_ranks=single, special_tokens={})
        there = set(bytes(theirs.encode_ordinary(everything)).decode())
        here = set(regex.findall(kind, everything))
        stand_in |= {ord(c): "\ue000" for c in here - there if ord(c) not in stand_in}
        stand_in |= {ord(c): example for c in there - here}
    return stand_in


def _groups(texts: Iterable[str], size: int) -> Iterator[list[str]]:
    """The texts in order, in lists that end once they have ``size`` characters."""
    group, n = [], 0
    for text in texts:
        group.append(text)
        n += len(text)
        if n >= size:
            yield group
            group, n = [], 0
    if group:
        yield group


class Codec:
    """Encodes texts to ids and back by the content of a rank file."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.parts = {rank: part for part, rank in self.ranks.items()}
        self.queue = RankQueue(max(self.parts) + 1)
        self.pattern = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        pieces = self.pattern.findall(text)
        odd = _reclassified().keys()
        if text.isascii() or odd.isdisjoint(map(ord, set("".join({p for p in pieces if p not in self.known})))):
            return pieces
        return [text[slice(*m.span())] for m in self.pattern.finditer(text.translate(_reclassified()))]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        for some in _groups(texts, SPLIT_TOGETHER):
            split = [self.split(t) for t in some]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for new in _groups({p for pieces in split for p in pieces if p not in self.known}, MERGED_TOGETHER):
                ids = merged([p.encode() for p in new], self.ranks, self.queue)
                self.known.update((p, row.tobytes()) for p, row in zip(new, ids))
            for pieces in split:
                yield b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.parts.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[str, Codec] = {}


def codec_of(name: str, rank_file) -> Codec:
    """The codec of a broadcast rank file, built once per Python process."""
    if name not in _codecs:
        _codecs[name] = Codec(rank_file.value)
    return _codecs[name]


def encoded(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """The ids of a whole text, as little-endian unsigned 32-bit numbers in one binary value.

    ``vocabulary`` is a rank file that the driver can read. Null texts have no ids, like empty ones.
    Texts that look like special tokens are ordinary text.
    """
    with open(vocabulary, "rb") as file:
        rank_file = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        codec = codec_of(vocabulary, rank_file)
        return pd.Series(list(codec.encode(t or "" for t in texts)), dtype=object)

    # Marked so, a plan that uses the ids twice doesn't encode twice.
    return encode.asNondeterministic()(text)


def decoded(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The UTF-8 text that ``encoded`` made the ids from; null for null."""
    with open(vocabulary, "rb") as file:
        rank_file = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        codec = codec_of(vocabulary, rank_file)
        return pd.Series([None if r is None else codec.decode(r) for r in rows], dtype=object)

    return decode(ids)


def round_trip(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """``ids`` as ``encoded`` gives them and ``decoded``, the bytes made from them again, by one Python worker.

    For checking what a corpus loses in a vocabulary. A null text is like an empty one.
    """
    with open(vocabulary, "rb") as file:
        rank_file = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("ids binary, decoded binary")
    def there_and_back(texts: pd.Series) -> pd.DataFrame:
        codec = codec_of(vocabulary, rank_file)
        ids = list(codec.encode(t or "" for t in texts))
        return pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]}, dtype=object)

    return there_and_back(text)


def default_vocabulary() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
