"""The search against a plain ranking of all documents, on made-up rows that include odd ones."""

from __future__ import annotations

import math
import random
import re

import pytest

from playmart.llm import item_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
WORDS = ["the", "The", "river", "grünes", "Tal", "7", "漢字", "boat", "ÉTÉ", "a", "and", "moor", "zinc"]
UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(UPPER))


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    split = [(key, terms(text)) for key, text in docs]
    n_docs, n_terms = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    out = []
    for item_key, text in set(items):
        wanted = terms(text)
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in own for _, own in split) + 1))) for t in wanted}
        scored = []
        for key, own in split:
            m = 25 + 75 * len(own) * n_docs // max(n_terms, 1)
            scored.append((-sum(weight[t] * (10**9 * own.count(t) // (1000 * own.count(t) + 8 * m)) for t in wanted), key is None, key or 0))
        best = sorted(s for s in scored if s[0] < 0)[:k]
        out += [(item_key, rank, None if no_key else key, -score) for rank, (score, no_key, key) in enumerate(best, 1)]
    return sorted(out, key=repr)


def made_up(seed: int, n: int = 300) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    between = [" ", ", ", "\n", "_", "-", "  "]

    def text(most: int) -> str:
        return "".join(w + rng.choice(between) for w in rng.choices(WORDS, range(len(WORDS), 0, -1), k=rng.randint(1, most)))

    docs = [(i, text(60)) for i in range(n)]
    docs += [(n, None), (n + 1, ""), (n + 2, "... !"), (None, docs[5][1]), docs[7], docs[7], *[(n + 10 + i, docs[3][1]) for i in range(30)]]
    items = [(f"i{i}", text(12)) for i in range(12)]
    items += [("none", "nowhere else"), ("null", None), (None, "the river"), items[0], ("i0", "boat boat boat"), ("part", "oat riv")]
    return docs, items


@pytest.mark.parametrize("items_at_once", [5000, 4])
def test_ranks_equal_a_plain_ranking(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(item_search, "ITEMS_AT_ONCE", items_at_once)
    docs, items = made_up(items_at_once)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = item_search.best_documents(table, spark.createDataFrame(items, "item_id string, text string"), k=4).collect()
    assert sorted(map(tuple, got), key=repr) == plain_ranking(docs, items, 4)


def test_empty_tables_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a boat", 0, 0)], "key long, text string, item long, score int")
    items = spark.createDataFrame([("x", "Boat", 1)], "name string, text string, rank int")
    found = item_search.best_documents(docs, items, key="key", item_key="name")
    assert [r["key"] for r in found.collect()] == [1] and found.columns == ["name", "rank", "key", "score"]
    assert item_search.best_documents(docs.limit(0), items, key="key", item_key="name").count() == 0
    assert item_search.best_documents(docs, items.limit(0), key="key", item_key="name").count() == 0
