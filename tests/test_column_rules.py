"""Keys and dependencies against a search through all sets of columns."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from playmart.operators.column_rules import column_rules
from playmart.plans import jobs
from playmart.sources.tables import read_table


def _expected(names, rows, share):
    rows = list(set(rows))
    n, every = len(rows), range(len(names))
    sets = [x for size in range(len(names) + 1) for x in combinations(every, size)]
    keys, rules = {}, {}
    for x in sets:
        if any(set(k) <= set(x) for k in keys):
            continue
        groups = defaultdict(list)
        for row in rows:
            groups[tuple(row[i] for i in x)].append(row)
        if n - len(groups) <= share * n:
            keys[x] = n - len(groups)
            continue
        for a in set(every) - set(x):
            if not any(b == a and set(y) <= set(x) for y, b in rules):
                missed = n - sum(max(Counter(r[a] for r in g).values()) for g in groups.values())
                if missed <= share * n:
                    rules[x, a] = missed
    named = {(tuple(sorted(names[i] for i in x)), None): e for x, e in keys.items()}
    return named | {(tuple(sorted(names[i] for i in x)), names[a]): e for (x, a), e in rules.items()}


def _found(df):
    rows = df.collect()
    found = {(tuple(r["columns"]), r["determines"]): r["exceptions"] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed", range(4))
def test_equals_the_full_search(spark, seed):
    draw = random.Random(seed)
    names = ["e", "d", "a b", "c", "f"]
    rows = []
    for _ in range(120):
        a, b = draw.choice("xyz"), draw.choice([None, 1, 2, 3, 4])
        follows = f"{a}{b}" if draw.random() > 0.03 else "odd one"
        rows.append((a, b, follows, draw.randrange(8), 0.0 if draw.random() < 0.5 else -0.0))
    rows += rows[:10]
    df = spark.createDataFrame(rows, "e string, d int, `a b` string, c int, f double")
    for share in (0.0, 0.05, 0.3):
        assert _found(column_rules(df, share)) == _expected(names, rows, share)


def test_tables_of_no_and_one_row(spark):
    for rows in ([], [(1, None)], [(1, None)] * 3):
        assert _found(column_rules(spark.createDataFrame(rows, "a int, b string"))) == {((), None): 0}


def test_catalog(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        catalog = read_table(spark, folder, "song_catalog").drop("src_file")
        assert _found(jobs.find_catalog_rules(spark, folder)) == _expected(catalog.columns, [tuple(r) for r in catalog.collect()], 0.01)


def test_rows_that_are_alone_are_not_counted_again(spark, monkeypatch):
    from playmart.operators import column_rules as module

    counted = []

    def materialize(df, label, store=module.materialize):
        stored = store(df, label)
        if label == "column-sets":
            counted.append(stored.agg({"n": "sum"}).first()[0] or 0)
        return stored

    monkeypatch.setattr(module, "materialize", materialize)
    rows = [(i if i >= 20 else i // 2, i % 3, i % 5, i % 7) for i in range(200)]  # the first column is nearly a key
    column_rules(spark.createDataFrame(rows, "a int, b int, c int, d int"), 0.0)
    assert counted[0] == 4 * 200 and counted[1] <= 3 * 200 + 3 * 20
