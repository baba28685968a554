"""Keys and dependencies between columns that hold with few exceptions.

The search goes through sets of columns by size. One aggregation per size counts the rows of each
combination of values; from it follow both how far a set is from a key and how far it is from
determining a further column. Sets that hold a smaller answer, or that can't give one, are never
counted. A row that is alone in its values of some columns is alone in any larger set too and breaks no
rule there, so it isn't counted again: the larger the sets, the fewer rows are left.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.runtime import materialize, release

RULES_SCHEMA = "columns array<string>, determines string, exceptions bigint"
Columns = frozenset[int]


def _bits(columns: Columns) -> int:
    return sum(1 << c for c in columns)


def _counted(
    rows: DataFrame, sets: list[Columns], splits: list[tuple[Columns, int]], off_key: dict[Columns, int]
) -> tuple[dict, dict, DataFrame]:
    """Exceptions to each of ``sets`` being a key, and to the first part of each split determining the second.

    ``rows`` have an ``id``, an array ``v`` of values and in ``alone`` the sets, as bits, in which no other row
    equals them. They are returned with the sets that were found now. The columns of every split are among
    ``sets``, and its first part is in ``off_key``.
    """
    members = [sorted(s) for s in sets]
    every = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(_bits(s)).alias("bits"), F.array(*map(F.lit, m)).alias("at")) for i, (s, m) in enumerate(zip(sets, members))])
    shared = F.filter(every, lambda s: ~F.exists("alone", lambda x: x.bitwiseAND(s["bits"]) == x))
    groups = materialize(
        rows.select("id", "v", F.explode(shared).alias("of"))
        .groupBy(F.col("of.i").alias("i"), F.transform("of.at", lambda at: F.get("v", at)).alias("key"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")), "column-sets",
    )
    repeated = {sets[r["i"]]: r["n"] for r in groups.groupBy("i").agg(F.sum(F.col("n") - 1).alias("n")).collect()}
    most: dict[tuple[Columns, int], int] = {}
    if splits:
        position = {s: i for i, s in enumerate(sets)}
        left_out: dict[int, list[int]] = {}
        for x, a in splits:
            i = position[x | {a}]
            left_out.setdefault(i, []).append(members[i].index(a))
        outs = F.create_map(*[F.lit(v) if j == 0 else F.array(*map(F.lit, v)) for pair in left_out.items() for j, v in enumerate(pair)])
        parts = groups.select("i", "key", "n", F.explode(F.try_element_at(outs, F.col("i"))).alias("out"))
        rest = F.filter("key", lambda _, at: at != F.col("out"))
        largest = parts.groupBy("i", "out", rest.alias("rest")).agg(F.max("n").alias("n")).groupBy("i", "out").agg(F.sum(F.col("n") - 1).alias("n"))
        for r in largest.collect():
            a = members[r["i"]][r["out"]]
            most[sets[r["i"]] - {a}, a] = r["n"]
    bits = F.get(F.array(*[F.lit(_bits(s)) for s in sets]), F.col("i"))
    found = groups.where("n = 1").groupBy("id").agg(F.collect_list(bits).alias("found"))
    left = materialize(rows.join(found, "id", "left").select(
        "id", "v", F.concat("alone", F.coalesce("found", F.array().cast("array<int>"))).alias("alone")
    ), "column-rules")
    release(groups)
    # Of the rows that are equal in the first part, one stays anyhow; ``most`` has what stays besides.
    return {s: repeated.get(s, 0) for s in sets}, {(x, a): off_key[x] - most.get((x, a), 0) for x, a in splits}, left


def column_rules(table: DataFrame, share: float = 0.01) -> DataFrame:
    """The smallest sets of columns that are keys or determine another column, but for ``share`` of the rows.

    ``exceptions`` is the fewest rows to remove until the rule holds strictly; ``determines`` is NULL
    for a key. Copies of a row count once, and NULLs are equal to each other. In a table of at most one
    row the empty set is a key. The number of sets grows steeply with the columns: this is meant for
    tables of up to some 15.
    """
    names = table.columns
    # Text of a number is as distinct as the number; adding 0 makes the two zeros one.
    text = [(F.col(f"`{c}`") + F.lit(0.0) if t in ("double", "float") else F.col(f"`{c}`")).cast("string") for c, t in table.dtypes]
    distinct = table.select(F.array(*text).alias("v")).distinct()
    rows = materialize(distinct.select(F.monotonically_increasing_id().alias("id"), "v", F.array().cast("array<int>").alias("alone")), "column-rules")
    n = rows.count()
    allowed = share * n * (1 + 1e-12)
    every = range(len(names))
    off_key: dict[Columns, int] = {frozenset(): max(n - 1, 0)}
    keys: dict[Columns, int] = {}
    rules: dict[tuple[Columns, int], int] = {}
    level = [frozenset()]
    while level:
        keys |= {x: off_key[x] for x in level if off_key[x] <= allowed}
        level = [x for x in level if x not in keys]

        def open_split(x: Columns, a: int) -> bool:
            if any(b == a and y <= x for y, b in rules):
                return False
            # A set that determined ``a`` would be nearly as good a key as one that has ``a`` too.
            return off_key[x] - min((e for k, e in keys.items() if k <= x | {a}), default=n) <= allowed

        def may_be_smallest(x: Columns) -> bool:
            # A column that others determine without exception adds nothing to them.
            return not any(k <= x for k in keys) and not any(e == 0 and a in x and y <= x - {a} for (y, a), e in rules.items())

        splits = [(x, a) for x in level for a in every if a not in x and open_split(x, a)]
        size = len(level[0]) + 1 if level else 0
        following = {frozenset(x) for x in combinations(every, size) if may_be_smallest(frozenset(x))} if level else set()
        sets = sorted(following | {x | {a} for x, a in splits}, key=sorted)
        if not sets:
            break
        apart, missed, left = _counted(rows, sets, splits, off_key)
        release(rows)
        rows = left
        off_key |= apart
        rules |= {split: e for split, e in missed.items() if e <= allowed}
        level = [x for x in sorted(following, key=sorted) if may_be_smallest(x)]
    release(rows)
    found = [(x, None, e) for x, e in keys.items()] + [(x, names[a], e) for (x, a), e in rules.items()]
    return table.sparkSession.createDataFrame([(sorted(names[i] for i in x), a, e) for x, a, e in found], RULES_SCHEMA)
