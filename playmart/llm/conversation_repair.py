"""The cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Turns are kept, given another role or deleted, and empty ones inserted; of
equally cheap ways the one whose edits read first in ASCII order is taken.

The search goes turn by turn and remembers the best way to each of four states. The ways share
their beginnings: an edit is a node that points to the one before it, with ancestors at powers
of two and a rolling hash of all edits up to it. So two ways as cheap as each other are compared by
searching where they part, not edit by edit. What all ways agree on is final and leaves memory,
so a conversation of any length streams through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED_STAYS = 3, 4, 3, 3
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = {BLANK: "blank", DUPLICATE: "duplicate", TRUNCATED: "truncated"}

#: States by what came last: nothing, system, user, assistant. ``EXPECTS`` has the states that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
INITIAL = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Pairs of neighbouring role initials that a well-formed conversation can have.
LEGAL = {"su", "ua", "au"}

#: Edits in memory at which the settled ones are first handed on.
WINDOW = 16_000
ARROW = {"long": pa.int64(), "string": pa.string()}
BASE, PRIME = 1_000_003, (1 << 61) - 1


class Edits:
    """Ways of editing as a tree of edits; node 0 is the common beginning of all."""

    def __init__(self) -> None:
        self.letter = [""]
        self.state = [START]
        self.depth = [0]
        self.hash = [0]
        self.up: list[tuple[int, ...]] = [()]  # ancestors 1, 2, 4, ... edits before

    def add(self, node: int, letter: str, state: int) -> int:
        up, k = [node], 0
        while k < len(self.up[up[k]]):
            up.append(self.up[up[k]][k])
            k += 1
        self.letter.append(letter)
        self.state.append(state)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * BASE + ord(letter)) % PRIME)
        self.up.append(tuple(up))
        return len(self.letter) - 1

    def ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the first edit to ``node``."""
        nodes = []
        while node:
            nodes.append(node)
            node = self.up[node][0]
        return nodes[::-1]

    def parting(self, a: int, b: int, same) -> tuple[int, int]:
        """Ancestors of two nodes of equal depth: the first that differ in ``same``, or the nodes if none do."""
        for k in range(len(self.up[a]) - 1, -1, -1):
            if k < len(self.up[a]) and not same(self.up[a][k], self.up[b][k]):
                a, b = self.up[a][k], self.up[b][k]
        return a, b

    def precedes(self, a: int, b: int) -> bool:
        """Whether the edits up to ``a`` read before those up to ``b`` in ASCII order."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.ancestor(a, depth), self.ancestor(b, depth)
        if x != y and self.hash[x] != self.hash[y]:
            x, y = self.parting(x, y, lambda p, q: p == q or self.hash[p] == self.hash[q])
        if x != y and not self.alike(self.up[x][0], self.up[y][0]) or x != y and self.letter[x] == self.letter[y]:
            # Two different ways had the same hash: look at every edit.
            return self.text(a) < self.text(b)
        return (self.letter[x], self.depth[a]) < (self.letter[y], self.depth[b])

    def alike(self, a: int, b: int) -> bool:
        """Whether two ways that have the same hash are the same, edit by edit up to their common node."""
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.up[a][0], self.up[b][0]
        return True

    def text(self, node: int) -> str:
        return "".join(self.letter[n] for n in self.path(node))


@dataclass
class Search:
    """The best way to each state over the turns seen so far: ``{state: (cost, node)}``."""

    edits: Edits = field(default_factory=Edits)
    best: dict[int, tuple[int, int]] = field(default_factory=lambda: {START: (0, 0)})

    def _offer(self, best: dict[int, tuple[int, int]], state: int, cost: int, node: int, letter: str) -> None:
        known = best.get(state)
        if known is not None and known[0] < cost:
            return
        new = self.edits.add(node, letter, state)
        if known is None or cost < known[0] or self.edits.precedes(new, known[1]):
            best[state] = (cost, new)

    def _insert(self) -> None:
        """Improves the ways by inserted turns, cheapest first, so that each is final when it is extended."""
        waiting = set(self.best)
        while waiting:
            state = min(waiting, key=lambda s: self.best[s][0])
            waiting.remove(state)
            cost, node = self.best[state]
            for then in EXPECTS[state]:
                known = self.best.get(then)
                if then != SYSTEM and (known is None or cost + INSERT <= known[0]):
                    self._offer(self.best, then, cost + INSERT, node, "I")
                    if self.best[then] != known:
                        waiting.add(then)

    def _prune(self) -> None:
        """Drops states that can't be on the best way any more, so that the others soon agree.

        After an assistant turn all goes on as at the start or after a system turn, but for one
        system turn that may have to be deleted.
        """
        if ASSISTANT in self.best:
            most = {START: self.best[ASSISTANT][0] + DELETE, SYSTEM: self.best[ASSISTANT][0]}
            self.best = {s: way for s, way in self.best.items() if way[0] <= most.get(s, way[0])}

    def turn(self, initial: str, fault: int) -> None:
        self._insert()
        self._prune()
        best: dict[int, tuple[int, int]] = {}
        stays = TRUNCATED_STAYS if fault == TRUNCATED else 0
        for state, (cost, node) in self.best.items():
            self._offer(best, state, cost + DELETE, node, "D")
            if fault in (BLANK, DUPLICATE):
                continue
            for then in EXPECTS[state]:
                if initial == INITIAL[then]:
                    self._offer(best, then, cost + stays, node, "K")
                elif then != SYSTEM:
                    self._offer(best, then, cost + stays + RELABEL, node, "R")
        self.best = best

    def settled(self) -> list[tuple[str, int]]:
        """Takes out the edits, as letter and state, that all ways begin with."""
        ends = [node for _, node in self.best.values()]
        depth = min(self.edits.depth[n] for n in ends)
        shared = self.edits.ancestor(ends[0], depth)
        for end in ends[1:]:
            other = self.edits.ancestor(end, self.edits.depth[shared])
            if other != shared:
                shared = self.edits.up[self.edits.parting(shared, other, int.__eq__)[0]][0]
        old, fresh, moved = self.edits, Edits(), {shared: 0}
        fresh.state[0] = old.state[shared]
        for end in ends:
            for node in old.path(end)[old.depth[shared] :]:
                if node not in moved:
                    moved[node] = fresh.add(moved[old.up[node][0]], old.letter[node], old.state[node])
        self.edits = fresh
        self.best = {state: (cost, moved[node]) for state, (cost, node) in self.best.items()}
        return [(old.letter[n], old.state[n]) for n in old.path(shared)]

    def finish(self) -> tuple[int, list[tuple[str, int]]]:
        """The lowest cost of a well-formed conversation, and the edits that are still in memory."""
        self._insert()
        ends = [self.best[s] for s in (START, ASSISTANT) if s in self.best]
        cost, node = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or other_cost == cost and self.edits.precedes(other, node):
                cost, node = other_cost, other
        return cost, [(self.edits.letter[n], self.edits.state[n]) for n in self.edits.path(node)]


def repaired(turns: Iterable[tuple[str, str, int]]) -> Iterator[tuple[str, str | None, str | None, int]]:
    """``edit, role, text, cost`` for each edit of one conversation's ``role, text, fault``, in order.

    Deleted turns have neither role nor text. ``cost`` is that of the whole conversation and
    comes with a last row without an edit.
    """
    search, waiting, limit = Search(), [], WINDOW

    def apply(edits: list[tuple[str, int]]) -> Iterator[tuple[str, str | None, str | None, int]]:
        used = 0
        for letter, state in edits:
            role, text = (ROLE[state], "") if letter == "I" else waiting[used]
            used += letter != "I"
            if letter == "D":
                role = text = None
            yield letter, ROLE[state] if letter == "R" else role, text, 0
        del waiting[:used]

    for role, text, fault in turns:
        search.turn(role[:1], fault)
        waiting.append((None, None) if fault in (BLANK, DUPLICATE) else (role, text))
        if len(search.edits.letter) > limit:
            yield from apply(search.settled())
            limit = max(WINDOW, 2 * len(search.edits.letter))
    cost, rest = search.finish()
    yield from apply(rest)
    yield "", None, None, cost


def with_faults(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``key, turn, role, text, fault``: each turn's first fault; null roles and texts are one blank.

    A turn is blank if it has no character but white space, a duplicate if an earlier turn of the
    conversation has its role and text, and truncated if it doesn't end in ``.``, ``!`` or ``?``. Null
    turn numbers come first; among equal numbers the order is by role and text.
    """
    rows = turns.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text")
    )
    same = Window.partitionBy("key", F.xxhash64("role", "text"), F.xxhash64("text", "role")).orderBy(F.asc_nulls_first("turn"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    return rows.withColumn("nth", F.row_number().over(same)).select(
        "key", "turn", "role", "text",
        F.when(end == "", BLANK).when(F.col("nth") > 1, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("fault"),
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's key with its rows ``turn, role, text, fault``, read as they are needed."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    ahead = next(rows, None)

    def own(key: object) -> Iterator[tuple]:
        nonlocal ahead
        while ahead is not None and ahead[0] == key:
            row, ahead = ahead, next(rows, None)
            yield row[1:]

    while ahead is not None:
        yield ahead[0], own(ahead[0])


def _summaries(conversations: Iterator[tuple[object, Iterator[tuple]]]) -> Iterator[tuple]:
    """Of each conversation its faults, the edits and the digest of what they lead to."""
    for key, rows in conversations:
        count = dict.fromkeys(FAULTS, 0)
        illegal = distinct = 0
        first = last = before = None

        def counted(rows: Iterator[tuple] = rows, count: dict[int, int] = count) -> Iterator[tuple[str, str, int]]:
            nonlocal illegal, distinct, first, last, before
            for turn, role, text, fault in rows:
                if fault:
                    count[fault] += 1
                illegal += before is not None and before + role[:1] not in LEGAL
                before = role[:1]
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                yield role, text, fault

        digest, audit, total, between = hashlib.sha256(), [], 0, ""
        for edit, role, text, cost in repaired(counted()):
            audit.append(edit)
            total += cost
            if role is not None:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        gaps = 0 if first is None else last - first + 1 - distinct
        yield key, gaps, *count.values(), illegal, total, "".join(audit), digest.hexdigest()


def _turns(conversations: Iterator[tuple[object, Iterator[tuple]]]) -> Iterator[tuple]:
    """The repaired conversations turn by turn."""
    for key, rows in conversations:
        place = 0
        for edit, role, text, _ in repaired(row[1:] for row in rows):
            if role is not None:
                yield key, place, role, text, edit
                place += 1


def _streamed(turns: DataFrame, work, columns: dict[str, str], key: str, names: dict[str, str]) -> DataFrame:
    """The rows that ``work`` makes of all conversations, each read in order by one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = [first.schema.field("key").type, *[ARROW[kind] for kind in columns.values()]]
        rows = work(_conversations(chain([first], batches)))
        while some := list(islice(rows, 500)):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), kinds)], ["key", *columns])

    # Of equal turns, the one that the others repeat comes first.
    order = [F.asc_nulls_first("turn"), "role", "text", F.col("fault") == DUPLICATE]
    rows = with_faults(turns, key, **names).repartition("key").sortWithinPartitions("key", *order)
    schema = ", ".join(f"{name} {kind}" for name, kind in {"key": turns.schema[key].dataType.simpleString(), **columns}.items())
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def repair_report(turns: DataFrame, key: str = "conv_id", **names: str) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the repaired text.

    ``key, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``. ``gaps`` counts the
    turn numbers missing between the lowest and the highest, ``illegal`` the neighbouring roles that
    can't follow each other. ``audit`` has a letter for each edit: Keep, Relabel, Delete, Insert. Faults
    and order are those of ``with_faults``; rows without a key form a conversation of their own. Other
    columns are left out, and an empty table gives no rows.
    """
    columns = dict.fromkeys(["gaps", *FAULTS.values(), "illegal", "cost"], "long") | {"audit": "string", "repaired_sha256": "string"}
    return _streamed(turns, _summaries, columns, key, names)


def repaired_turns(turns: DataFrame, key: str = "conv_id", **names: str) -> DataFrame:
    """``key, place, role, text, edit``: the repaired conversations, turns numbered from 0.

    Conversations of which nothing is left are absent. Odd rows are treated as in ``repair_report``.
    """
    return _streamed(turns, _turns, {"place": "long", "role": "string", "text": "string", "edit": "string"}, key, names)
