"""Repairs against a search through all edits, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from playmart.llm import conversation_repair as repair

GOOD = re.compile("(s?(ua)+)?")
TEXTS = ["Yes.", "No!", "Why?", "cut off", "Yes. \n", " \t", "", "Ünicode.", "ends in 漢"]
ROLES = ["user", "assistant", "system", "tool", "user", "assistant"]


def plain_repair(turns: list[tuple]) -> tuple:
    """Counts, lowest cost, least audit and digest by trying every edit."""
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        shown = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i: int, roles: str) -> tuple[int, str, tuple[str, ...]] | None:
        """From turn i on, behind turns of which the last two initials are ``roles``."""
        ways = []
        if i == len(turns) and roles[-1:] in ("", "a"):
            ways.append((0, "", ()))

        def go(cost: int, letter: str, i: int, initial: str, line: str | None) -> None:
            if line is not None and not {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]].count(initial):
                return
            rest = best(i, roles if line is None else initial)
            if rest:
                ways.append((cost + rest[0], letter + rest[1], rest[2] if line is None else (line, *rest[2])))

        if i < len(turns):
            _, role, text = turns[i]
            go(4, "D", i + 1, "", None)
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                go(extra, "K", i + 1, role[0], f"{role}:{text}")
                for other in ("user", "assistant"):
                    go(extra + 3, "R", i + 1, other[0], f"{other}:{text}")
        # One inserted turn before each row or at the end is enough: two in a row cost more than deleting.
        if roles[-1:] == "u":
            follow = plain_next(i)
            ways += [(3 + c, "I" + a, ("assistant:", *t)) for c, a, t in follow["a"]]
        else:
            follow = plain_next(i)
            ways += [(3 + c, "I" + a, ("user:", *t)) for c, a, t in follow["u"]]
        return min(ways, key=lambda w: w[:2]) if ways else None

    @cache
    def plain_next(i: int) -> dict[str, list]:
        """Ways on from turn i behind an inserted turn, with no second one before the turn is dealt with."""
        out = defaultdict(list)
        for state in "ua":
            if i == len(turns):
                if state == "a":
                    out[state].append((0, "", ()))
                continue
            _, role, text = turns[i]
            rest = best(i + 1, state)
            out[state] += [(4 + rest[0], "D" + rest[1], rest[2])] if rest else []
            if faults[i] in ("blank", "duplicate"):
                continue
            extra, then = 3 * (faults[i] == "truncated"), {"u": "assistant", "a": "user"}[state]
            rest = best(i + 1, then[0])
            if rest:
                out[state].append((extra + 3 + rest[0], "R" + rest[1], (f"{then}:{text}", *rest[2])))
                if role[0] == then[0]:
                    out[state].append((extra + rest[0], "K" + rest[1], (f"{role}:{text}", *rest[2])))
        return out

    cost, audit, lines = best(0, "")
    roles = "".join(line[0] for line in lines)
    assert GOOD.fullmatch(roles)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[0] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (
        gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up(seed: int, n: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    talks = {}
    for key in range(n):
        turns = [(i, ROLES[(i + 1) % 2 + 4], f"{i}.") for i in range(rng.randint(1, 9))]
        for _ in range(rng.randint(0, 9)):
            turns[rng.randrange(len(turns))] = (rng.choice([None, *range(9)]), rng.choice([*ROLES, None]), rng.choice([*TEXTS, None]))
        talks[key] = turns
    return talks


@pytest.mark.parametrize("window", [16_000, 5])
def test_repairs_are_the_cheapest(spark, monkeypatch, window):
    monkeypatch.setattr(repair, "WINDOW", window)
    talks = made_up(window, 250)
    for turns in talks.values():
        plain_repair(turns)
    rows = [(key, *turn, 0) for key, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in repair.repair_report(table).collect()}
    assert got == {key: plain_repair(turns) for key, turns in talks.items()}
    lines = defaultdict(list)
    for r in repair.repaired_turns(table).orderBy("conv_id", "place").collect():
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert {k: hashlib.sha256("\n".join(lines[k]).encode()).hexdigest() for k in talks} == {k: r[-1] for k, r in got.items()}
    assert repair.repair_report(table.limit(0)).count() == 0


def test_a_repeated_unfinished_turn_keeps_its_first_copy(spark):
    turns = [(0, "user", "Why?"), (1, "assistant", "Because of"), (1, "assistant", "Because of"), (2, "user", "Thanks."), (3, "assistant", "Sure.")]
    table = spark.createDataFrame([(7, *turn) for turn in turns], "conv_id long, turn long, role string, text string")
    report = repair.repair_report(table).first()
    assert (report["truncated"], report["duplicate"], report["cost"], report["audit"]) == (1, 1, 7, "KKDKK")


def test_settled_edits_leave_memory(monkeypatch):
    """A long conversation gives the same edits with any window, and few stay in memory."""
    rng = random.Random(1)
    turns = [(rng.choice(ROLES), f"{i}.", rng.choice([0, 0, 0, 1, 2, 3])) for i in range(3000)]
    whole = list(repair.repaired(turns))
    monkeypatch.setattr(repair, "WINDOW", 300)
    sizes, settled = [], repair.Search.settled

    def watched(search):
        out = settled(search)
        sizes.append(len(search.edits.letter))
        return out

    monkeypatch.setattr(repair.Search, "settled", watched)
    assert list(repair.repaired(turns)) == whole
    assert len(sizes) > 20 and max(sizes) < 300


def test_equal_hashes_of_different_edits_are_noticed(monkeypatch):
    monkeypatch.setattr(repair, "PRIME", 3)
    talks = made_up(9, 150)
    for turns in talks.values():
        rows = [(r or " ", x, f) for (_, r, x), f in zip(turns, random.Random(3).choices(range(4), k=len(turns)))]
        weak = list(repair.repaired(rows))
        with monkeypatch.context() as m:
            m.setattr(repair, "PRIME", (1 << 61) - 1)
            assert weak == list(repair.repaired(rows))
