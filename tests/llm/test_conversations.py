"""Repaired conversations against a search through all edits, on turns made up for the test."""

import hashlib
import heapq
import re

import numpy as np

from tidecast.llm import conversations
from tidecast.llm.conversations import repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault int"
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, int]]):
    """(cost, edits, output) of the best repair; ``turns`` are (initial, fault), output (turn, new role)."""
    heap, found = [(0, "", 0, "", ())], []
    while heap:
        cost, edits, at, last, out = heapq.heappop(heap)
        if found and cost > found[0][0]:
            return min(found)
        if at == len(turns) and last in ("", "a"):
            found.append((cost, edits, out))
        for role in "ua":
            if role in MAY_FOLLOW[last] and not edits.endswith("II"):
                heapq.heappush(heap, (cost + 3, edits + "I", at, role, (*out, (None, role))))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, out))
            for letter, role, extra in (("K", initial, 0), ("R", "u", 3), ("R", "a", 3)):
                if fault < 2 and role and role in MAY_FOLLOW[last]:
                    heapq.heappush(heap, (cost + extra + 3 * fault, edits + letter, at + 1, role,
                                          (*out, (at, None if letter == "K" else role))))
    return min(found)


def expected(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    seen, turns = set(), []
    for _turn, role, text in rows:
        signs = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = 3 if not signs else 2 if (role, text) in seen else int(signs[-1] not in ".!?")
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, edits, out = cheapest(turns)
    lines = [f"{NAMES[role] if role else rows[at][1]}:{'' if at is None else rows[at][2]}" for at, role in out]
    numbers = {t for t, _r, _x in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [f for _i, f in turns]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, faults.count(3), faults.count(2), faults.count(1), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_are_the_cheapest_and_first_of_equals(spark, monkeypatch):
    rng, talks = np.random.default_rng(8), {}
    for conv_id in range(400):
        talks[conv_id] = [
            (None if rng.random() < 0.1 else int(rng.integers(0, 9)),
             [None, "", "system", "user", "assistant", "tool"][rng.choice(6, p=[0.04, 0.03, 0.13, 0.4, 0.35, 0.05])],
             [None, "", " \t\n", "Yes.", "No!", "and then", "Why? \n"][rng.integers(0, 7)])
            for _ in range(rng.integers(1, 9))]
    rows = [(c, *turn, 0) for c, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for notes_at_once in (conversations.NOTES_AT_ONCE, 3):  # long conversations have several sets of notes
        monkeypatch.setattr(conversations, "NOTES_AT_ONCE", notes_at_once)
        got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}
        assert got == {c: expected(t) for c, t in talks.items()}


def test_edits_show_what_became_of_each_turn(spark):
    rows = [(5, 1, "user", "Hello.", 0), (5, 2, "user", "Hi!", 0), (5, 3, "user", "", 0), (5, 9, "user", "Bye.", 0)]
    edits = [(r.edit, r.fault, r.turn, r.old_role, r.role, r.text)
             for r in repair_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()]
    assert edits == [("K", None, 1, "user", "user", "Hello."), ("I", None, None, None, "assistant", ""),
                     ("K", None, 2, "user", "user", "Hi!"), ("D", "blank", 3, "user", None, None),
                     ("R", None, 9, "user", "assistant", "Bye.")]


def test_no_turns_give_no_report(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
