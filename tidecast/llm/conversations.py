"""Repair the turn structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Turns can be kept, given the role of user or assistant, deleted,
or inserted without text.  What the rest of a conversation costs depends only on which
role may come next, so four numbers carried from the last turn to the first are enough
to find the best edits, however long the conversation is.

Spark sorts the turns of each conversation backwards; tasks stream over them and set
down, two bytes a turn, the best edit for each role that may be due.  These notes become
rows of their own.  Sorted in again ahead of the turns that they are about, they steer a
second, forward pass that applies the edits.  Neither pass holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
NOTES_AT_ONCE = 1 << 18

# Costs of edits; a truncated turn that stays adds to them.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# What has come so far: nothing, a system, a user or an assistant turn; the turn due next
# by its state; and what it costs to end there.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
AT_END = (0, 2 * INSERT, INSERT, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FAULTS = (None, "truncated", "duplicate", "blank")

EDITS = "conv_id long, step long, edit string, fault string, turn long, old_role string, role string, text string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def kept_as(state: int, initial: str) -> int | None:
    """The state after a turn whose role starts with ``initial`` is kept, None if it can't be."""
    if initial == "s" and state == START:
        return SYSTEM
    due = DUE[state]
    return due if initial == ROLES[due][0] else None


class BestEdits(dict):
    """(costs of the turns after, role's initial, fault) -> (costs from this turn on, note).

    Costs are kept relative to the least of the four, so that few cases occur and each is
    worked out once.  The note holds for each state the edit in three bits (0 delete, 1
    keep, 2 give the role that is due, 3 more if a turn is inserted first), then the fault.
    """

    def __missing__(self, case: tuple[tuple[int, ...], str, int]) -> tuple[tuple[int, ...], int]:
        after, initial, fault = case
        stays = TRUNCATED if fault == 1 else 0
        plain = []
        for state in range(4):
            # In the order of the edits' letters, so that of equal costs the first letter wins.
            options = [(DELETE + after[state], 0)]
            if fault < 2:
                kept = kept_as(state, initial)
                if kept is not None:
                    options.append((stays + after[kept], 2))
                options.append((REROLE + stays + after[DUE[state]], 3))
            plain.append(min(options))
        costs, note = [], fault << 12
        for state, (cost, letter) in enumerate(plain):
            inserted = plain[DUE[state]]
            cost, letter, code = min((cost, letter, (0, None, 1, 2)[letter]),
                                     (INSERT + inserted[0], 1, 3 + (0, None, 1, 2)[inserted[1]]))
            costs.append(cost)
            note |= code << 3 * state
        least = min(costs)
        self[case] = answer = tuple(c - least for c in costs), note
        return answer


def _notes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Best edits of turns that come last first; one row per conversation and ``NOTES_AT_ONCE`` turns."""
    best, conversation, costs, notes, place, number = BestEdits(), None, AT_END, [], None, 0

    def row() -> tuple:
        return (conversation, *place, number, np.array(notes[::-1], "<u2").tobytes())

    for batch in batches:
        out = []
        for conv_id, turn, role, digest, initial, fault in zip(*(batch[c].tolist() for c in (
                "conv_id", "turn", "role", "digest", "initial", "fault"))):
            if conv_id != conversation or len(notes) == NOTES_AT_ONCE:
                if notes:
                    out.append(row())
                number += 1
                notes = []
                if conv_id != conversation:
                    conversation, costs = conv_id, AT_END
            costs, note = best[costs, initial, fault]
            notes.append(note)
            place = (turn, role, digest)
        yield pd.DataFrame(out, columns=["conv_id", "turn", "role", "digest", "number", "notes"]).astype({"turn": "Int64"})
    if notes:
        yield pd.DataFrame([row()], columns=["conv_id", "turn", "role", "digest", "number", "notes"]).astype({"turn": "Int64"})


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply the noted edits to turns that come in order, each after the notes about it."""
    conversation, state, step, ahead = None, START, 0, deque()
    names = [c.split()[0] for c in EDITS.split(", ")]

    def inserted() -> tuple:
        nonlocal state, step
        state, step = DUE[state], step + 1
        return conversation, step - 1, "I", None, None, None, ROLES[state], ""

    def ended() -> list[tuple]:
        return [inserted() for _ in range(AT_END[state] // INSERT)]

    for batch in batches:
        out = []
        for conv_id, turn, role, text, notes in zip(*(batch[c].tolist() for c in ("conv_id", "turn", "role", "text", "notes"))):
            if conv_id != conversation:
                out += ended()
                conversation, state, step, ahead = conv_id, START, 0, deque()
            if notes is not None:
                ahead.append(iter(np.frombuffer(notes, "<u2").tolist()))
                continue
            note = next(ahead[0], None)
            while note is None:
                ahead.popleft()
                note = next(ahead[0], None)
            code = note >> 3 * state & 7
            if code > 2:
                out.append(inserted())
            edit, new = "DKR"[code % 3], None
            if edit == "K":
                state, new = kept_as(state, role[:1]), role
            elif edit == "R":
                state = DUE[state]
                new = ROLES[state]
            out.append((conversation, step, edit, FAULTS[note >> 12], None if pd.isna(turn) else int(turn), role, new,
                        None if new is None else text))
            step += 1
        yield pd.DataFrame(out, columns=names).astype({"turn": "Int64"})
    yield pd.DataFrame(ended(), columns=names).astype({"turn": "Int64"})


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation sound, one row per turn or inserted turn, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored,
    and a null role or text counts as one space.  Turns come by number, those without one
    first; turns with the same number by role and text.  ``fault`` is the first that holds
    of: ``blank``, ``duplicate`` (role and text came before) and ``truncated`` (doesn't end
    a sentence).  The first two are always deleted.  ``edit`` is K (kept), R (given another
    role), D (deleted) or I (inserted); ``role`` and ``text`` are those after it, null for
    deleted turns, and ``old_role`` is the one before.  Of equally cheap repairs the one
    with the alphabetically first edits is taken.  An empty table gives no rows.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.sha2("text", 256))
    trimmed = F.rtrim("text", F.lit(WHITE))
    slim = rows.select(
        "conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"),
        F.when(trimmed == "", 3).when(F.substring(trimmed, -1, 1).isin(".", "!", "?"), 0).otherwise(1).alias("look"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    faulty = slim.repartition("conv_id").withColumn(
        "fault", F.when((F.col("look") < 3) & (F.row_number().over(same) > 1), 2).otherwise(F.col("look")))
    backwards = faulty.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("digest"), F.desc("fault"))
    notes = backwards.mapInPandas(
        _notes, "conv_id long, turn long, role string, digest string, number long, notes binary")
    both = rows.withColumns({"number": F.lit(None).cast("long"), "notes": F.lit(None).cast("binary")}).unionByName(
        notes.withColumn("text", F.lit(None).cast("string")))
    in_order = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "digest", F.desc_nulls_last("number"))
    return in_order.select("conv_id", "turn", "role", "text", "notes").mapInPandas(_edited, EDITS)


class Summary:
    """Counts and digest of one conversation, fed with its edits in order."""

    def __init__(self, conv_id: int):
        self.conv_id, self.faults, self.cost, self.illegal, self.turns = conv_id, dict.fromkeys(FAULTS, 0), 0, 0, 0
        self.first = self.last = self.initial = None
        self.audit, self.digest, self.begun = [], hashlib.sha256(), False

    def add(self, edit, fault, turn, old_role, role, text) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            self.faults[fault] += 1
            self.cost += TRUNCATED * (fault == "truncated" and edit != "D")
            if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = old_role[:1]
            if not pd.isna(turn):
                self.turns += turn != self.last
                self.first, self.last = turn if self.first is None else self.first, turn
        if edit != "D":
            self.digest.update(f"{chr(10) * self.begun}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = 0 if self.first is None else int(self.last - self.first) + 1 - self.turns
        return (self.conv_id, gaps, *(self.faults[f] for f in ("blank", "duplicate", "truncated")), self.illegal,
                self.cost, "".join(self.audit), self.digest.hexdigest())


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, and what :func:`repair_turns` does about them.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow
    each other, ``audit`` is the edits in order, and ``repaired_sha256`` the digest of the
    repaired turns as lines ``role:text``.
    """
    names = [c.split()[0] for c in REPORT.split(", ")]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            out = []
            for conv_id, *edit in zip(*(batch[c].tolist() for c in (
                    "conv_id", "edit", "fault", "turn", "old_role", "role", "text"))):
                if current is None or conv_id != current.conv_id:
                    if current:
                        out.append(current.row())
                    current = Summary(conv_id)
                current.add(*edit)
            yield pd.DataFrame(out, columns=names)
        if current:
            yield pd.DataFrame([current.row()], columns=names)

    # The edits are still in order, and each conversation's lie in one partition.
    return repair_turns(turns).mapInPandas(summarise, REPORT)
