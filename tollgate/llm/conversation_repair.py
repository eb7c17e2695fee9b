"""Repairing the structure of conversations by lightest derivation.

A well-formed conversation is an optional system turn and then pairs of a user and an assistant turn.
Every way to repair a damaged one is a derivation: its items say that the first so many turns, edited,
lead the format from one state to another, and each deduction joins such an item with an edit of the
next turn or with an inserted turn. An item weighs the cost of its edits, then their initials; a deduction
only adds to both. Knuth's generalisation of Dijkstra's algorithm therefore settles items from the lightest
on, and stops at the first that covers all turns and may end there.

Long conversations are repaired in blocks: each yields the lightest edits between every two states of
the format, and the blocks are then joined by the same algorithm."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = [".", "!", "?"]
# States of the format, by what was last said, and the state that a role (its initial) leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
FORMAT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
# What edits cost, and what it costs to leave a text that breaks off.
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
BLOCK = 32

Weight = tuple[int, str]  # cost and initials of the edits
Leads = dict[tuple[int, int], Weight]  # the lightest edits that lead from one state to another

INSERTED: Leads = {(a, b): (INSERT, "I") for (a, role), b in FORMAT.items() if role != "s"}


def turn_edits(initial: str, must_go: bool, broken_off: bool) -> Leads:
    """What one turn can be edited into: kept, given another role, or deleted."""
    leads: Leads = {(state, state): (DELETE, "D") for state in range(4)}
    if not must_go:
        extra = BROKEN_OFF if broken_off else 0
        for (a, role), b in FORMAT.items():
            if role == initial:
                leads[a, b] = (KEEP + extra, "K")
            elif role != "s":
                leads[a, b] = (REROLE + extra, "R")
    return leads


def lightest(steps: Sequence[Leads], start: int, ends: Sequence[int] | None = None) -> dict[int, Weight]:
    """The lightest derivations that take all ``steps`` in order, by the state they end in: of the first of
    ``ends`` to be settled, or of every state that can be reached."""
    settled: set[tuple[int, int]] = set()
    agenda: list[tuple[int, str, int, int]] = [(0, "", 0, start)]
    goals: dict[int, Weight] = {}
    while agenda:
        cost, audit, taken, state = heapq.heappop(agenda)
        if (taken, state) in settled:
            continue
        settled.add((taken, state))
        if taken == len(steps):
            if ends is None or state in ends:
                goals[state] = (cost, audit)
                if ends is not None:
                    break
        for after, leads in ((taken, INSERTED), *([(taken + 1, steps[taken])] if taken < len(steps) else [])):
            for (a, b), (more, edits) in leads.items():
                if a == state and (after, b) not in settled:
                    heapq.heappush(agenda, (cost + more, audit + edits, after, b))
    return goals


def repair(turns: Sequence[Leads]) -> Weight:
    """Cost and initials of the lightest edits that make the turns a well-formed conversation."""
    while len(turns) > BLOCK:
        blocks = [turns[i:i + BLOCK] for i in range(0, len(turns), BLOCK)]
        turns = [{(a, b): w for a in range(4) for b, w in lightest(block, a).items()} for block in blocks]
    return next(iter(lightest(turns, START, ENDS).values()))


def replay(audit: str, initials: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """The turns that the edits leave: the place of the original (``None``: inserted) and the new role
    (``None``: its own)."""
    state, place, left = START, count(), []
    for edit in audit:
        source = None if edit == "I" else next(place)
        if edit == "D":
            continue
        role = None if edit == "K" else "assistant" if state == USER else "user"
        state = FORMAT[state, role[0] if role else initials[source]]
        left.append((source, role))
    return left


_REPAIR = ("struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string,"
           "turns:array<struct<source:int,role:string>>>")


def _repaired(conversations: pa.Array) -> pa.Array:
    legal = {"su", "ua", "au"}
    rows = []
    for turns in conversations.to_pylist():
        seen: set[bytes] = set()
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        edits = []
        for turn in turns:
            repeated = turn["digest"] in seen
            seen.add(turn["digest"])
            fault = ("blank" if not turn["last"] else "duplicate" if repeated
                     else "truncated" if turn["last"] not in SENTENCE_ENDS else None)
            if fault:
                faults[fault] += 1
            edits.append(turn_edits(turn["initial"], fault in ("blank", "duplicate"), fault == "truncated"))
        initials = [t["initial"] for t in turns]
        cost, audit = repair(edits)
        rows.append({**faults, "illegal": sum(a + b not in legal for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit,
                     "turns": [{"source": s, "role": r} for s, r in replay(audit, initials)]})
    left = pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())]))
    counts = [(n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")]
    return pa.array(rows, pa.struct([*counts, ("audit", pa.string()), ("turns", left)]))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Find the faults of every conversation and repair it with the cheapest edits.

    A turn is ``blank`` without any text, else ``duplicate`` when an earlier one has its role and text, else
    ``truncated`` when it does not end in a full stop, exclamation or question mark. Blank and duplicate
    turns are deleted; other turns are kept, given another role or deleted, and missing ones inserted
    without text. Of equally cheap repairs the one whose edit initials sort first is taken.

    Returns one row per conversation: its identifier, ``gaps`` (turn numbers missing between the lowest and
    the highest), the number of turns with each fault, ``illegal`` (neighbours whose roles may not follow
    each other), ``cost``, ``audit`` (initials of the edits: Keep, Rerole, Delete, Insert) and ``repaired``, the
    turns that are left, each with ``role`` and ``text``.

    Turns are taken in order, those without a number first; equal numbers are ordered by role and text. A
    NULL role or text is empty. Rows without a conversation identifier form one conversation. Other columns are
    ignored. A conversation becomes one row, so a task must be able to hold the longest."""
    own = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                       F.coalesce(text, F.lit("")).alias("text"))
    whole = own.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def looked_at(t):
        return F.struct(F.left(t["role"], F.lit(1)).alias("initial"), F.right(F.rtrim(t["text"], F.lit(WHITE_SPACE)), F.lit(1)).alias("last"),
                        F.unhex(F.sha2(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]), 256)).alias("digest"))

    found = whole.withColumn("r", F.arrow_udf(_repaired, _REPAIR)(F.transform("turns", looked_at)))
    numbers = F.array_compact("turns.turn")
    missing = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    originals = F.col("turns")

    def as_left(t):
        return F.struct(F.coalesce(t["role"], F.get(originals, t["source"])["role"]).alias("role"),
                        F.coalesce(F.get(originals, t["source"])["text"], F.lit("")).alias("text"))

    return found.select(F.col("id").alias(conversation), F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), "r.blank", "r.duplicate",
                        "r.truncated", "r.illegal", "r.cost", "r.audit", F.transform("r.turns", as_left).alias("repaired"))
