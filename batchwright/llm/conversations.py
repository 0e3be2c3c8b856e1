"""Repair the turn structure of conversations at the least cost, by depth-first branch and bound.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, ending with the assistant, or nothing at all. Each row can be kept, given
another role or deleted, and empty turns can be inserted. The search walks through the
rows of one conversation with an explicit stack. It leaves a branch when its cost and the
least cost of the rows to come pass the best repair found so far, or when another branch
reached the same place more cheaply.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}  # role initials that may follow; "" stands for the beginning
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
STRETCH = 64  # rows searched at a time; ways to reach each end state are carried on
APART = 7  # what two states at the same row can differ by in the cost of all that follows
RESULT = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): ``blank``, ``duplicate``, ``truncated`` or none."""
    seen, found = set(), []
    for turn in turns:
        end = turn[1].rstrip(BLANKS)[-1:]
        found.append("blank" if not end else "duplicate" if turn in seen else "" if end in ".!?" else "truncated")
        seen.add(turn)
    return found


def _search(rows: list[tuple[str, str]], entries: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """Cheapest (cost, audit) for each state after ``rows``, from the states and costs before them."""
    to_come = [0]
    for _, fault in reversed(rows):
        to_come.append(to_come[-1] + {"": 0, "truncated": min(TRUNCATED, DELETE)}.get(fault, DELETE))
    to_come.reverse()
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    ends: dict[str, tuple[int, str]] = {}
    incumbent = None
    stack = [(cost, audit, 0, state) for state, (cost, audit) in sorted(entries.items(), reverse=True)]
    while stack:
        cost, audit, at, state = stack.pop()
        if incumbent is not None and cost + to_come[at] > incumbent + (0 if last else APART):
            continue
        if (cost, audit) >= reached.get((at, state), (cost + 1, "")):
            continue
        reached[at, state] = cost, audit
        if at == len(rows) and (not last or state in ("", "a")):
            ends[state] = cost, audit
            incumbent = cost if incumbent is None else min(cost, incumbent)
            continue
        for role in NEXT[state]:
            if role in ROLES:
                stack.append((cost + INSERT, audit + "I", at, role))
        if at == len(rows):
            continue
        initial, fault = rows[at]
        stack.append((cost + DELETE, audit + "D", at + 1, state))
        if fault in ("", "truncated"):
            extra = TRUNCATED if fault else 0
            for role in NEXT[state]:
                if role in ROLES and role != initial:
                    stack.append((cost + REROLE + extra, audit + "R", at + 1, role))
            if initial and initial in NEXT[state]:
                stack.append((cost + extra, audit + "K", at + 1, initial))
    return ends


def cheapest_repair(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits (K, R, D, I in order; the least in ASCII among equals) that repair rows of (role initial, fault)."""
    states = {"": (0, "")}
    for start in range(0, max(len(rows), 1), STRETCH):
        states = _search(rows[start:start + STRETCH], states, start + STRETCH >= len(rows))
    return min(states.values())


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of ``audit``."""
    rows, done, state = iter(turns), [], ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if state == "u" else "u"]
        state = role[0]
        done.append((role, text))
    return done


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    found = []
    for conv_id, group in groupby(rows, lambda row: row[0]):
        numbers, turns = set(), []
        for _, turn, role, text in group:
            numbers.update(() if turn is None else (int(turn),))
            turns.append((role, text))
        wrong = faults(turns)
        initials = [role[:1] for role, _ in turns]
        cost, audit = cheapest_repair(list(zip(initials, wrong)))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        found.append((conv_id, gaps, wrong.count("blank"), wrong.count("duplicate"), wrong.count("truncated"), illegal, cost, audit,
                      [{"role": role, "text": text} for role, text in repaired_turns(turns, audit)]))
        if len(found) == 500:
            yield pd.DataFrame(found)
            found = []
    yield pd.DataFrame(found, columns=range(9))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Rows are taken by ``turn``, nulls first, equal turns by role and text; a null role or text
    is a single space. Keeping a row costs nothing, giving it the user's or assistant's role 3,
    deleting it 4 and inserting an empty turn 3. Blank rows and those whose role and text were
    seen before must go; a kept row that does not end in a full stop, question or exclamation
    mark costs 3 more. Returns ``conv_id``, ``gaps`` (numbers missing between the turns),
    ``blank``, ``duplicate`` and ``truncated`` rows, ``illegal`` neighbours, ``cost``, ``audit``
    (initials of keep, rerole, delete and insert in order) and the ``repaired`` turns.
    Other columns are left out; rows without a ``conv_id`` form one conversation. A
    conversation is held in one task's memory.
    """
    one = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", one).alias("role"), F.coalesce("text", one).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    found = ordered.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text").mapInPandas(_repair, RESULT)
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
