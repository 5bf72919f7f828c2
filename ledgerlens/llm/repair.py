"""Repairing the structure of conversations: who speaks when, without blank or repeated turns.

A sound conversation has an optional system turn and then user and assistant in
alternation, ending with the assistant.  For each number of turns there is just
one such order of roles, so a conversation is repaired by aligning its turns with
the grammar string of every feasible length and taking the cheapest alignment.
The table of edit costs has a row for each turn and a column for each length
reached so far.  The strings for all lengths start alike, so they share one
table; deleting everything gives the first bound, and only the band of columns
that can still stay below the best known cost is filled in.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import filled

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
_SPACE = " \t\n\v\f\r"
_SPOKEN = {"u": "user", "a": "assistant"}
_FOLLOWING = ("su", "ua", "au")
COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of every turn, given as role and text: ``blank``, ``duplicate``, ``truncated`` or none."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].rstrip(_SPACE)
        faults.append(
            "blank" if not said else "duplicate" if turn in seen else "" if said[-1] in ".!?" else "truncated"
        )
        seen.add(turn)
    return faults


def _expected(opening: str, column: int) -> str:
    """Role initial that the grammar string with this ``opening`` has at a column."""
    return opening[column] if column < len(opening) else "ua"[(column - len(opening)) % 2]


def align(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """Least cost of repairing the turns, and the initials of the edits that do it.

    Of equally cheap repairs the one whose edits come first in ASCII order wins.
    Columns of one table row that expect the same role have the same future, so
    only the better of them goes on and the band stays a few columns wide.
    """
    best = (DELETE_COST * len(roles), DELETE * len(roles))  # no turn left is also a sound conversation
    forced = [0] * (len(roles) + 1)  # what the turns from here on cost at least
    for i in range(len(roles) - 1, -1, -1):
        forced[i] = forced[i + 1] + (DELETE_COST if faults[i] else 0)
    for opening in ("", "s"):
        row = {0: (0, "")}
        for i in range(len(roles) + 1):
            # Insertions stay in the row.  More than two in one place never pay; the system turn is never inserted.
            for column, (cost, edits) in list(row.items()):
                for more in (1, 2):
                    inserted = (cost + more * INSERT_COST, edits + more * INSERT)
                    if column >= len(opening) and inserted[0] + forced[i] <= best[0]:
                        row[column + more] = min(row.get(column + more, inserted), inserted)
            row = _without_dominated(row, opening)
            if i == len(roles):
                break
            below: dict[int, tuple[int, str]] = {}
            for column, (cost, edits) in row.items():
                steps = [(column, cost + DELETE_COST, DELETE)]
                if faults[i] in ("", "truncated"):
                    extra = TRUNCATED_COST if faults[i] else 0
                    if roles[i][:1] == _expected(opening, column):
                        steps.append((column + 1, cost + extra, KEEP))
                    elif column >= len(opening):
                        steps.append((column + 1, cost + extra + REROLE_COST, REROLE))
                for to, total, edit in steps:
                    if total + forced[i + 1] <= best[0]:
                        below[to] = min(below.get(to, (total, edits + edit)), (total, edits + edit))
            row = below
        for column, (cost, edits) in row.items():
            if column > len(opening) and (column - len(opening)) % 2 == 0:
                best = min(best, (cost, edits))
    return best


def _without_dominated(row: dict[int, tuple[int, str]], opening: str) -> dict[int, tuple[int, str]]:
    """The best of all columns that expect the same roles from here on; one pair has to be complete to end."""
    kept: dict[tuple[int, int], int] = {}
    for column in row:
        after = column - len(opening)
        kind = (after, 0) if after < 2 else (after % 2, 2)
        if kind not in kept or row[column] < row[kept[kind]]:
            kept[kind] = column
    return {column: row[column] for column in kept.values()}


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after ``edits`` as returned by :func:`align`."""
    opening = "s" if (len(edits) - edits.count(DELETE)) % 2 else ""
    rest, repaired = iter(turns), []
    for edit in edits:
        turn = None if edit == INSERT else next(rest)
        if edit != DELETE:
            role = turn[0] if edit == KEEP else _SPOKEN[_expected(opening, len(repaired))]
            repaired.append((role, turn[1] if turn else ""))
    return repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the cheapest repair and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    ordered by ``turn``, nulls first, those of equal number by role and text;
    null roles and texts count as empty.  Returns ``conv_id``; ``gaps`` (numbers
    missing between the first and the last turn); how many turns are ``blank``,
    ``duplicate`` (same role and text as an earlier one) and ``truncated`` (no
    sentence end), each counted under its first fault; ``illegal`` (neighbours
    whose roles may not follow each other); ``cost`` and ``audit`` of the repair,
    one initial for each edit (keep, re-role, delete, insert); and ``repaired``,
    an array of ``role`` and ``text``.

    Blank and repeated turns are always deleted.  A repeated row is a duplicate
    turn; an empty table gives an empty result; other columns are not read.  A
    repaired conversation is one value, so it must fit into one task.
    """
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ))).alias("turns"))
    numbers = "array_distinct(filter(turns.turn, n -> n IS NOT NULL))"
    gaps = F.expr(f"coalesce(array_max({numbers}) - array_min({numbers}) + 1 - size({numbers}), 0)")
    texts = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filled(batches):
            counts, audits, repaired = [], [], []
            for conversation in batch.column(2):
                said = [(t["role"], t["text"]) for t in conversation.as_py()]
                faults, initials = faults_of(said), [role[:1] for role, _ in said]
                cost, audit = align(initials, faults)
                illegal = sum(a + b not in _FOLLOWING for a, b in zip(initials, initials[1:]))
                counts.append((*map(faults.count, COUNTS[:3]), illegal, cost))
                audits.append(audit)
                repaired.append([{"role": role, "text": text} for role, text in apply_edits(said, audit)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(audits), pa.array(repaired, texts)],
                names=["conv_id", "gaps", *COUNTS, "audit", "repaired"],
            )

    return ordered.select("conv_id", gaps.cast("bigint").alias("gaps"), "turns").mapInArrow(
        repair,
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, "
        "audit string, repaired array<struct<role: string, text: string>>",
    )
