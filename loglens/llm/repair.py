"""Repair of damaged chat logs: the cheapest edits that restore a conversation's structure."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
#: Cost of an edit and its place among the letters, which orders edits of equal cost.
KEEP, REROLE, DELETE, INSERT = (0, 3), (2, 4), (3, 1), (2, 2)
LETTERS = " DIKR"
#: What the repaired turns so far end in: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the next user or assistant turn; roles must alternate, the user first.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state after a turn that keeps its role, by state before and role initial.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}


def _faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn: ``blank``, ``duplicate`` (of any earlier turn), ``truncated`` or none."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].rstrip(SPACE)
        faults.append("blank" if not said else "duplicate" if turn in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def _cheapest(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones, those whose letters sort first.

    One whole number weighs a way to go on from a state: its high digits are the cost, its low digits (three
    bits each, as many as edits can be needed) the letters in order, with zeros behind the last. So the
    smaller number is the better way, and the best one from each state follows from those one turn later.
    """
    width = 3 * (3 * len(turns) + 2)
    low, first, never = (1 << width) - 1, width - 3, 1 << (width + 64)

    def then(edit: tuple[int, int], rest: int, extra: int = 0) -> int:
        return ((rest >> width) + edit[0] + extra << width) | (edit[1] << first) | ((rest & low) >> 3)

    def with_inserts(ways: list[int]) -> list[int]:
        for _ in range(2):  # more than one user and one assistant turn in a row never pay
            ways = [min(way, then(INSERT, ways[NEXT[state]])) for state, way in enumerate(ways)]
        return ways

    ways = with_inserts([0, never, never, 0])
    for (role, _), fault in zip(reversed(turns), reversed(faults)):
        here = [then(DELETE, way) for way in ways]
        if fault not in ("blank", "duplicate"):
            extra = int(fault == "truncated")
            for state in range(4):
                here[state] = min(here[state], then(REROLE, ways[NEXT[state]], extra))
                kept = KEPT.get((state, role[:1]))
                if kept is not None:
                    here[state] = min(here[state], then(KEEP, ways[kept], extra))
        ways = with_inserts(here)
    best = ways[START]
    digits = format(best & low, "o").zfill(width // 3).rstrip("0")
    return best >> width, "".join(LETTERS[int(d)] for d in digits)


def _edited(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The turns after the edits."""
    rest, state, edited = iter(turns), START, []
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        state = KEPT[state, role[:1]] if letter == "K" else NEXT[state]
        edited.append((role if letter == "K" else ROLES[state], text))
    return edited


def _repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    known = {n for n in numbers if n is not None}
    faults = _faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit = _cheapest(turns, faults)
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in _edited(turns, audit)],
    }


_REPORT = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
_SCHEMA = pa.schema([("conv_id", pa.int64()), *_REPORT, ("audit", pa.string()),
                     ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    done, held = [], 0
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        numbers, turns = [], []
        for _, number, role, text in group:
            numbers.append(number)
            turns.append((role, text))
        done.append({"conv_id": conv_id, **_repair(numbers, turns)})
        held += len(turns)
        if held >= 10_000:
            yield pa.RecordBatch.from_pylist(done, _SCHEMA)
            done, held = [], 0
    if done:
        yield pa.RecordBatch.from_pylist(done, _SCHEMA)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``(conv_id, turn, role, text)``: its faults, and the cheapest repair.

    A repaired conversation starts with at most one system turn, after which user and assistant turns
    alternate, from a user turn to an assistant turn; it may also be empty. Edits are letters in
    ``audit``: K keeps a turn, R (cost 2) makes it the user's or the assistant's, D (3) deletes it, I (2)
    inserts an empty one. Blank turns and repeats of an earlier turn must go. A truncated turn, one that ends without
    ``.``, ``!`` or ``?``, costs 1 more if it stays. Equally cheap repairs are decided by their letters.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by their
    first fault, ``illegal`` the neighbours whose roles may not follow each other. ``repaired`` holds the turns after
    the edits. Other columns are dropped.

    Turns are ordered by number, nulls first, then role and text; repeated rows count as repeats. A null
    role or text is read as one space. A null id is an id like any other; an empty table gives an empty one.
    Tasks hold one conversation at a time, however they are spread. Time grows with the square of a
    conversation's length, for the numbers that are compared grow with it: 10,000 turns take about a second.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    report = ", ".join(f"{name} bigint" for name, _ in _REPORT)
    return ordered.mapInArrow(_repair_all, f"conv_id bigint, {report}, audit string, repaired array<struct<role:string,text:string>>")
