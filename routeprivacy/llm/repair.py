"""Conversation repair: the cheapest edits that turn damaged turns into a well-formed conversation."""

from __future__ import annotations

from collections.abc import Iterator
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
# What was said last: nothing, system, user, assistant.  A conversation may end after nothing or the assistant.
END = (0, inf, inf, 0)
# By what was said last, which roles may follow (by initial) and what is last then.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The speaker that an edit may name after each, and what is last then.
NAMED, THEN = ("user", "user", "assistant", "user"), (2, 2, 3, 2)

SCHEMA = (
    "conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of every turn (role, text): blank, duplicate, truncated or none."""
    seen, faults = set(), []
    for role, text in turns:
        said = text.strip(BLANK)
        faults.append(
            "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        )
        seen.add((role, text))
    return faults


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Costs by what was said last, when turns may also be put in before going on."""
    user = min(costs[2], costs[3] + INSERT)
    return min(costs[0], user + INSERT), min(costs[1], user + INSERT), user, min(costs[3], costs[2] + INSERT)


def _before(initial: str, fault: str, after: tuple[float, ...]) -> tuple[float, ...]:
    """Least costs from a turn on, by what was said last before it, given those after it."""
    costs = [cost + DELETE for cost in after]
    if fault in ("", "truncated"):
        extra = CUT_OFF if fault else 0
        for last, follows in enumerate(FOLLOWS):
            kept = after[follows[initial]] if initial in follows else inf
            costs[last] = min(costs[last], extra + min(kept, after[THEN[last]] + RELABEL))
    return _with_inserts(costs)


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, Iterator[tuple[str, int, str | None]]]:
    """The least cost, and its edits as (edit, turn, new role): Keep, Rerole, Delete or Insert.

    Of all cheapest edits, those whose initials come first in ASCII order.  Costs are
    worked out from the end; only those of about one turn in sqrt(n) are stored, and the
    ones between are worked out again when the edits are read from the start.
    """
    n = len(initials)
    step = isqrt(n) + 1
    costs = _with_inserts(list(END))
    stored = {n: costs}
    for turn in reversed(range(n)):
        costs = _before(initials[turn], faults[turn], costs)
        if turn % step == 0:
            stored[turn] = costs

    def edits() -> Iterator[tuple[str, int, str | None]]:
        last = 0
        for start in range(0, n, step):
            stop = min(start + step, n)
            block = [stored[stop]]
            for turn in reversed(range(start, stop)):
                block.append(_before(initials[turn], faults[turn], block[-1]))
            for turn in range(start, stop):
                after, here = block[stop - turn - 1], block[stop - turn]
                while here[last] != after[last] + DELETE and here[last] == here[THEN[last]] + INSERT:
                    yield "I", turn, NAMED[last]
                    last = THEN[last]
                extra = CUT_OFF if faults[turn] else 0
                if here[last] == after[last] + DELETE:
                    yield "D", turn, None
                elif initials[turn] in FOLLOWS[last] and here[last] == after[FOLLOWS[last][initials[turn]]] + extra:
                    yield "K", turn, None
                    last = FOLLOWS[last][initials[turn]]
                else:
                    yield "R", turn, NAMED[last]
                    last = THEN[last]
        while END[last]:
            yield "I", n, NAMED[last]
            last = THEN[last]

    return int(costs[0]), edits()


def _repaired(turns: list[dict]) -> tuple:
    """Counts, cost, edits and repaired turns of one conversation."""
    numbers = {t["turn"] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    said = [(t["role"], t["text"]) for t in turns]
    initials, faults = [role[:1] for role, _ in said], turn_faults(said)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    cost, edits = cheapest_edits(initials, faults)
    audit, repaired = [], []
    for edit, turn, role in edits:
        audit.append(edit)
        if edit != "D":
            old, text = said[turn] if edit != "I" else (None, "")
            repaired.append({"role": role or old, "text": text})
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, "".join(audit), repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults, the edits that mend it, and the result.

    A well-formed conversation is empty, or user and assistant in turn after at most one
    system turn; roles go by their first letter.  Keeping a turn is free unless its text is
    cut off; blank texts and turns that repeat an earlier one must go.  ``audit`` holds the
    initials of the cheapest edits in order, ``repaired`` the turns they leave.

    ``gaps`` counts the turn numbers missing between the smallest and the largest.  Turns
    without a number come first, and turns of one number are ordered by role and text.
    Null roles and texts count as one space, so such a text is blank.  Rows without a
    conv_id form one conversation.  An empty table gives no rows.

    A conversation is read by one task, since each edit depends on all turns.
    """
    kind = dict(turns.dtypes)["conv_id"]
    said = F.struct("turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    schema = SCHEMA.format(kind=kind)
    names = [part.split()[0] for part in schema.split(", ")[1:]]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        said = pa.struct([("role", pa.string()), ("text", pa.string())])
        types = [*[pa.int64()] * 6, pa.string(), pa.list_(said)]
        for batch in batches:
            made = [_repaired(conversation.as_py()) for conversation in batch.column("turns")]
            columns = zip(*made, strict=True) if made else [()] * len(types)
            arrays = [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *arrays], ["conv_id", *names])

    return whole.mapInArrow(repair, schema)
