"""Conversation repair against trying all edits.  All turns are made up, many of them faulty on purpose."""

import random
import re

from routeprivacy.llm.repair import cheapest_edits, repair_conversations, turn_faults

SCHEMA = "conv_id long, turn long, role string, text string, turns string, cost string"
GOOD = re.compile("(s?(ua)+)?")


def all_edits(initials, faults):
    """The cheapest edits of all that give a well-formed conversation, first in ASCII order."""
    best = [4 * len(initials), "D" * len(initials)]

    def go(at, roles, cost, audit):
        if cost > best[0]:
            return
        if at == len(initials) and GOOD.fullmatch(roles):
            best[:] = min(best, [cost, audit])
        for role in "ua":
            go(at, roles + role, cost + 3, audit + "I")
        if at < len(initials):
            go(at + 1, roles, cost + 4, audit + "D")
            if faults[at] in ("", "truncated"):
                extra = 3 * (faults[at] == "truncated")
                go(at + 1, roles + (initials[at] or "?"), cost + extra, audit + "K")
                for role in "ua":
                    go(at + 1, roles + role, cost + 3 + extra, audit + "R")

    go(0, "", 0, "")
    return tuple(best)


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(2)
    for n in [0, 1, 2, 3, 3, 4] * 25:
        initials = [rng.choice("suuaa x") for _ in range(n)]
        faults = [rng.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(n)]
        cost, edits = cheapest_edits(initials, faults)
        assert (cost, "".join(e for e, _, _ in edits)) == all_edits(initials, faults), (initials, faults)


def test_long_conversations_are_mended():
    rng = random.Random(3)
    initials = [rng.choice("sua") for _ in range(20_000)]
    cost, edits = cheapest_edits(initials, [""] * len(initials))
    prices, roles, paid = {"K": 0, "R": 3, "D": 4, "I": 3}, [], 0
    for edit, turn, role in edits:
        paid += prices[edit]
        roles += [] if edit == "D" else [role[0] if role else initials[turn]]
    assert paid == cost and GOOD.fullmatch("".join(roles))


def test_faults_are_told_in_order():
    turns = [("user", "Hi."), ("user", "Hi."), ("user", " \t"), ("user", " \t"), ("assistant", "Hi. \n"), ("user", "so"), ("user", "\xa0")]
    assert turn_faults(turns) == ["", "duplicate", "blank", "blank", "", "truncated", "truncated"]


def test_whole_conversations(spark):
    rows = [
        (1, 0, "user", "Is it?"), (1, 1, "assistant", "Yes."), (1, 4, "user", "Why?"), (1, 4, "user", "Why?"), (1, None, "system", "Be brief."),
        (2, 7, None, None), (2, None, "assistant", "So it is."),
        (None, 3, "user", "Then?"),
    ]
    df = spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA).repartition(3)
    got = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert set(got) == {1, 2, None}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 0, 1, 7, "KKKKDI")
    assert [tuple(t) for t in one.repaired] == [("system", "Be brief."), ("user", "Is it?"), ("assistant", "Yes."), ("user", "Why?"), ("assistant", "")]
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit) == (0, 1, 7, "DIK"[1:] + "D")
    assert (got[None].cost, got[None].audit) == (3, "KI")
    assert repair_conversations(df.limit(0)).collect() == []
