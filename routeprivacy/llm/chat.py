"""Chat formatting: turns become one training text with a loss flag on every piece of it."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeprivacy.llm.columns import text_of

UNESCAPE = r"(?s)\\(.)"


@dataclass(frozen=True)
class Marks:
    """What stands around the text of one role, and whether a model learns that text."""

    opening: str
    closing: str
    learn: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: marks per role, marks for any other role, and the order roles may take.

    ``order`` maps the last role (empty at the start) to the roles that may
    follow; ``last`` lists the roles a conversation may end with.  No mark may
    begin with its own ending, so that a text can never shift where a mark is found.
    """

    roles: dict[str, Marks] = field(
        default_factory=lambda: {
            "system": Marks("<<SYS>>", "<</SYS>>"),
            "user": Marks("[INST]", "[/INST]"),
            "assistant": Marks("<s>", "</s>", learn=True),
        }
    )
    other: Marks = Marks("[ROLE]", "[/ROLE]")
    named: str = "[TEXT]"
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for mark in self.marks():
            if len(mark) < 2 or "\\" in mark or any(mark.startswith(mark[-n:]) for n in range(1, len(mark))):
                raise ValueError(f"mark {mark!r} is too short, holds a backslash or begins with its own ending")

    def marks(self) -> list[str]:
        around = [*self.roles.values(), self.other]
        return sorted({self.named, *(m.opening for m in around), *(m.closing for m in around)})

    def escape(self, text: Column) -> Column:
        """``text`` with a backslash set into every mark and after every backslash."""
        inside = "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in self.marks())
        return F.regexp_replace(text, rf"\\|{inside}", r"$0\\")

    def pieces(self, role: Column, text: Column) -> Column:
        """The turn as an array of (text, learn)."""

        def turn(marks: Marks, inner: Column) -> Column:
            parts = ((F.lit(marks.opening), False), (inner, marks.learn), (F.lit(marks.closing), False))
            return F.array(*(F.struct(t.alias("text"), F.lit(flag).alias("learn")) for t, flag in parts))

        body = self.escape(text)
        out = turn(self.other, F.concat(self.escape(role), F.lit(self.named), body))
        for name, marks in self.roles.items():
            out = F.when(role == name, turn(marks, body)).otherwise(out)
        return out

    def order_error(self, roles: Column) -> Column:
        """Index of the first turn out of order, the number of turns if the end is missing, or null."""
        allowed = [f"{a}>{b}" for a, following in self.order.items() for b in following]

        def move(at: Column, role: Column) -> Column:
            fits = F.concat(at["role"], F.lit(">"), role).isin(allowed)
            return F.struct(
                role.alias("role"),
                (at["n"] + F.lit(1)).alias("n"),
                F.when(at["bad"] >= 0, at["bad"]).when(fits, F.lit(-1)).otherwise(at["n"]).alias("bad"),
            )

        start = F.struct(F.lit("").alias("role"), F.lit(0).alias("n"), F.lit(-1).alias("bad"))
        return F.aggregate(
            roles,
            start,
            move,
            lambda at: F.when(at["bad"] >= 0, at["bad"]).when(~at["role"].isin(*self.last), at["n"]),
        )

    def read_turns(self, formatted: Column) -> Column:
        """The (role, text) turns of a formatted text, unescaped."""
        around = [(None, self.other), *self.roles.items()]
        pattern = "(?s)" + "|".join(f"{re.escape(m.opening)}.*?{re.escape(m.closing)}" for _, m in around)

        def inner(turn: Column, marks: Marks) -> Column:
            return F.substring(
                turn, F.lit(len(marks.opening) + 1), F.length(turn) - len(marks.opening) - len(marks.closing)
            )

        def clear(text: Column) -> Column:
            return F.regexp_replace(text, UNESCAPE, "$1")

        def read(turn: Column) -> Column:
            rest = inner(turn, self.other)
            cut = F.instr(rest, self.named)
            out = F.struct(
                clear(F.substring(rest, F.lit(1), cut - 1)).alias("role"),
                clear(F.substring(rest, cut + len(self.named), F.length(rest))).alias("text"),
            )
            for name, marks in self.roles.items():
                whole = F.struct(F.lit(name).alias("role"), clear(inner(turn, marks)).alias("text"))
                out = F.when(F.startswith(turn, F.lit(marks.opening)), whole).otherwise(out)
            return out

        return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), F.lit(0)), read)


def format_chats(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, ``pieces`` (text and whether it is learned, in order),
    ``formatted`` (the pieces joined) and ``order_error``, the index of the first
    turn that breaks the template's order, or null.  Out-of-order conversations
    are formatted too; callers drop them by ``order_error``.

    Turns are ordered by turn, nulls first, then by role and text, so repeated
    turn numbers and repeated rows have a fixed order and all stay.  Null role and
    null text count as empty; a null conv_id is a conversation of its own.  An
    empty table gives no rows.  One conversation is one training text, so its
    turns meet in one row; everything else is done turn by turn before that.
    """
    template = template or ChatTemplate()
    role = text_of("role")
    turns = conversations.select(
        "conv_id", F.struct("turn", role.alias("role"), template.pieces(role, text_of("text")).alias("pieces")).alias("t")
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return chats.select(
        "conv_id",
        F.flatten(F.col("t.pieces")).alias("pieces"),
        F.array_join(F.flatten(F.transform("t", lambda t: t["pieces"]["text"])), "").alias("formatted"),
        template.order_error(F.col("t.role")).alias("order_error"),
    )


def learned_text(pieces: Column) -> Column:
    """All text under the loss flags, unescaped, with nothing between."""
    learned = F.filter(pieces, lambda p: p["learn"])
    return F.array_join(F.transform(learned, lambda p: F.regexp_replace(p["text"], UNESCAPE, "$1")), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read the result back and return its digests.

    The digests are taken from the formatted text and its loss flags alone, so
    they prove that nothing was lost, moved or wrongly escaped.
    """
    template = ChatTemplate()
    chats = format_chats(conversations, template).withColumn("turns", template.read_turns(F.col("formatted")))
    learned = chats.withColumn("learned", learned_text(F.col("pieces")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return learned.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.col("order_error").cast("long").alias("order_error"),
    )
