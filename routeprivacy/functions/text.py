"""Typing of text fields from the raw visit log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank, or an optionally signed base-10 integer, with surrounding white space.
_BLANK_OR_INTEGER = r"^\s*([+-]?[0-9]+)?\s*$"


def _well_formed(text: Column) -> Column:
    return text.rlike(_BLANK_OR_INTEGER)


def parse_int(text: Column) -> Column:
    """The integer held by ``text``; null when the text is null, blank or not an integer.

    Digits are ASCII only, so 'O7' (letter O) and non-ASCII digits do not parse.
    Values beyond the int range do not parse either.  The pattern decides
    whether the text is an integer; the cast, which ignores the same
    surrounding white space, produces its value.
    """
    return F.when(_well_formed(text), text.try_cast("int"))


def is_malformed_int(text: Column) -> Column:
    """True when the text is neither blank nor a base-10 integer that fits an int."""
    overflow = text.try_cast("int").isNull() & text.rlike("[0-9]")
    return text.isNotNull() & (~_well_formed(text) | overflow)
