"""One-hot bit strings, seeded uniform draws and report checks.

A location at position i of a domain of D locations is written as D
characters '0'/'1' with the single '1' at index i, index 0 leftmost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_32 = float(2**32)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def one_hot(position: Column | str, width: int | Column) -> Column:
    """D-character string with '1' at ``position`` (0-based) and '0' elsewhere."""
    pos = _col(position)
    d = _lit(width)
    return F.concat(F.repeat(F.lit("0"), pos), F.lit("1"), F.repeat(F.lit("0"), d - pos - 1))


def bit_at(bits: Column | str, index: Column | int) -> Column:
    """The character at 0-based ``index`` of a bit string."""
    return F.substring(_col(bits), _lit(index) + 1, 1)


def count_ones(bits: Column | str) -> Column:
    """Number of '1' characters."""
    b = _col(bits)
    return F.length(b) - F.length(F.replace(b, F.lit("1"), F.lit("")))


def is_bit_string(bits: Column | str) -> Column:
    """True when the text is made only of '0' and '1' (empty passes; check width separately)."""
    return F.length(F.translate(_col(bits), "01", "")) == 0


def _draw_from_text(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / _TWO_TO_32


def uniform_draw(seed: Column | int, key: Column, side: str, index: Column | int) -> Column:
    """Deterministic draw in [0, 1): the first 8 hex digits of md5('seed|key|side|index') / 2^32."""
    text = F.concat_ws("|", _lit(seed).cast("string"), key, F.lit(side), _lit(index).cast("string"))
    return _draw_from_text(text)


def draw_threshold(prob: float) -> str:
    """Eight hex digits T with: draw < prob exactly when the digest's first 8 hex digits are below T.

    The draw is h / 2^32 for the integer h of those digits; h / 2^32 < prob
    holds exactly when h < ceil(prob * 2^32), both sides being exact in double
    precision.  Lowercase hex of equal width orders like the numbers, and a
    longer string with an equal prefix sorts after it, so the whole digest can
    be compared with T as text.
    """
    limit = math.ceil(float(prob) * 2**32)
    if not 0 < limit < 2**32:
        raise ValueError(f"probability {prob} must lie strictly between 0 and 1")
    return format(limit, "08x")


def randomised_one_hot(
    position: Column, width: int, key: Column, side: str, seed: int, p: float, q: float
) -> Column:
    """Randomised one-hot report of a location.

    Bit k is '1' when its draw (see :func:`uniform_draw`) is below p at the
    true position, else below q.  Each bit uses its own draw, so identical keys
    give identical reports and partitioning does not matter.  The comparison is
    made on the digest text against :func:`draw_threshold`, without converting
    numbers.  One expression serves all bits, so the generated code stays small
    enough for the JVM to compile, whatever the width.
    """
    places = F.lit([str(k) for k in range(width)]).cast("array<string>")
    keep, flip = F.lit(draw_threshold(p)), F.lit(draw_threshold(q))

    def bits(trip: Column) -> Column:
        def bit(place: Column) -> Column:
            cut = F.when(place == trip["position"], keep).otherwise(flip)
            return F.when(F.md5(F.concat(trip["prefix"], place)) < cut, F.lit("1")).otherwise(F.lit("0"))

        return F.array_join(F.transform(places, bit), "")

    prefix = F.concat(F.lit(f"{int(seed)}|"), key, F.lit(f"|{side}|"))
    # In an array of its own, so that position and prefix are worked out once, not once per bit.
    trip = F.array(F.struct(position.cast("string").alias("position"), prefix.alias("prefix")))
    return F.get(F.transform(trip, bits), F.lit(0))
