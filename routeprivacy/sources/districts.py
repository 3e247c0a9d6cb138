"""The location domain: the first D district codes in list order.

A code's position is its bit position in every one-hot string, leftmost
first.  The domain holds at most D codes, so it is small enough to travel as
literals inside expressions, where the code filter reaches the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeprivacy.functions.bits import one_hot
from routeprivacy.settings import SettingsError


@dataclass(frozen=True)
class Domain:
    """The ordered codes of the first D districts."""

    codes: tuple[str, ...]

    @property
    def size(self) -> int:
        return len(self.codes)

    def _code_array(self) -> Column:
        return F.array(*[F.lit(c) for c in self.codes])

    def contains(self, code: Column) -> Column:
        """True when ``code`` equals a domain code exactly; null never matches."""
        return code.isin(list(self.codes))

    def position(self, code: Column) -> Column:
        """0-based position of ``code``, null when it is not a domain code."""
        pos = F.array_position(self._code_array(), code)
        return F.when(pos > 0, (pos - 1).cast("int"))

    def one_hot(self, code: Column) -> Column:
        """One-hot string of ``code`` over this domain."""
        return one_hot(self.position(code), self.size)

    def code_of(self, bits: Column) -> Column:
        """The code at the '1' of a one-hot string."""
        return F.element_at(self._code_array(), F.instr(bits, "1"))


def load_domain(districts: DataFrame, size: int) -> Domain:
    """The first ``size`` codes.  Sizes above the list's length are cut to it; below 1 is an error."""
    if size is None or int(size) < 1:
        raise SettingsError(f"domain size D={size} must be at least 1")
    rows = (
        districts.where(F.col("position") < int(size))
        .select("position", "code")
        .orderBy("position")
        .collect()
    )
    return Domain(tuple(r["code"] for r in rows))


def location_domain(districts: DataFrame, size: int) -> DataFrame:
    """(position, code, one_hot) for each of the first D districts."""
    domain = load_domain(districts, size)
    return districts.where(F.col("position") < domain.size).select(
        F.col("position").cast("int").alias("position"),
        F.col("code"),
        one_hot(F.col("position"), domain.size).alias("one_hot"),
    )


def route_grid(districts: DataFrame, size: int) -> DataFrame:
    """Every ordered pair of domain locations as one-hot strings, self-pairs included (D*D rows)."""
    domain = load_domain(districts, size)
    d = domain.size
    starts = districts.where(F.col("position") < d).select(F.col("position").cast("int").alias("i"))
    pairs = starts.select("i", F.explode(F.sequence(F.lit(0), F.lit(d - 1))).alias("j"))
    return pairs.select(one_hot(F.col("i"), d).alias("origin_start"), one_hot(F.col("j"), d).alias("origin_end"))
