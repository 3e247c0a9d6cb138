"""Column expressions shared by the operators: one-hot strings, seeded draws,
report validation and endpoint likelihoods.  All are native Spark expressions."""

from routeprivacy.functions.bits import (
    bit_at,
    count_ones,
    is_bit_string,
    one_hot,
    randomised_one_hot,
    uniform_draw,
)
from routeprivacy.functions.text import parse_int

__all__ = [
    "bit_at",
    "count_ones",
    "is_bit_string",
    "one_hot",
    "parse_int",
    "randomised_one_hot",
    "uniform_draw",
]
