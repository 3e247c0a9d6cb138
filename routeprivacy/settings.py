"""Randomisation and estimation settings.

A report bit is drawn independently per location: the bit of the true
location is 1 with the keep probability ``p``; every other bit is 1 with the
flip probability ``q``.  When ``q`` is not given it defaults to ``e^-epsilon``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

# The stop rules of an estimation run.
CONVERGED = "converged"  # stop after the first iteration whose change is below the threshold
FIRST_LARGE_CHANGE = "first_large_change"  # stop after the first change at or above the threshold
FIXED = "fixed"  # run exactly max_iterations iterations
SMALL_GAIN = "small_gain"  # stop after the first iteration that raises the log-likelihood per report by less than the threshold
STOP_RULES = (CONVERGED, FIRST_LARGE_CHANGE, FIXED, SMALL_GAIN)

# |p - q| below this means reports carry no information.
SAME_PROBABILITY = 1e-9


class SettingsError(ValueError):
    """Raised before any Spark work when randomisation settings are unusable."""


@dataclass(frozen=True)
class Noise:
    """Keep probability p, flip probability q and the epsilon q came from."""

    p: float = 0.5
    epsilon: float = 1.0
    q: float | None = None
    seed: int = 42

    @property
    def flip(self) -> float:
        return math.exp(-self.epsilon) if self.q is None else float(self.q)

    @property
    def ratio(self) -> float:
        """r = p(1-q) / (q(1-p)): how much a '1' at a position favours that position."""
        q = self.flip
        return self.p * (1.0 - q) / (q * (1.0 - self.p))

    def check(self) -> "Noise":
        q = self.flip
        if not 0.0 < self.p < 1.0:
            raise SettingsError(f"keep probability p={self.p} must lie strictly between 0 and 1")
        if not 0.0 < q < 1.0:
            raise SettingsError(f"flip probability q={q} must lie strictly between 0 and 1")
        if abs(self.p - q) < SAME_PROBABILITY:
            raise SettingsError(f"p={self.p} equals q={q}: reports would carry no information")
        return self

    def endpoint_loss(self) -> float:
        """Privacy actually spent per reported endpoint: |ln(p(1-q) / (q(1-p)))|."""
        return abs(math.log(self.ratio))


@dataclass(frozen=True)
class Estimation:
    """Stop threshold, iteration cap and stop rule of an EM run."""

    threshold: float = 0.001
    max_iterations: int = 100
    stop: str = CONVERGED

    def check(self) -> "Estimation":
        if self.stop not in STOP_RULES:
            raise SettingsError(f"unknown stop rule {self.stop!r}; expected one of {STOP_RULES}")
        if self.max_iterations < 0 or self.threshold < 0:
            raise SettingsError("threshold and max_iterations must not be negative")
        return self
