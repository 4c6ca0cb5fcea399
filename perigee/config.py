"""Default parameters of the jobs, gathered in one place.

Every job takes these as keyword arguments; the defaults describe the
first half of 2024, the feed's 7-day request limit and the scoring weights.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Window:
    """Half-open date window ``[start, end)``."""

    start: dt.date = dt.date(2024, 1, 1)
    end: dt.date = dt.date(2024, 7, 1)

    @property
    def days(self) -> int:
        return max((self.end - self.start).days, 0)


@dataclass(frozen=True)
class RiskWeights:
    """Weights of the composite risk score; they are not normalised."""

    size: float = 0.40
    proximity: float = 0.35
    velocity: float = 0.15
    hazard: float = 0.10


@dataclass(frozen=True)
class Params:
    window: Window = field(default_factory=Window)
    chunk_days: int = 7
    max_miss_distance_lunar: float = 200.0
    weights: RiskWeights = field(default_factory=RiskWeights)
    ranking_length: int = 100
    contamination: float = 0.02
    n_trees: int = 200
    # Rows each tree of the forest is grown on.
    tree_sample: int = 256
    forest_seed: int = 7
    csv_row_limit: int = 1_000_000
    risk_band_cuts: tuple[float, float, float] = (25.0, 50.0, 75.0)


DEFAULT = Params()
