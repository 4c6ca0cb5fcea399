"""Generalised additive model with pairwise interactions, by cyclic boosting.

Every feature is cut into bins.  Boosting goes round the features, each time
fitting a shallow tree of one feature to the current errors and adding it to
that feature's lookup table; then the same for the pairs of features that
explain most of what is left.  A score is the sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)]

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.base)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[i], bins[j]]
        return _sigmoid(total)


def _split(gain: np.ndarray, weight: np.ndarray, penalty: float) -> int:
    """Where to cut an ordered histogram in two; 0 if no cut helps."""
    g, w = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
    value = g**2 / (w + penalty) + (gain.sum() - g) ** 2 / (weight.sum() - w + penalty)
    best = int(np.argmax(value)) if len(value) else 0
    return best + 1 if len(value) and value[best] > gain.sum() ** 2 / (weight.sum() + penalty) + 1e-12 else 0


def _tree(gain: np.ndarray, weight: np.ndarray, depth: int, penalty: float) -> np.ndarray:
    """The step a shallow tree takes in each bin."""
    cut = _split(gain, weight, penalty) if depth else 0
    if not cut:
        return np.full(len(gain), gain.sum() / (weight.sum() + penalty))
    return np.concatenate([_tree(gain[a], weight[a], depth - 1, penalty) for a in (slice(0, cut), slice(cut, None))])


def _pair_tree(gain: np.ndarray, weight: np.ndarray, penalty: float) -> np.ndarray:
    """One cut of the first feature, then one of the second on either side."""
    cut = _split(gain.sum(axis=1), weight.sum(axis=1), penalty) or len(gain) // 2
    out = np.empty_like(gain)
    for part in (slice(0, cut), slice(cut, None)):
        out[part] = _tree(gain[part].sum(axis=0), weight[part].sum(axis=0), 1, penalty)
    return out


def fit(
    features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6, rate: float = 0.15, penalty: float = 5.0
) -> AdditiveModel:
    """Train on rows of ``features`` with 0/1 ``labels``; without rows of both kinds, every score is the share of ones."""
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(c, quantiles)) if len(c) else np.zeros(0) for c in features.T]
    model = AdditiveModel(edges, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))))
    model.tables = [np.zeros(len(e) + 1) for e in edges]
    if len(set(labels.tolist())) < 2:
        return model
    own = model.bins(features)
    total = np.full(len(labels), model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = _sigmoid(total)
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            gain, weight = (np.bincount(own[i], x, len(table)) for x in errors())
            step = rate * _tree(gain, weight, 2, penalty)
            table += step
            total += step[own[i]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return tuple(np.bincount(own[i] * shape[1] + own[j], x, shape[0] * shape[1]).reshape(shape) for x in errors())

    def promise(pair: tuple[int, int]) -> float:
        gain, weight = grid(*pair)
        return float((_pair_tree(gain, weight, penalty) * gain).sum())

    model.pairs = sorted(combinations(range(len(edges)), 2), key=promise, reverse=True)[:pairs]
    model.pair_tables = [np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in model.pairs]
    for _ in range(rounds // 3):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            step = rate * _pair_tree(*grid(i, j), penalty)
            table += step
            total += step[own[i], own[j]]
    return model
