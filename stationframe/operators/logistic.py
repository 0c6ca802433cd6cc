"""Logistic regression on categories, fitted from counts.

A model on a few categorical features sees only as many different rows as there are
combinations of their values.  One aggregation counts them, whatever the number of
rows, and those counts hold all that the fit needs.  So it is exact, runs in a moment
on the driver, and what reaches the driver is bounded by the features, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PENALTY = 0.005


class Combination(NamedTuple):
    """The values of all features, the rows that have them, and those of them whose label is 1."""

    values: tuple
    rows: int
    positive: int


class CategoryModel(NamedTuple):
    """The log odds of the label: a constant, and a weight for every value of every feature."""

    constant: float
    weights: dict[str, dict[str, float]]

    def probability(self) -> Column:
        """The chance of the label 1 for a row; a value that the model has not met adds nothing."""
        odds = F.lit(self.constant)
        for feature, weights in self.weights.items():
            known = F.create_map(*(F.lit(x) for pair in sorted(weights.items()) for x in pair))
            odds = odds + F.coalesce(known[F.col(feature).cast("string")], F.lit(0.0))
        return 1 / (1 + F.exp(-odds))

    def probabilities(self, features: Sequence[str], combinations: Sequence[Combination]) -> np.ndarray:
        """As ``probability``, for combinations of ``features`` that are held already."""
        at = [(k, self.weights[f]) for k, f in enumerate(features) if f in self.weights]
        odds = np.array([self.constant + sum(w.get(c.values[k], 0.0) for k, w in at) for c in combinations], float)
        return 1 / (1 + np.exp(-odds))


def count_combinations(rows: DataFrame, features: Sequence[str], label: str) -> list[Combination]:
    """How often each combination of feature values occurs, nulls among them, and with which labels."""
    counts = rows.groupBy(*(F.col(f).cast("string").alias(f) for f in features)).agg(
        F.count(label).alias("_rows"), F.sum(label).cast("long").alias("_positive"))
    return [Combination(tuple(r[f] for f in features), r["_rows"], r["_positive"] or 0) for r in counts.collect()]


def fit_categories(features: Sequence[str], combinations: Sequence[Combination], penalty: float = PENALTY) -> CategoryModel:
    """Minimise the mean log loss plus ``penalty`` times the sum of squared weights, by Newton steps.

    Every value has a weight of its own; the constant is not penalised.  Fails if
    the rows lack either label, since nothing can then be told apart.
    """
    rows, positive = (np.array([getattr(c, f) for c in combinations], float) for f in ("rows", "positive"))
    total = rows.sum()
    if not 0 < positive.sum() < total:
        raise ValueError(f"cannot learn from {int(total)} rows, {int(positive.sum())} of them with label 1: both labels are needed")
    values = [(k, v) for k in range(len(features)) for v in sorted({c.values[k] for c in combinations})]
    x = np.array([[1.0] + [float(c.values[k] == v) for k, v in values] for c in combinations])
    cost = np.full(x.shape[1], penalty)
    cost[0] = 0

    def loss(w: np.ndarray) -> float:
        odds = x @ w
        return (rows * np.logaddexp(0, odds) - positive * odds).sum() / total + (cost * w * w).sum()

    weights = np.zeros(x.shape[1])
    weights[0] = np.log(positive.sum() / (total - positive.sum()))
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (rows * p - positive) / total + 2 * cost * weights
        if np.abs(slope).max() < 1e-13:
            break
        step = np.linalg.solve((x.T * (rows * p * (1 - p))) @ x / total + 2 * np.diag(cost), slope)
        scale, now = 1.0, loss(weights)
        while scale > 1e-6 and loss(weights - scale * step) > now + 1e-15:
            scale /= 2
        weights = weights - scale * step
    found: dict[str, dict[str, float]] = {f: {} for f in features}
    for (k, v), w in zip(values, weights[1:]):
        found[features[k]][v] = float(w)
    return CategoryModel(float(weights[0]), found)
