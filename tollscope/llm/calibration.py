"""Turning raw scores into probabilities.

See Platt, "Probabilistic Outputs for Support Vector Machines", 1999.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scores are counted in steps of 1/STEPS up to LIMIT either way, so the counts are few at any size.
MAX_ABS_SCORE = 8
BINS_PER_UNIT = 16


class LogisticModel(NamedTuple):
    """Log odds that are linear in some scores."""

    intercept: float
    slopes: tuple[float, ...]

    def log_odds(self, *scores):
        """Works on columns and on NumPy arrays alike."""
        return self.intercept + sum(
            slope * score for slope, score in zip(self.slopes, scores, strict=True)
        )

    def probability(self, *scores: Column) -> Column:
        return 1 / (1 + F.exp(-self.log_odds(*scores)))


class LabelCounts(NamedTuple):
    """For each combination of scores, how many rows have it, and how many of them have the label 1."""

    scores: list[np.ndarray]
    rows: np.ndarray
    positives: np.ndarray

    @classmethod
    def of(cls, labelled: DataFrame, *scores: str) -> LabelCounts:
        steps = [
            F.round(
                F.greatest(F.least(name, F.lit(MAX_ABS_SCORE)), F.lit(-MAX_ABS_SCORE))
                * BINS_PER_UNIT
            )
            for name in scores
        ]
        counts = labelled.groupBy(*steps).agg(F.count("*"), F.sum("label")).collect()
        *levels, rows, positives = (
            np.array(sorted(counts), float).reshape(-1, len(scores) + 2).T
        )
        return cls([level / BINS_PER_UNIT for level in levels], rows, positives)

    def where(self, chosen: np.ndarray) -> LabelCounts:
        return LabelCounts(
            [each[chosen] for each in self.scores],
            self.rows[chosen],
            self.positives[chosen],
        )

    def loss(self, log_odds: np.ndarray) -> float:
        """The negative log of the labels' likelihood, given the odds for each combination."""
        return self.rows @ np.logaddexp(0, log_odds) - self.positives @ log_odds

    def fit(self, scores: Sequence[np.ndarray], prior: LogisticModel) -> LogisticModel:
        """The likeliest curve over ``scores``, drawn gently towards ``prior``, which stands without rows."""
        design = np.column_stack([np.ones(len(self.rows)), *scores])
        centre = weights = np.array([prior.intercept, *prior.slopes], float)

        def loss(candidate: np.ndarray) -> float:
            return (
                self.loss(design @ candidate) + np.square(candidate - centre).sum() / 2
            )

        for _ in range(50):
            chance = (1 + np.tanh(design @ weights / 2)) / 2
            gradient = (
                design.T @ (self.rows * chance - self.positives) + weights - centre
            )
            curvature = (
                design.T * self.rows * chance * (1 - chance)
            ) @ design + np.eye(len(weights))
            step = np.linalg.solve(curvature, gradient)
            if np.abs(step).max() < 1e-6:
                break
            weights = min(
                (weights - step / 2**halvings for halvings in range(12)), key=loss
            )
        return LogisticModel(float(weights[0]), tuple(weights[1:].tolist()))
