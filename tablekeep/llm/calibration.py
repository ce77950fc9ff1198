"""Calibrate passage scores into the probability that a text is labelled toxic.

The maximum segment score in clean text follows an extreme value distribution whose location grows
with text length (Karlin and Altschul, "Methods for assessing the statistical significance of
molecular sequence features"). This gives each passage a p-value. The surprisals (-ln p) of the
significant passages are summed and mapped to a probability by a logistic curve.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SIGNIFICANCE = 0.05
MIN_SCORE = 1.0
# Weak Gaussian priors keep the intercept and slope finite when the examples are separable.
_PRIOR_PRECISION = np.array([0.001, 0.05])
_FITTING_STEPS = 300


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model for clean text: `rate` passages per word, with exponential score `decay`."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: Sequence[float], n_words: int) -> ExtremeValueDistribution:
        """Fit to passage scores from `n_words` of clean text. A pseudocount handles empty input."""
        excess = math.fsum(scores) - len(scores) * MIN_SCORE
        return cls((len(scores) + 1) / (n_words + 1), (len(scores) + 1) / (excess + 1))

    def surprise(self, score: float, n_words: int) -> float:
        """Return the surprisal (-ln p) of any passage reaching `score` in `n_words` of clean text."""
        log_expected = math.log(self.rate * n_words) - self.decay * (score - MIN_SCORE)
        if log_expected < -30:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(log_expected)))

    def evidence(self, scores: Sequence[float], n_words: int) -> float:
        """Return log1p of the total surprisal of significant passages.

        Falls back to the maximum surprisal if no passage is significant.
        """
        surprisals = [self.surprise(score, n_words) for score in scores]
        significant_total = sum(
            surprisal
            for surprisal in surprisals
            if surprisal >= -math.log(SIGNIFICANCE)
        )
        return math.log1p(significant_total or max(surprisals, default=0))


@dataclass(frozen=True)
class ScoreCurve:
    """A four-parameter logistic curve over the evidence, with asymptotes `floor` and `ceiling`.

    Labels are noisy, and some toxic texts contain no known word. A standard logistic curve can fit
    these only by flattening its slope, making it underconfident even on clearly toxic passages.
    The fitted asymptotes absorb this noise instead.
    """

    intercept: float
    slope: float
    floor: float
    ceiling: float

    @classmethod
    def fit(
        cls, samples: Sequence[tuple[float, int]], n_clean: int, n_toxic: int
    ) -> ScoreCurve:
        """Fit the curve to (evidence, label) pairs, in any order, by expectation-maximisation.

        Samples are weighted so that the class totals match `n_clean` and `n_toxic`. With no
        samples, the curve is a constant 0.5.
        """
        evidence, labels = np.array(sorted(samples), float).reshape(-1, 2).T
        labels = labels.astype(int)
        class_counts = np.maximum(np.bincount(labels, minlength=2), 1)
        weights = (np.array([n_clean, n_toxic]) / class_counts)[labels]
        features = np.stack([np.ones_like(evidence), evidence], axis=1)
        coefs = np.zeros(2)
        asymptotes = np.array([0.01, 0.99])
        for _ in range(_FITTING_STEPS):
            mixing_weight = _logistic(features @ coefs)
            posteriors = np.stack([1 - mixing_weight, mixing_weight]) * np.where(
                labels, asymptotes[:, None], 1 - asymptotes[:, None]
            )
            posteriors /= posteriors.sum(axis=0)
            asymptotes = (posteriors @ (weights * labels) + 0.5) / (
                posteriors @ weights + 1
            )
            coefs -= _newton_step(coefs, features, posteriors[1], weights)
        return cls(
            float(coefs[0]),
            max(float(coefs[1]), 0.0),
            float(asymptotes[0]),
            float(asymptotes.max()),
        )

    def probability(self, evidence: float) -> float:
        """Return the probability that a text with this evidence is labelled toxic."""
        mixing_weight = float(_logistic(self.intercept + self.slope * evidence))
        return self.floor + (self.ceiling - self.floor) * mixing_weight


def _newton_step(
    coefs: np.ndarray, features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute a damped Newton step for weighted logistic regression."""
    predictions = _logistic(features @ coefs)
    gradient = (
        features.T @ (weights * (predictions - targets)) + _PRIOR_PRECISION * coefs
    )
    hessian = features.T * (weights * predictions * (1 - predictions)) @ features
    step = np.linalg.solve(hessian + np.diag(_PRIOR_PRECISION), gradient)
    return step / max(np.abs(step).max(), 1)


def _logistic(x):
    return 0.5 + 0.5 * np.tanh(x / 2)
