"""Estimate labeler accuracies from votes alone, then train a classifier on the soft labels.

The label model follows Dawid and Skene (1979) with one accuracy (reliability) per labeler: given
the true label, each non-abstaining labeler is independently correct with that probability.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtally.llm.personal_data.kinds import BASE_KINDS, KINDS
from viewtally.llm.personal_data.labelers import LABELERS, AUXILIARY_FEATURES
from viewtally.llm.support.expressions import constant_map

# Priors, and their strength as a pseudo-count of candidates.
_PRIOR_RELIABILITY = 0.85
_PRIOR_SHARE = 0.4
_PRIOR_CANDIDATES = 20

# Keep labelers better than chance, and stop a kind's positive rate from outweighing the votes.
_RELIABILITY_RANGE = (0.55, 0.99)
_SHARE_RANGE = (0.25, 0.5)

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7
_KIND_NAMES = tuple(kind.name for kind in KINDS)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over a span's kind and evidence, with fitted labeler reliabilities."""

    reliabilities: dict[str, float]
    kind_weights: dict[str, float]
    evidence_weights: tuple[float, ...]

    def probability(self, span: Column) -> Column:
        """Return the probability that a candidate span is personal data."""
        intercepts = constant_map(self.kind_weights)
        terms = (
            span["evidence"][i] * weight
            for i, weight in enumerate(self.evidence_weights)
        )
        return 1 / (1 + F.exp(-sum(terms, intercepts[span["kind"]])))


def fit_from_votes(patterns: list[tuple[str, list[int], int]]) -> SpanClassifier:
    """Fit the label model and then the classifier to (kind, evidence, count) tuples."""
    kinds = np.eye(len(KINDS))[[_KIND_NAMES.index(kind) for kind, _, _ in patterns]]
    evidence = np.array([vector for _, vector, _ in patterns], float)
    evidence = evidence.reshape(len(patterns), len(LABELERS) + len(AUXILIARY_FEATURES))
    counts = np.array([count for _, _, count in patterns], float)
    base_rates, reliabilities, posteriors = _fit_label_model(
        kinds, evidence[:, : len(LABELERS)], counts
    )
    prior_weights = np.concatenate(
        [_logit(base_rates), _logit(reliabilities), np.zeros(len(AUXILIARY_FEATURES))]
    )
    weights = _fit_logistic_regression(
        np.hstack([kinds, evidence]), posteriors, counts, prior_weights
    ).tolist()
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(_KIND_NAMES, weights)),
        tuple(weights[len(KINDS) :]),
    )


def _fit_label_model(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate per-kind base rates, labeler reliabilities and per-pattern posteriors with EM.

    For the base kinds, the ``check`` vote is treated as ground truth, which anchors the estimates.
    """
    is_base_kind = kinds[:, [_KIND_NAMES.index(name) for name in BASE_KINDS]].any(
        axis=1
    )
    passed_check = votes[:, LABELERS.index("check")] > 0
    base_rates = np.full(kinds.shape[1], _PRIOR_SHARE)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    posteriors = np.full(len(counts), np.inf)

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + prior * _PRIOR_CANDIDATES) / (trials + _PRIOR_CANDIDATES)

    for _ in range(_MAX_ITERATIONS):
        log_odds = kinds @ _logit(base_rates) + votes @ _logit(reliabilities)
        posteriors, previous = (
            np.where(is_base_kind, passed_check, _sigmoid(log_odds)),
            posteriors,
        )
        if np.allclose(posteriors, previous, atol=_TOLERANCE):
            break
        positives = counts * posteriors
        negatives = counts * (1 - posteriors)
        base_rates = smooth_rate(positives @ kinds, counts @ kinds, _PRIOR_SHARE).clip(
            *_SHARE_RANGE
        )
        correct_votes = positives @ (votes > 0) + negatives @ (votes < 0)
        reliabilities = smooth_rate(
            correct_votes, counts @ (votes != 0), _PRIOR_RELIABILITY
        )
        reliabilities = reliabilities.clip(*_RELIABILITY_RANGE)
    return base_rates, reliabilities, posteriors


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to soft targets, with L2 regularisation towards ``prior_weights``.

    Each step uses an upper bound on the Hessian, so it cannot overshoot.
    """
    ridge = _PRIOR_CANDIDATES * np.eye(len(prior_weights))
    inverse_hessian = np.linalg.inv(features.T * counts @ features / 4 + ridge)
    weights = prior_weights
    for _ in range(_MAX_ITERATIONS):
        errors = counts * (_sigmoid(features @ weights) - targets)
        weights = weights - inverse_hessian @ (
            errors @ features + ridge @ (weights - prior_weights)
        )
    return weights


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
