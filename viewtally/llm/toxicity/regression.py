"""Sparse logistic regression with counterfactual logit pairing (Garg et al., 2019).

The loss is the weighted cross-entropy of the examples, plus the weighted squared logit differences
from identity term substitutions, plus an elastic-net penalty. Weights are constrained to be
non-negative, so benign words cannot offset toxic ones.
"""

from typing import NamedTuple

import numpy as np

_L1_PENALTY = 0.5
_L2_PENALTY = 0.3
_MAX_ITERATIONS = 60
_TOLERANCE = 1e-3
_MAX_STEP_SIZE = 2.0


class SparseMatrixEntries(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def by_column(self, n_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        order = np.argsort(self.columns, kind="stable")
        offsets = np.searchsorted(self.columns[order], np.arange(1, n_columns))
        return list(
            zip(
                np.split(self.rows[order], offsets),
                np.split(self.values[order], offsets),
            )
        )


def fit_weights(
    n_features: int,
    examples: SparseMatrixEntries,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    changes: SparseMatrixEntries,
    penalties: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Fit the bias and feature weights using coordinate descent with Newton steps.

    ``examples`` has one row per label, and both classes must be present. ``changes`` has one row
    per penalty, with 1 for each feature a substitution adds and -1 for each it removes.
    """
    example_cols = examples.by_column(n_features)
    change_cols = changes.by_column(n_features)
    bias = float(np.log(sample_weights @ labels / (sample_weights @ (1 - labels))))
    weights, logits, logit_diffs = (
        np.zeros(n_features),
        np.full(len(labels), bias),
        0.0 * penalties,
    )

    def compute_grad_hess(
        rows: np.ndarray | slice, values: np.ndarray
    ) -> tuple[float, float]:
        probs = 0.5 + 0.5 * np.tanh(logits[rows] / 2)
        weighted = sample_weights[rows] * values
        return weighted @ (probs - labels[rows]), weighted @ (
            values * probs * (1 - probs)
        )

    def clip_step(step: float) -> float:
        return max(-_MAX_STEP_SIZE, min(step, _MAX_STEP_SIZE))

    for _ in range(_MAX_ITERATIONS):
        prev_weights = weights.copy()
        for n in range(n_features):
            (rows, values), (pairs, signs) = example_cols[n], change_cols[n]
            grad, hess = compute_grad_hess(rows, values)
            grad += (
                2 * (penalties[pairs] * signs) @ logit_diffs[pairs]
                + _L2_PENALTY * weights[n]
            )
            hess += 2 * penalties[pairs].sum() + _L2_PENALTY
            step = max(clip_step(-(grad + _L1_PENALTY) / hess), -weights[n])
            if step:
                weights[n] += step
                logits[rows] += step * values
                logit_diffs[pairs] += step * signs
        grad, hess = compute_grad_hess(slice(None), np.ones(len(labels)))
        step = clip_step(-grad / (hess + _L2_PENALTY))
        bias += step
        logits += step
        if np.abs(weights - prev_weights).max(initial=abs(step)) < _TOLERANCE:
            break
    return float(bias), weights
