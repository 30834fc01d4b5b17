"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

A row's log-odds are a sum of lookup table entries: one per binned feature, and one per selected
feature pair (Lou et al., "Accurate intelligible models with pairwise interactions").
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

FEATURE_BINS = 64
PAIR_BINS = 16
BOOSTING_ROUNDS = 60
PAIR_BOOSTING_ROUNDS = 20
MAX_PAIRS = 6
MAX_LEAVES = 3
LEARNING_RATE = 0.1
L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features, with bin boundaries in ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index in the flattened table."""
        bins = [
            np.searchsorted(e, samples[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An additive binary classifier. With no ``terms``, it predicts a constant probability."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def chances(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_additive_model(samples: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit a main effect per feature, then the interactions that best explain the residuals.

    Returns an intercept-only model unless both classes are present.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    intercept = float(np.log((num_positive + 1) / (num_negative + 1)))
    if not num_positive or not num_negative:
        return AdditiveModel(intercept)
    log_odds = np.full(len(samples), intercept)
    features = range(samples.shape[1])

    fine_edges = [_compute_bin_edges(column, FEATURE_BINS) for column in samples.T]
    main_effects = [_init_term((feature,), fine_edges) for feature in features]
    _boost(main_effects, samples, labels, log_odds, BOOSTING_ROUNDS)

    coarse_edges = [_compute_bin_edges(column, PAIR_BINS) for column in samples.T]
    probabilities = logistic(log_odds)

    def score_interaction(pair: Term) -> float:
        return _fit_pair_tree(
            *_build_gradient_histograms(
                pair, pair.cells(samples), labels, probabilities
            )
        )[0]

    candidates = [_init_term(pair, coarse_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=score_interaction, reverse=True)[:MAX_PAIRS]
    _boost(interactions, samples, labels, log_odds, PAIR_BOOSTING_ROUNDS)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between distinct values: half at quantiles, half evenly spaced."""
    distinct = np.unique(values)
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    thresholds = np.append(
        np.quantile(values, fractions), distinct[0] + fractions * np.ptp(distinct)
    )
    upper_indices = np.unique(np.searchsorted(distinct, thresholds, side="right"))
    upper_indices = upper_indices[upper_indices < len(distinct)]
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(bin_edges) + 1 for bin_edges in term_edges])
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
) -> None:
    """Add a shallow tree to each term's table in round-robin order so no feature dominates."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(num_rounds):
        for term, cell_indices in zip(terms, cells_by_term):
            gradient, hessian = _build_gradient_histograms(
                term, cell_indices, labels, logistic(log_odds)
            )
            _, leaf_values = (
                _fit_single_feature_tree if gradient.ndim == 1 else _fit_pair_tree
            )(gradient, hessian)
            term.table[...] += LEARNING_RATE * leaf_values
            log_odds += LEARNING_RATE * leaf_values.take(cell_indices)


def _build_gradient_histograms(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, probabilities: np.ndarray
) -> list[np.ndarray]:
    """Sum the log loss's negative gradient (``pull``) and Hessian (``weight``) per table cell."""
    return [
        np.bincount(cell_indices, derivatives, term.table.size).reshape(
            term.table.shape
        )
        for derivatives in (labels - probabilities, probabilities * (1 - probabilities))
    ]


def _gain(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return pull**2 / (weight + L2_PENALTY)


def _fit_single_feature_tree(
    pull: np.ndarray, weight: np.ndarray
) -> tuple[float, np.ndarray]:
    """Greedily fit a tree on one feature and return its gain and per-bin values."""
    cum_gradient = np.append(0, pull.cumsum())
    cum_hessian = np.append(0, weight.cumsum())

    def compute_gain(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _gain(
            cum_gradient[end] - cum_gradient[start],
            cum_hessian[end] - cum_hessian[start],
        )

    bounds = np.array([0, len(pull)])
    for _ in range(MAX_LEAVES - 1):
        splits = np.arange(len(pull))
        leaf = np.searchsorted(bounds, splits, side="right")
        start, end = bounds[leaf - 1], bounds[leaf]
        gains = (
            compute_gain(start, splits)
            + compute_gain(splits, end)
            - compute_gain(start, end)
        )
        bounds = np.union1d(bounds, gains.argmax())
    leaf_values = np.diff(cum_gradient[bounds]) / (
        np.diff(cum_hessian[bounds]) + L2_PENALTY
    )
    return sum(compute_gain(*leaf) for leaf in pairwise(bounds)), np.repeat(
        leaf_values, np.diff(bounds)
    )


def _fit_pair_tree(pull: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell values of the best tree that splits both features once."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return np.array(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    gradients = sum_quadrants(pull)
    hessians = sum_quadrants(weight)
    gains = _gain(gradients, hessians).sum(axis=0)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = gradients[:, split_row, split_col] / (
        hessians[:, split_row, split_col] + L2_PENALTY
    )
    rows, columns = np.indices(pull.shape)
    return (
        gains[split_row, split_col],
        leaf_values[2 * (rows > split_row) + (columns > split_col)],
    )
