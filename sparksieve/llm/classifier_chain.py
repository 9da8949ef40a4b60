"""A chain of logistic regressions (Read et al., ECML 2009) over sparse features.

Each classifier predicts one category from the features and the probabilities of all earlier categories.
It is trained on out-of-fold probabilities, which avoids target leakage: in-sample probabilities would look
more reliable than they are on unseen documents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NUM_FEATURES = 1 << 22

_NUM_SELECTED_FEATURES = 4096
_ENTRIES_PER_EXAMPLE = 16
_PRIOR_DOCUMENTS = 4
_REG_PARAM = 0.01
_NEWTON_STEPS, _CONJUGATE_STEPS = 12, 25


class Examples(NamedTuple):
    """A sparse matrix with ``count`` rows in COO format: the ``row``, ``feature`` and ``value`` of every entry."""

    count: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def restricted(self, features: np.ndarray) -> "Examples":
        """Return the submatrix for ``features``, with the features reindexed from 0."""
        index_map = np.full(NUM_FEATURES, -1, np.int32)
        index_map[features] = np.arange(len(features))
        reindexed = index_map[self.feature]
        selected = np.flatnonzero(reindexed >= 0)
        return Examples(
            self.count,
            self.row[selected].astype(np.intp),
            reindexed[selected].astype(np.intp),
            self.value[selected],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.row, self.value * weights[self.feature], self.count)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


@dataclass(frozen=True)
class Link:
    """The binary classifier for one category in the chain.

    ``weights`` apply to the selected ``features``, and ``earlier_weights`` to the earlier classifiers' probabilities.
    """

    features: np.ndarray
    weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    @classmethod
    def from_lists(
        cls,
        features: list[int],
        weights: list[float],
        earlier_weights: list[float],
        bias: float,
    ) -> "Link":
        """Build a classifier from its serialised fields."""
        return cls(
            np.array(features, int), np.array(weights), np.array(earlier_weights), bias
        )

    def predict(self, examples: Examples, earlier_probs: np.ndarray) -> np.ndarray:
        """Predict the category's probability for each example, given one probability column per earlier classifier."""
        margin = (
            examples.restricted(self.features).times(self.weights)
            + earlier_probs @ self.earlier_weights
        )
        return _sigmoid(margin + self.bias)


def _select_features(
    examples: Examples, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative features and their absolute log-count ratios.

    Scaling by that ratio (Wang and Manning, ACL 2012) lets a few informative words outweigh the noise in a long text.
    Common words have a count ratio near 1 and contribute little, yet make up most entries, so the weakest are dropped.
    """
    pos_counts, neg_counts = (
        np.bincount(
            examples.feature[(labels == label)[examples.row]], minlength=NUM_FEATURES
        ).astype(np.int32)
        for label in (1, 0)
    )
    features = np.flatnonzero(pos_counts + neg_counts > 1)
    pos_counts = pos_counts[features]
    neg_counts = neg_counts[features]
    pos_rate = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    scores = np.abs(pos_counts - pos_rate * (pos_counts + neg_counts)) / np.sqrt(
        pos_counts + neg_counts
    )
    top_indices = np.argsort(-scores, kind="stable")[:_NUM_SELECTED_FEATURES]
    ratio = (pos_counts[top_indices] / pos_rate + _PRIOR_DOCUMENTS) / (
        neg_counts[top_indices] / (1 - pos_rate) + _PRIOR_DOCUMENTS
    )
    scale = np.abs(np.log(ratio))
    selected = np.argsort(-scale, kind="stable")
    selected = selected[
        np.cumsum((pos_counts + neg_counts)[top_indices[selected]])
        <= _ENTRIES_PER_EXAMPLE * examples.count
    ]
    return features[top_indices[selected]], scale[selected]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite linear system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_STEPS):
        if (residual_norm_sq := residual @ residual) < 1e-12:
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution


def fit_classifier(
    examples: Examples, earlier_probs: np.ndarray, labels: np.ndarray
) -> Link:
    """Fit one classifier to the examples labelled 0 or 1, using Newton's method and balanced class weights.

    If only one class is present, the classifier always predicts it. With no labelled examples, it predicts 0.
    """
    num_pos = np.sum(labels == 1)
    num_neg = np.sum(labels == 0)
    if not num_pos or not num_neg:
        return Link(
            np.zeros(0, int),
            np.zeros(0),
            np.zeros(earlier_probs.shape[1]),
            np.inf if num_pos else -np.inf,
        )
    features, scale = _select_features(examples, labels)
    sparse = examples.restricted(features)
    dense = np.column_stack([earlier_probs, np.ones(examples.count)])
    sample_weights = (
        (num_pos + num_neg) / 2 * ((labels == 1) / num_pos + (labels == 0) / num_neg)
    )
    is_positive = labels == 1
    num_sparse = len(features)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return sparse.times(weights[:num_sparse] * scale) + dense @ weights[num_sparse:]

    def transpose_matvec(row_values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            sparse.feature, sparse.value * row_values[sparse.row], num_sparse
        )
        return np.concatenate([sums * scale, row_values @ dense])

    def compute_loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(
            0, np.where(is_positive, -1, 1) * compute_margins(weights)
        )
        return sample_weights @ log_losses + _REG_PARAM / 2 * weights @ weights

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probs = _sigmoid(compute_margins(weights))
        curvature = sample_weights * probs * (1 - probs)
        gradient = (
            transpose_matvec(sample_weights * (probs - is_positive))
            + _REG_PARAM * weights
        )
        return _solve_conjugate_gradient(
            lambda vector: transpose_matvec(curvature * compute_margins(vector))
            + _REG_PARAM * vector,
            -gradient,
        )

    coefficients = np.zeros(num_sparse + dense.shape[1])
    for _ in range(_NEWTON_STEPS):
        step = compute_newton_step(coefficients)
        coefficients = min(
            (coefficients + step_size * step for step_size in (1, 0.3, 0.03, 0)),
            key=compute_loss,
        )
    return Link(
        features,
        coefficients[:num_sparse] * scale,
        coefficients[num_sparse:-1],
        coefficients[-1],
    )


def predict_out_of_fold(
    examples: Examples, earlier_probs: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each example's probability with a classifier trained only on the labels of the other folds."""
    probs = np.zeros(examples.count)
    for fold in np.unique(folds):
        classifier = fit_classifier(
            examples, earlier_probs, np.where(folds == fold, np.nan, labels)
        )
        probs[folds == fold] = classifier.predict(examples, earlier_probs)[
            folds == fold
        ]
    return probs


def fit_chain(
    examples: Examples, labels: Sequence[np.ndarray], folds: np.ndarray
) -> list[Link]:
    """Fit one classifier per array in ``labels``. NaN marks a missing label."""
    earlier_probs = np.zeros((examples.count, 0))
    classifiers = [fit_classifier(examples, earlier_probs, labels[0])]
    for previous_labels, current_labels in zip(labels, labels[1:]):
        earlier_probs = np.column_stack(
            [
                earlier_probs,
                predict_out_of_fold(examples, earlier_probs, previous_labels, folds),
            ]
        )
        classifiers.append(fit_classifier(examples, earlier_probs, current_labels))
    return classifiers


def predict_chain(classifiers: Sequence[Link], examples: Examples) -> np.ndarray:
    """Return a probability matrix with one row per example and one column per classifier."""
    probs = np.zeros((examples.count, 0))
    for classifier in classifiers:
        probs = np.column_stack([probs, classifier.predict(examples, probs)])
    return probs
