"""Sparse logistic classifier chains (Read et al., 2011), trained on out-of-fold predictions."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from beatbook.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# L1 penalty for features holding an earlier category's probability, in nats per unit of weight.
_CHAIN_PENALTY = 0.1

_MAX_ITERATIONS = 30
_TOLERANCE = 0.02


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def with_column(self, values: np.ndarray) -> "Features":
        """Return a copy of the matrix with ``values`` appended as a new column."""
        n_rows, n_columns = self.shape
        return Features(
            (n_rows, n_columns + 1),
            np.append(self.rows, np.arange(n_rows)),
            np.append(self.columns, np.full(n_rows, n_columns)),
            np.append(self.values, values),
        )


class CategoryClassifier(NamedTuple):
    """A per-category classifier. Trailing weights apply to earlier categories' probabilities."""

    weights: np.ndarray
    bias: float

    def predict(self, features: Features) -> np.ndarray:
        """Predict the category's probability for each row."""
        terms = self.weights[features.columns] * features.values
        return _sigmoid(
            self.bias + np.bincount(features.rows, terms, features.shape[0])
        )


def predict_chain(
    classifiers: Sequence[CategoryClassifier], features: Features
) -> list[np.ndarray]:
    """Predict each category's probabilities, using earlier predictions as additional features."""
    probabilities = []
    for classifier in classifiers:
        probabilities.append(classifier.predict(features))
        features = features.with_column(probabilities[-1])
    return probabilities


def fit_chain(
    features: Features, labels: np.ndarray, folds: np.ndarray, penalties: np.ndarray
) -> list[CategoryClassifier]:
    """Fit one classifier per row of ``labels``, whose values are 0, 1 or NaN (unlabelled).

    Each classifier is trained on the out-of-fold predictions of the earlier ones. In-sample
    predictions would leak labels, so it would overweight them and generalize poorly.

    ``penalties[category, fold]`` holds the per-feature L1 penalties for the model with that fold
    held out; the last entry is for the full model. Features with an infinite penalty are excluded.
    """
    classifiers, n_folds = [], penalties.shape[1] - 1
    for category_index, (y, fold_penalties) in enumerate(zip(labels, penalties)):
        fold_penalties = np.pad(
            fold_penalties,
            [(0, 0), (0, category_index)],
            constant_values=_CHAIN_PENALTY,
        )
        has_label = ~np.isnan(y)
        classifiers.append(
            _fit_classifier(features, y, has_label, fold_penalties[n_folds])
        )
        if len(classifiers) < len(labels):
            oof_predictions = np.zeros(len(y))
            for fold in range(n_folds):
                classifier = _fit_classifier(
                    features, y, has_label & (folds != fold), fold_penalties[fold]
                )
                oof_predictions[folds == fold] = classifier.predict(features)[
                    folds == fold
                ]
            features = features.with_column(oof_predictions)
    return classifiers


def _fit_classifier(
    features: Features, y: np.ndarray, train_mask: np.ndarray, penalties: np.ndarray
) -> CategoryClassifier:
    """Fit L1-regularized logistic regression on the ``train_mask`` rows by coordinate descent."""
    train_entries = np.flatnonzero(
        train_mask[features.rows] & np.isfinite(penalties)[features.columns]
    )
    train_entries = train_entries[
        features.columns[train_entries].argsort(kind="stable")
    ]
    rows, columns, values = (array[train_entries] for array in features[1:])
    column_offsets = columns.searchsorted(np.arange(len(penalties) + 1))

    # A pseudo-observation with label 0.5 keeps the bias finite when a class is missing.
    n_samples = train_mask.sum() + 1
    n_positives = y[train_mask].sum() + 0.5
    weights = np.zeros(len(penalties))
    bias = np.log(n_positives / (n_samples - n_positives))
    scores = np.zeros(len(y))
    for _ in range(_MAX_ITERATIONS):
        prev_params = np.append(weights, bias)
        gradients = np.bincount(
            columns, values * (y - _sigmoid(bias + scores))[rows], len(penalties)
        )
        active_set = np.flatnonzero((weights != 0) | (np.abs(gradients) > penalties))
        for column in active_set[penalties[active_set].argsort(kind="stable")]:
            entries = slice(column_offsets[column], column_offsets[column + 1])
            row_idx, x = rows[entries], values[entries]
            step = _newton_step(
                weights[column],
                penalties[column],
                x,
                _sigmoid(bias + scores[row_idx]),
                y[row_idx],
            )
            weights[column] += step
            scores[row_idx] += step * x
        probabilities = _sigmoid(bias + np.append(scores[train_mask], 0))
        bias += np.clip(
            (n_positives - probabilities.sum()) / (probabilities @ (1 - probabilities)),
            -1,
            1,
        )
        if np.abs(np.append(weights, bias) - prev_params).max() < _TOLERANCE:
            break
    return CategoryClassifier(weights, float(bias))


def _newton_step(
    weight: float,
    penalty: float,
    x: np.ndarray,
    probabilities: np.ndarray,
    y: np.ndarray,
) -> float:
    """Return one weight's proximal Newton step, clipped to [-1, 1] as curvature is only local."""
    curvature = x**2 @ (probabilities * (1 - probabilities)) + 1e-6
    linear_term = weight * curvature + x @ (y - probabilities)
    new_weight = np.sign(linear_term) * max(abs(linear_term) - penalty, 0) / curvature
    return min(max(new_weight - weight, -1), 1)


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(scores / 2))
