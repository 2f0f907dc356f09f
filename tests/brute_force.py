"""NumPy and pandas reference implementations for job logic that has no reference SQL query."""

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

CATEGORICAL_COLUMNS = (
    "customer industry region campaign customer_type owner stage last_stage".split()
)
NUMERIC_COLUMNS = ["expected_closing", "volume", "age_days"]


def auc(labels, scores) -> float:
    """Compute ROC AUC as the share of correctly ranked positive-negative pairs; ties count half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    rank_bounds = [
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    ]
    return float(np.mean(rank_bounds) / len(negatives))


def pivot_features(entries: pd.DataFrame, snapshot_ids, features=None) -> pd.DataFrame:
    """Pivot long-format feature entries to one row per snapshot and one column per feature."""
    matrix = entries.pivot(
        index="snapshot_id", columns="feature", values="feature_value"
    )
    columns = matrix.columns if features is None else features
    return matrix.reindex(index=snapshot_ids, columns=columns).fillna(0.0)


def design_matrix(
    features: DataFrame, num_features: int
) -> tuple[np.ndarray, pd.DataFrame]:
    """Return the encoded rows as a dense design matrix and as a pandas DataFrame."""
    features_pdf = features.toArrow().to_pandas()
    matrix = np.zeros((len(features_pdf), num_features))
    for vector, row in zip(matrix, features_pdf.itertuples()):
        vector[[entry["position"] for entry in row.amounts]] = [
            entry["value"] for entry in row.amounts
        ]
        vector[
            [int(index) for index in (*row.indicators, row.own_position) if index >= 0]
        ] = 1
    return matrix, features_pdf


def predict_probabilities(matrix, coefficients: np.ndarray) -> np.ndarray:
    """Return logistic regression probabilities; the last coefficient is the intercept."""
    return 1 / (
        1 + np.exp(-(np.asarray(matrix) @ coefficients[:-1] + coefficients[-1]))
    )


def fit_logistic(matrix, labels, inverse_regularization: float = 1.0) -> np.ndarray:
    """Fit a class-balanced, L2-regularized logistic regression using dense Newton steps."""
    labels = np.asarray(labels)
    inputs = np.column_stack([matrix, np.ones(len(labels))])
    weights = inverse_regularization * len(labels) / (2 * np.bincount(labels)[labels])
    penalty_mask = np.append(np.ones(inputs.shape[1] - 1), 0)
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(100):
        probabilities = predict_probabilities(matrix, coefficients)
        gradient = (
            inputs.T @ (weights * (probabilities - labels))
            + penalty_mask * coefficients
        )
        if np.abs(gradient).max() < 1e-8:
            return coefficients
        weighted_inputs = (
            inputs * (weights * probabilities * (1 - probabilities))[:, None]
        )
        coefficients -= np.linalg.solve(
            inputs.T @ weighted_inputs + np.diag(penalty_mask), gradient
        )
    raise AssertionError("the brute-force fit did not converge")


def _build_unscaled_features(rows: pd.DataFrame, drop_first: bool) -> pd.DataFrame:
    one_hot = pd.get_dummies(
        rows[CATEGORICAL_COLUMNS], prefix_sep="=", drop_first=drop_first, dtype=float
    )
    product_counts = pd.DataFrame(
        [Counter(products) for products in rows.products], rows.index
    )
    return pd.concat(
        [one_hot, product_counts.add_prefix("product="), rows[NUMERIC_COLUMNS]], axis=1
    ).fillna(0)


class WinModel:
    """Fits a feature encoding on ``encoding_rows`` and an exact classifier on ``train_rows``.

    ``train_rows`` is a subset of ``encoding_rows`` and defaults to all of them.
    """

    def __init__(
        self, encoding_rows: pd.DataFrame, train_rows: pd.DataFrame | None = None
    ) -> None:
        features = _build_unscaled_features(encoding_rows, drop_first=True)
        feature_ranges = features.max() - features.min()
        self.spans = feature_ranges[feature_ranges > 0]
        self.lows = features.min()[self.spans.index]
        train_rows = encoding_rows if train_rows is None else train_rows
        coefficients = fit_logistic(self._matrix(train_rows), train_rows.label)
        self.coefficients = pd.Series(coefficients, [*self.spans.index, "(intercept)"])

    def chances(self, rows: pd.DataFrame) -> np.ndarray:
        """Predict the win probability of each snapshot."""
        return predict_probabilities(self._matrix(rows), self.coefficients.to_numpy())

    def _matrix(self, rows: pd.DataFrame) -> pd.DataFrame:
        features = _build_unscaled_features(rows, drop_first=False).reindex(
            columns=self.spans.index, fill_value=0
        )
        return (features - self.lows) / self.spans
