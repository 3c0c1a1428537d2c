"""Deterministic sampling of labelled rows, and small classifiers to fit on the samples."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_NEWTON_ITERATIONS = 50


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). The value is deterministic, so task retries reproduce it."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def stratified_sample(labelled_docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to about `max_rows` (`text`, `label`) rows, half from each label, and deduplicate them.

    Rows whose label is neither 0 nor 1 are dropped, and null text is treated as empty. `weight` is the inverse
    sampling probability: the number of input rows that each sampled row represents.
    """
    text = F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    valid_rows = labelled_docs.select(text, F.col("label").cast("int")).filter(
        "label in (0, 1)"
    )
    label_counts = dict(valid_rows.groupBy("label").count().collect())
    weights = [max(1.0, 2 * label_counts.get(label, 0) / max_rows) for label in (0, 1)]
    weighted_rows = valid_rows.withColumn(
        "weight", F.when(F.col("label") == 1, weights[1]).otherwise(weights[0])
    )
    return weighted_rows.filter(uniform("text") * F.col("weight") < 1).distinct()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -700, 700)))


class LinearModel(NamedTuple):
    slopes: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.slopes + self.intercept


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1.0
) -> LinearModel:
    """Fit a weighted logistic regression with an L2 penalty. The model returns log odds."""

    def logistic_loss(margins):
        error_probability = sigmoid(-margins)
        return (
            np.logaddexp(0, -margins),
            -error_probability,
            error_probability * (1 - error_probability),
        )

    return _fit_linear(features, labels, weights, penalty, logistic_loss)


def fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> LinearModel:
    """Fit a soft-margin support vector machine with squared hinge loss, solved in the primal."""

    def squared_hinge_loss(margins):
        slack = np.maximum(0, 1 - margins)
        return slack**2, -2 * slack, 2.0 * (slack > 0)

    return _fit_linear(features, labels, costs, 1.0, squared_hinge_loss)


def _fit_linear(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    penalty: float,
    loss_fn,
) -> LinearModel:
    """Fit a linear model with damped Newton steps. `loss_fn` maps margins to losses and their first two derivatives."""
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features *= np.where(labels, 1.0, -1.0)[:, None]
    ridge = np.append(np.full(features.shape[1], penalty), penalty / 100)
    coefs = np.zeros(len(ridge))

    def objective(candidate):
        return (
            weights @ loss_fn(signed_features @ candidate)[0] + ridge @ candidate**2 / 2
        )

    for _ in range(MAX_NEWTON_ITERATIONS):
        _, gradient, curvature = loss_fn(signed_features @ coefs)
        hessian_factor = signed_features[curvature > 0]
        hessian_factor *= np.sqrt(weights * curvature)[curvature > 0, None]
        step = np.linalg.solve(
            hessian_factor.T @ hessian_factor + np.diag(ridge),
            (weights * gradient) @ signed_features + ridge * coefs,
        )
        current_objective = objective(coefs)
        while objective(coefs - step) > current_objective and np.abs(step).max() > 1e-9:
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-6:
            break
    return LinearModel(coefs[:-1], float(coefs[-1]))


class DecisionTree(NamedTuple):
    """A tree node: either a leaf that predicts `verdict`, or a threshold split on one feature with two subtrees."""

    verdict: bool
    feature: int | None = None
    threshold: float = 0.0
    below: "DecisionTree | None" = None
    above: "DecisionTree | None" = None

    def __call__(self, features: tuple) -> bool:
        node = self
        while node.feature is not None:
            node = (
                node.below if features[node.feature] <= node.threshold else node.above
            )
        return node.verdict


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
    feature_weights: np.ndarray | None = None,
) -> DecisionTree:
    """Fit a decision tree by greedily minimizing Gini impurity. With no training examples it always predicts False.

    `feature_weights` scales each feature's gain, so that features which generalise well are split on first.
    """
    total, positives = len(labels), int(labels.sum())
    leaf = DecisionTree(2 * positives > total)
    if max_depth == 0 or positives in (0, total):
        return leaf
    splits = []
    for feature, values in enumerate(features.T):
        unique_values, inverse = np.unique(values, return_inverse=True)
        left_count, left_positives = (
            np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, labels)
        )
        purity = left_positives**2 / left_count + (
            positives - left_positives
        ) ** 2 / (total - left_count)
        valid_splits = np.flatnonzero(
            np.minimum(left_count, total - left_count) >= min_leaf
        )
        if len(valid_splits):
            best_split = valid_splits[purity[valid_splits].argmax()]
            gain = (purity[best_split] - positives**2 / total) * (
                1 if feature_weights is None else feature_weights[feature]
            )
            splits.append(
                (
                    -gain,
                    feature,
                    float(unique_values[best_split : best_split + 2].mean()),
                )
            )
    if not splits:
        return leaf
    _, feature, threshold = min(splits)
    is_left = features[:, feature] <= threshold
    left, right = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf, feature_weights)
        for mask in (is_left, ~is_left)
    )
    return (
        left
        if left == right
        else DecisionTree(leaf.verdict, feature, threshold, left, right)
    )
