"""Weak supervision: train a classifier from noisy labeling functions, without ground truth.

Each row has a `kind`, an array of `votes` (1, -1, or 0 to abstain) and an array of feature indices,
`features`. Spark reduces the rows to a bounded summary for fitting on the driver, and the fitted
weights are applied as a native column expression.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Prior on each labeling function's accuracy, equivalent to 16 correct votes out of 20.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20

# Labeling functions are assumed to be better than random, but never perfect.
_ACCURACY_RANGE = (0.55, 0.99)

# Probability assigned to a row when every labeling function abstains.
_UNVOTED = 0.1

_EM_STEPS = 100
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.5
_SHRINKAGE = 0.02


def estimate_accuracies(df: DataFrame) -> dict[str, np.ndarray]:
    """Estimate each labeling function's accuracy per kind, using expectation-maximisation.

    Only the count of each vote pattern is collected: at most 3^n rows per kind for n functions.
    """
    vote_counts = defaultdict(list)
    for kind, votes, count in sorted(df.groupBy("kind", "votes").count().collect()):
        vote_counts[kind].append((votes, count))
    return {
        kind: _fit_accuracies(*map(np.array, zip(*pairs)))
        for kind, pairs in vote_counts.items()
    }


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return P(positive | votes), assuming the labeling functions' errors are independent."""
    probability = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
    return np.where(votes.any(axis=-1), probability, _UNVOTED)


def train_classifier(
    df: DataFrame,
    accuracies: Mapping[str, np.ndarray],
    num_features: int,
    max_examples: int,
) -> np.ndarray:
    """Fit logistic regression weights, using the posteriors as soft labels.

    Trains on at most `max_examples` distinct rows, sampled round-robin across the combinations of
    kind and votes so that rare combinations are represented.
    """
    stratum_window = Window.partitionBy("kind", "votes").orderBy(
        F.xxhash64("features"), "features"
    )
    examples = (
        df.select("kind", "votes", "features")
        .distinct()
        .withColumn("turn", F.row_number().over(stratum_window))
        # Spark applies a limit this small before the shuffle, so common votes do not cause skew.
        .filter(F.col("turn") <= min(max_examples, 500))
        .orderBy("turn", F.xxhash64("kind", "votes"))
        .limit(max_examples)
        .collect()
    )
    weights = np.zeros(num_features)
    grad_sq_sum = np.full(num_features, 1e-8)
    if not examples:
        return weights
    labels = np.array(
        [posterior(np.array(row.votes), accuracies[row.kind]) for row in examples]
    )
    row_idx = np.repeat(
        np.arange(len(examples)), [len(row.features) for row in examples]
    )
    feature_idx = np.concatenate([row.features for row in examples])
    for _ in range(_TRAINING_STEPS):
        errors = _sigmoid(np.bincount(row_idx, weights[feature_idx])) - labels
        gradient = (
            np.bincount(feature_idx, errors[row_idx], num_features)
            + _SHRINKAGE * weights
        )
        grad_sq_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return weights


def predict_probability(weights: np.ndarray) -> Column:
    """Return a column with the predicted probability of the positive class."""
    # A single string reaches the JVM in one call, and Spark constant-folds it into an array.
    weights_csv = ",".join(f"{weight:.4g}" for weight in weights)
    weights_col = F.split(F.lit(weights_csv), ",").cast("array<double>")
    score = F.aggregate(
        "features", F.lit(0.0), lambda acc, index: acc + F.get(weights_col, index)
    )
    return 1 / (1 + F.exp(-score))


def _fit_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_EM_STEPS):
        p_positive = posterior(votes, accuracies)[:, None]
        correct = counts @ ((votes > 0) * p_positive + (votes < 0) * (1 - p_positive))
        accuracies = (correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ abs(votes) + _PRIOR_VOTES
        )
        accuracies = accuracies.clip(*_ACCURACY_RANGE)
    return accuracies


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(scores / 2)) / 2
