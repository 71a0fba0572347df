"""Train a span classifier from noisy labeling function votes, without ground truth labels."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.workspace import materialize

NUM_FEATURES = 1 << 12
TRAINING_EXAMPLES = 20_000

# Log-odds of a span on which every labeling function abstains.
_UNSUPPORTED_LOG_ODDS = -1.5
# Weight of the prior reliabilities, as a pseudo-count of votes.
_PRIOR_VOTES = 50
_L2_PENALTY = 0.1
_NUM_ITERATIONS = 300


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeling function ``reliabilities`` and logistic regression ``weights`` for hashed features."""

    reliabilities: list[float]
    weights: list[float]

    def probability(self, features: Column) -> Column:
        """Return a span's positive-class probability from its feature indices, with the weights inlined."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        log_odds = F.aggregate(
            features,
            F.lit(_UNSUPPORTED_LOG_ODDS),
            lambda acc, index: acc + weights[index],
        )
        return 1 / (1 + F.exp(-log_odds))


def hash_feature(*parts: Column) -> Column:
    """Hash a feature to an index in the weight vector."""
    return F.pmod(F.hash(*parts), F.lit(NUM_FEATURES))


def train_classifier(
    spans: DataFrame, priors: Sequence[float], max_examples: int = TRAINING_EXAMPLES
) -> SpanClassifier:
    """Train on the ``votes`` and ``features`` of ``spans``, given each labeling function's prior reliability.

    Reliabilities are estimated from all spans. Spark counts each vote pattern, of which there are at most
    3^k for k labeling functions. The classifier is fitted to the soft labels of the ``max_examples`` most
    frequent distinct spans, weighted by log count so that duplicates do not dominate.
    """
    examples = materialize(spans.groupBy("votes", "features").count(), "span-examples")
    patterns = sorted(examples.groupBy("votes").agg(F.sum("count")).collect())
    if not patterns:
        return SpanClassifier(list(priors), [0.0] * NUM_FEATURES)
    reliabilities = estimate_reliabilities(
        *map(np.array, zip(*patterns)), np.array(priors)
    )

    sample = (
        examples.orderBy(F.desc("count"), F.xxhash64("votes", "features"))
        .limit(max_examples)
        .collect()
    )
    votes, features, counts = map(np.array, zip(*sample))
    labels = np.where(
        votes.any(axis=1),
        _posterior(votes, reliabilities),
        _sigmoid(_UNSUPPORTED_LOG_ODDS),
    )
    return SpanClassifier(
        reliabilities.tolist(),
        _fit_logistic(features, labels, 1 + np.log(counts)).round(4).tolist(),
    )


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeling function's accuracy by expectation-maximization (Dawid and Skene, 1979).

    The E-step infers each vote pattern's label from the current reliabilities. The M-step sets each
    reliability to the function's expected agreement with those labels, excluding abstentions.
    """
    reliabilities = priors
    vote_counts = counts @ (votes != 0)
    for _ in range(_NUM_ITERATIONS):
        posterior = _posterior(votes, reliabilities)
        agreements = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        reliabilities = np.clip(
            (agreements + _PRIOR_VOTES * priors) / (vote_counts + _PRIOR_VOTES),
            0.5,
            0.99,
        )
    return reliabilities


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression by accelerated gradient descent.

    Each feature's step size is derived from an upper bound on its curvature.
    """

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), np.repeat(values, features.shape[1]), NUM_FEATURES
        )

    curvature = sum_by_feature(sample_weights) * features.shape[1] / 4 + _L2_PENALTY
    weights = lookahead = np.zeros(NUM_FEATURES)
    for step in range(_NUM_ITERATIONS):
        errors = (
            _sigmoid(_UNSUPPORTED_LOG_ODDS + lookahead[features].sum(axis=1)) - labels
        )
        new_weights = (
            lookahead
            - (sum_by_feature(sample_weights * errors) + _L2_PENALTY * lookahead)
            / curvature
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
