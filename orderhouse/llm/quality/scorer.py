"""A linear scorer over hashed word features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from orderhouse.llm.quality.labellers import sigmoid
from orderhouse.llm.quality.traits import TextFeatures

# Pseudocount added to the word count when averaging features, so short texts stay near the prior.
BLANK_WORDS = 20
TRAINING_STEPS = 300
LEARNING_RATE = 2.0
MOMENTUM = 0.95
L2_PENALTY = 1e-5


class LinearScorer(NamedTuple):
    """A linear model where a text's log-odds are `bias` plus the mean of its feature `weights`."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        text_features: TextFeatures,
        labels: np.ndarray,
        num_buckets: int,
        bias: float,
    ) -> LinearScorer:
        """Fit logistic regression to soft labels in [0, 1] using Nesterov accelerated gradient."""
        text_indices = text_features.words.owner
        flat_indices = np.concatenate(
            [
                text_indices * num_buckets + bucket_ids
                for bucket_ids in text_features.features(num_buckets)
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, num_buckets)
        values = counts / (text_features.words.counts + BLANK_WORDS)[rows]
        weights = np.zeros(num_buckets)
        velocity = np.zeros(num_buckets)
        for _ in range(TRAINING_STEPS):
            lookahead = weights + MOMENTUM * velocity
            error = (
                sigmoid(
                    bias + np.bincount(rows, values * lookahead[columns], len(labels))
                )
                - labels
            )
            gradient = np.bincount(columns, values * error[rows], num_buckets) / len(
                labels
            )
            velocity = MOMENTUM * velocity - LEARNING_RATE * (
                gradient + L2_PENALTY * lookahead
            )
            weights += velocity
        return cls(weights, bias)

    def scores(self, text_features: TextFeatures) -> np.ndarray:
        """Return the probability that each text is good. Texts with no words score 0."""
        words = text_features.words
        word_scores = sum(
            self.weights[bucket_ids]
            for bucket_ids in text_features.features(len(self.weights))
        )
        mean_scores = np.bincount(words.owner, word_scores, len(words.counts)) / (
            words.counts + BLANK_WORDS
        )
        return np.where(words.counts > 0, sigmoid(self.bias + mean_scores), 0.0)
