"""Heuristic labelling functions and a label model that estimates their accuracies."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf
from typing import NamedTuple

import numpy as np

from orderhouse.llm.quality.traits import TextFeatures

BAD, ABSTAIN, GOOD = -1, 0, 1
# Ratios are unreliable for texts shorter than this, so all labellers abstain on them.
MIN_WORDS = 10


class Labeller(NamedTuple):
    """A rule that votes good if a metric is within `usual` and bad if it is outside `tolerable`."""

    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]


# Heuristic thresholds for prose in languages with space-delimited words.
LABELLERS = (
    Labeller("letters", usual=(0.93, 1), tolerable=(0.88, 1)),
    Labeller("symbols", usual=(0, 0.02), tolerable=(0, 0.06)),
    Labeller("capitals", usual=(0, 0.15), tolerable=(0, 0.4)),
    Labeller("letterless_words", usual=(0, 0.1), tolerable=(0, 0.25)),
    Labeller("plain_words", usual=(0.85, 1), tolerable=(0.65, 1)),
    Labeller("short_words", usual=(0.15, 0.6), tolerable=(0.08, 0.8)),
    Labeller("stops", usual=(0.02, 0.25), tolerable=(0.005, 0.6)),
    Labeller("echoes", usual=(0, 0.15), tolerable=(0, 0.35)),
    Labeller("repeated_phrases", usual=(0, 0.2), tolerable=(0, 0.55)),
    Labeller("variety", usual=(0.8, inf), tolerable=(0.7, inf)),
)


def apply_labellers(
    text_features: TextFeatures, labellers: Sequence[Labeller]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    metrics = text_features.measures()

    def is_within(metric: str, bounds: tuple[float, float]) -> np.ndarray:
        return (bounds[0] <= metrics[metric]) & (metrics[metric] <= bounds[1])

    votes = [
        np.select(
            [is_within(name, usual), is_within(name, tolerable)], [GOOD, ABSTAIN], BAD
        )
        for name, usual, tolerable in labellers
    ]
    return np.where(text_features.words.counts >= MIN_WORDS, votes, ABSTAIN).T


class LabelModel(NamedTuple):
    """The class prior and each labeller's accuracy on good and bad documents.

    Votes are assumed conditionally independent given the true label (Dawid and Skene, 1979).
    Abstentions carry no information.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
    ) -> LabelModel:
        """Run expectation-maximisation on the distinct vote patterns and their counts.

        Pseudocounts favouring good documents and correct votes break the symmetry between labels.
        They also prevent a corpus with no bad documents from being split into two classes.
        """
        is_good_vote = votes == GOOD
        is_bad_vote = votes == BAD

        def estimate_accuracy(
            weights: np.ndarray, is_correct: np.ndarray
        ) -> np.ndarray:
            return (weights @ is_correct + 1.5) / (
                weights @ (is_good_vote | is_bad_vote) + 2
            )

        posterior = 0.5 ** is_bad_vote.sum(axis=1)
        for _ in range(max_iterations):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            prior = (good_counts.sum() + 3) / (counts.sum() + 4)
            model = cls(
                prior,
                estimate_accuracy(good_counts, is_good_vote),
                estimate_accuracy(bad_counts, is_bad_vote),
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-9):
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        log_likelihood_ratio = (votes == GOOD) @ good_vote_weights - (
            votes == BAD
        ) @ bad_vote_weights
        return sigmoid(self.prior_log_odds + log_likelihood_ratio)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
