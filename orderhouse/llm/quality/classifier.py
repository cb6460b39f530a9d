"""Infer soft labels from corpus-wide votes, train a scorer on them and classify documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.arrays import to_list_array, split_text_batches
from orderhouse.llm.documents import valid_utf8_text
from orderhouse.llm.quality.labellers import (
    LABELLERS,
    Labeller,
    LabelModel,
    apply_labellers,
)
from orderhouse.llm.quality.scorer import LinearScorer
from orderhouse.llm.quality.traits import TextFeatures
from orderhouse.llm.tasks import map_in_batches, map_texts

# Distinct vote patterns are collected to the driver, and n labellers can produce up to 3 ** n.
MAX_LABELLERS = 12
WORDS_PER_SHARD = 500_000


@dataclass(frozen=True)
class QualityModel:
    """A label model of estimated labeller accuracies, and the scorer trained on its labels."""

    labels: LabelModel
    scorer: LinearScorer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[Labeller] = LABELLERS,
        training_words: int = 4_000_000,
        num_buckets: int = 1 << 16,
    ) -> QualityModel:
        """Estimate labeller accuracies from all documents, then train the scorer on the posteriors.

        The scorer is trained on a hash-based sample of whole texts with an expected size of at most
        `training_words` words. Each shard is fitted independently and the weights are averaged.
        """
        if not 0 < len(labellers) <= MAX_LABELLERS:
            raise ValueError(f"give 1 to {MAX_LABELLERS} labellers")
        texts = docs.select(valid_utf8_text())
        vote_patterns, counts, total_words = _count_vote_patterns(texts, labellers)
        label_model = LabelModel.fit(vote_patterns, counts)

        def fit_shard(shard: pa.Table) -> pa.Table:
            text_features = TextFeatures(shard["text"].sort().combine_chunks())
            posterior = label_model.posterior(apply_labellers(text_features, labellers))
            scorer = LinearScorer.fit(
                text_features, posterior, num_buckets, label_model.prior_log_odds
            )
            return pa.table(
                {"rows": [len(shard)], "weights": [scorer.weights.tobytes()]}
            )

        shard_words = min(WORDS_PER_SHARD, training_words)
        shard_id = F.pmod(
            F.xxhash64("text"), max(1, math.ceil(total_words / shard_words))
        )
        sample = (
            texts.dropna().filter(shard_id < training_words // shard_words).distinct()
        )
        shards = sample.withColumn("shard", shard_id).groupBy("shard")
        shard_models = sorted(
            shards.applyInArrow(fit_shard, "rows bigint, weights binary").collect()
        )
        weighted_sum = sum(
            (num_rows * np.frombuffer(weights) for num_rows, weights in shard_models),
            np.zeros(num_buckets),
        )
        mean_weights = weighted_sum / max(
            1, sum(num_rows for num_rows, _ in shard_models)
        )
        return cls(label_model, LinearScorer(mean_weights, label_model.prior_log_odds))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add or replace the `score` (0 to 1) and `keep` columns, based only on `text`.

        A text that is null or has no words scores 0. The threshold is inclusive.
        """
        scored = docs.withColumn("score", self._score(docs))
        return scored.withColumn("keep", F.col("score") >= threshold)

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `threshold`, leaving the schema unchanged."""
        return docs.filter(self._score(docs) >= threshold)

    def _score(self, docs: DataFrame) -> Column:
        scorer = self.scorer

        def score_batch(batch: pa.RecordBatch) -> dict:
            return {"score": scorer.scores(TextFeatures(batch["text"]))}

        return map_in_batches(
            docs.sparkSession, lambda: score_batch, "score double", valid_utf8_text()
        )["score"]


def _count_vote_patterns(
    texts: DataFrame, labellers: Sequence[Labeller]
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the distinct vote patterns, the text count for each, and the total word count."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            text_features = TextFeatures(batch["text"])
            votes = apply_labellers(text_features, labellers).astype(np.int8).ravel()
            vote_lists = to_list_array(votes, np.full(len(batch), len(labellers)))
            yield pa.record_batch(
                {"votes": vote_lists, "words": text_features.words.counts}
            )

    votes_df = map_texts(texts, label_batches, "votes array<tinyint>, words bigint")
    pattern_stats = sorted(
        votes_df.groupBy("votes").agg(F.count("*"), F.sum("words")).collect()
    )
    vote_patterns = np.array([votes for votes, _, _ in pattern_stats]).reshape(
        -1, len(labellers)
    )
    return (
        vote_patterns,
        np.array([count for _, count, _ in pattern_stats]),
        sum(words for *_, words in pattern_stats),
    )
