"""Test the label model against known accuracies, and the classifier against held-out labels."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from orderhouse.llm import jobs
from orderhouse.llm.quality import QualityModel
from orderhouse.llm.quality.labellers import LabelModel
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import sort_rows, read_parquet_rows


def test_label_model_recovers_accuracies_without_ground_truth():
    random = np.random.default_rng(14)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(random.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(random.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes[random.random(votes.shape) < 0.3] = 0
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)


def test_predictions_agree_with_manual_labels(spark, small_dir):
    keep_by_id = {
        row.doc_id: row.keep for row in jobs.quality_scores(spark, small_dir).collect()
    }
    labels = read_parquet_rows(f"{small_dir}/labels.parquet")
    good_kept, bad_kept = (
        [keep_by_id[row["doc_id"]] for row in labels if row["quality"] == q]
        for q in (1, 0)
    )
    assert np.mean(good_kept) >= 0.99 and np.mean(bad_kept) <= 0.1


def test_clean_corpus_is_unchanged(spark):
    random = Random(15)
    docs = documents(
        spark, [(i, generate_text(random, random.randint(1, 300))) for i in range(200)]
    )
    assert sort_rows(QualityModel.fit(docs).keep_good(docs)) == sort_rows(docs)


def test_edge_case_scores_are_independent_of_partitioning(spark):
    random = Random(16)
    clean_texts = [
        generate_text(random, 200_000),
        *(generate_text(random, 150) for _ in range(80)),
    ]
    # Synthetic junk: all-caps text, navigation menus and a single repeated word.
    junk_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[1:6]]
    junk_texts += [text.replace(" ", " | ") for text in clean_texts[1:6]] + [
        f"w{i} " * 200 for i in range(5)
    ]
    rows = [
        *enumerate([*clean_texts, *junk_texts, *EDGE_CASE_TEXTS]),
        (None, clean_texts[1]),
        (1, clean_texts[1]),
    ]
    baseline, repartitioned = (
        QualityModel.fit(docs).score(docs).select("text", "score", "keep").collect()
        for docs in (
            documents(spark, rows, num_partitions) for num_partitions in (1, 4)
        )
    )
    assert sort_rows(baseline) == sort_rows(repartitioned) and len(baseline) == len(
        rows
    )
    is_kept = {row.text: row.keep for row in baseline}
    assert all(is_kept[text] for text in clean_texts) and not any(
        is_kept[text] for text in [*junk_texts, None, ""]
    )
