"""Test the pipeline stages end to end, and every job on empty input tables."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from orderhouse.llm import jobs
from orderhouse.session import run_in_parallel
from orderhouse.storage.workspace import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_text,
    split_words,
)

PIPELINE_JOBS = (
    jobs.exact_copies,
    jobs.nearest_vectors,
    jobs.mixed_sources,
    jobs.sampled_segmentations,
    jobs.near_duplicate_groups,
    jobs.predicted_languages,
    jobs.repeated_passages,
    jobs.quality_scores,
    corpus_pipeline.run,
)


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, tmp_path):
    random = Random(17)
    clean_texts = [generate_text(random, 200) for _ in range(60)]
    # Synthetic bad data: all-caps junk, a duplicate with different whitespace and a near duplicate.
    junk_rows = [
        (100 + i, clean_texts[i].upper().replace(" ", "!! ")) for i in range(6)
    ]
    duplicate_rows = [(200, clean_texts[0].replace(". ", ".\n")), (1, clean_texts[1])]
    duplicate_rows.append((201, perturb_text(random, clean_texts[2], 2)))
    rows = [
        *enumerate(clean_texts),
        *junk_rows,
        *duplicate_rows,
        *((None, text) for text in EDGE_CASE_TEXTS[:3]),
    ]
    docs = input_df = documents(
        spark, [(*row, None, random.choice(["a", "b", None])) for row in rows]
    )

    outputs = []
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(transform(spark, docs, str(tmp_path)), name)
        outputs.append(docs.collect())
    filtered, exact_deduplicated, near_deduplicated, mixed, encoded = outputs
    assert sorted(row.doc_id for row in filtered) == sorted([*range(60), 1, 200, 201])
    assert sorted(row.doc_id for row in exact_deduplicated) == [*range(60), 201]
    assert sorted(row.doc_id for row in near_deduplicated) == list(range(60))
    assert sum(len(split_words(row.text)) for row in mixed) == pytest.approx(
        1.5 * 60 * 200, abs=2
    )
    assert sum(row.sample_no == 1 for row in encoded) == len(mixed)
    assert all(row.round_trip for row in encoded)


def test_jobs_return_no_rows_for_empty_tables(spark, tiny_dir, tmp_path):
    for name in ("documents.parquet", "embeddings.parquet"):
        spark.read.parquet(f"{tiny_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert not any(
        run_in_parallel(
            spark, lambda job: job(spark, str(tmp_path)).collect(), PIPELINE_JOBS
        )
    )
