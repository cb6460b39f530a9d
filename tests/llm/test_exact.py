"""Tests for the cuckoo filter and for exact deduplication with a cuckoo filter index."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from orderhouse.crosscheck import expected_sql
from orderhouse.llm import jobs
from orderhouse.llm.exact import DigestIndex, drop_copies, find_copies
from orderhouse.llm.exact.cuckoo import CuckooFilter, flag_probable_duplicates
from tests.llm.corpus import NO_BROADCAST_CONF, documents
from tests.support import assert_matches_sql, sort_rows, settings

DIGESTS = np.random.default_rng(0).integers(0, 1 << 60, 60_000)
LONG_TEXT = "long " * 400_000
ROWS = [
    *(
        (1, "a b"),
        (2, "a\x0b\tb"),
        (3, "ab  "),
        (None, " ab "),
        (4, "a\u00a0b"),
        (5, "A b"),
    ),
    *(
        (6, None),
        (7, ""),
        (8, "twice"),
        (8, "twice"),
        (8, "other"),
        (9, LONG_TEXT),
        (10, f"{LONG_TEXT}\n"),
    ),
]


def test_filter_supports_deletion_without_false_negatives():
    live, deleted, absent = np.split(DIGESTS, 3)
    cuckoo_filter = CuckooFilter.of(np.concatenate([live, deleted]))
    cuckoo_filter.delete(deleted)
    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    assert cuckoo_filter.contains(live).all()
    assert (
        cuckoo_filter.contains(deleted).mean() < 0.001
        and cuckoo_filter.contains(absent).mean() < 0.001
    )


def test_filter_reaches_90_percent_load_factor_before_overflow():
    cuckoo_filter = CuckooFilter(bytes(2 * 4096))
    assert (
        cuckoo_filter.insert(DIGESTS[:3700])
        and cuckoo_filter.contains(DIGESTS[:3700]).all()
    )
    assert not cuckoo_filter.insert(DIGESTS[3700:4096])


def test_duplicates_are_flagged_across_filter_resizes():
    is_flagged = flag_probable_duplicates(np.concatenate([DIGESTS, DIGESTS[::7]]))
    assert (
        is_flagged[len(DIGESTS) :].all() and is_flagged[: len(DIGESTS)].mean() < 0.001
    )


def test_job_matches_reference_sql(spark, small_dir):
    result_df = jobs.exact_copies(spark, small_dir)
    assert_matches_sql(result_df, expected_sql(jobs.exact_copies), small_dir)


def test_deduplicates_edge_case_rows(spark):
    docs = documents(spark, ROWS)
    with settings(spark, NO_BROADCAST_CONF):
        results = sort_rows(find_copies(docs).drop("text_sha256"))
    assert results == sort_rows(
        [(doc_id, 2, 4, doc_id == 2) for doc_id in (1, 2, 3, None)]
        + [(4, 4, 1, True), (5, 5, 1, True), (6, 6, 2, True), (7, 6, 2, False)]
        + [(8, 8, 2, True), (8, 8, 1, True), (9, 10, 2, False), (10, 10, 2, True)]
    )
    deduplicated_df = drop_copies(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        2,
        4,
        5,
        6,
        8,
        8,
        10,
    ]


def test_content_comparison_rules_out_false_positive(spark):
    def compute_digest(text: str) -> int:
        return int(sha256(text.encode()).hexdigest()[:15], 16)

    indexed_texts = [f"s{i}" for i in range(30)]
    new_texts = [f"o{i}" for i in range(100_000)]
    index, _ = DigestIndex.empty(spark, 1).insert(
        documents(spark, enumerate(indexed_texts))
    )
    hits = CuckooFilter(index.filters.first().slots).contains(
        np.array(list(map(compute_digest, new_texts)))
    )
    assert hits.any()
    assert index.judge(documents(spark, [(99, new_texts[hits.argmax()])])).first().kept


def test_index_supports_resizing_deletion_and_persistence(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DigestIndex.open(spark, str(tmp_path))
    index, _ = DigestIndex.empty(spark, 2).insert(
        documents(spark, [(1, "t 1"), (2, "t 2")])
    )
    initial_size = max(
        len(row.slots) for row in index.save(str(tmp_path)).filters.collect()
    )

    batch = documents(spark, [(100 + i, f"t  {i}") for i in range(500)])
    index, result_df = DigestIndex.open(spark, str(tmp_path)).insert(batch)
    duplicates_df = result_df.filter("NOT kept").select("doc_id", "keep_id")
    assert sort_rows(duplicates_df) == [(101, 1), (102, 2)]
    assert min(len(row.slots) for row in index.filters.collect()) > initial_size

    index = index.delete(
        documents(spark, [(1, ""), (1, ""), (103, ""), (102, ""), (None, "")])
    )
    after_delete_df = index.save(str(tmp_path)).judge(batch)
    assert sorted(row.doc_id for row in after_delete_df.filter("kept").collect()) == [
        101,
        103,
    ]


def test_compaction_keeps_each_live_text_once_and_purges_deleted_texts(spark, tmp_path):
    batch = documents(
        spark, [(1, "gone"), (2, "back"), (3, "st ays"), (3, "st ays"), (4, None)]
    )
    index, _ = DigestIndex.empty(spark, 2).compact().insert(batch)
    index = index.delete(batch.filter("doc_id <= 2")).save(str(tmp_path))
    index, _ = index.insert(documents(spark, [(9, "b ack")]))

    index = index.compact().save(str(tmp_path))
    (segment,) = index.saved_content.values()
    assert sorted(row.content for row in segment.read(spark).collect()) == [
        "",
        "back",
        "stays",
    ]
    results = sort_rows(index.judge(batch).select("doc_id", "keep_id", "kept"))
    assert results == [(1, 1, True), (2, 9, False), (3, 3, False), (4, 4, False)]
