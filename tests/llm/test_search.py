"""Test MaxScore top-k search against brute-force scoring."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from orderhouse.crosscheck import expected_sql
from orderhouse.llm import jobs
from orderhouse.llm.search import quantised, sharding, top_k
from orderhouse.llm.search.maxscore import Postings, IndexShard
from tests.support import assert_matches_sql, collect_tuples


def build_shard(matrix: np.ndarray, ids: np.ndarray) -> IndexShard:
    rows, terms = np.nonzero(matrix)
    return IndexShard(ids, rows, terms, matrix[rows, terms])


@pytest.mark.parametrize(
    ("density", "least"), [(0.0, 0), (0.05, 0), (0.1, -3), (1.0, -3)]
)
@pytest.mark.parametrize("k", [1, 5, 300])
def test_shard_returns_top_k_with_ties_zeros_and_negative_weights(density, least, k):
    random = np.random.default_rng(1)
    matrix = random.integers(least, 4, (200, 30)) * (random.random((200, 30)) < density)
    ids = random.permutation(200)
    shard = build_shard(matrix, ids)
    for query_id, query in zip(ids, [*matrix[:30], *-matrix[:30]]):
        ranked = sorted(
            (-score, row_id)
            for score, row_id in zip(matrix @ query, ids)
            if row_id != query_id
        )
        top_ids, scores = shard.best(list(range(30)), query.tolist(), k, query_id)
        assert list(zip(-scores, top_ids)) == ranked[:k]


def test_non_essential_terms_are_probed_but_not_traversed(monkeypatch):
    matrix = np.ones((1000, 8), np.int64)
    matrix[:, 0] = np.where(np.arange(1000) < 10, 100, 0)
    traversals = []
    original_traverse = Postings.traverse
    monkeypatch.setattr(
        Postings, "traverse", lambda *args: traversals.append(original_traverse(*args))
    )
    ids, _ = build_shard(matrix, np.arange(1000)).best(list(range(8)), [1] * 8, 3)
    assert ids.tolist() == [0, 1, 2] and len(traversals) == 1


def test_score_overflow_raises():
    with pytest.raises(OverflowError):
        build_shard(np.array([[1 << 40]]), np.array([1])).best([0], [1 << 40], 1)


def test_job_matches_reference_sql_across_many_shards(spark, small_dir, monkeypatch):
    monkeypatch.setattr(sharding, "MOST_WEIGHTS", 500)
    result_df = jobs.nearest_vectors(spark, small_dir)
    assert (
        assert_matches_sql(result_df, expected_sql(jobs.nearest_vectors), small_dir)
        == 50
    )


def test_top_k_handles_edge_case_vectors(spark):
    random = Random(2)
    valid_rows = [(i, [random.uniform(-1, 1) for _ in range(i % 4)]) for i in range(12)]
    valid_rows += [(12, [0.25] * 20_000), valid_rows[5]]
    invalid_vectors = [None, [None], [float("nan")], [1.0, float("-inf")], [1e300]]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=20), (None, [1.0])]
    input_df = spark.createDataFrame(
        [(*row, 0) for row in rows], "key int, v array<double>, id int"
    )
    vectors = quantised(input_df, "key", "v")

    def quantised_dot_product(left: list[float], right: list[float]) -> float:
        return sum((256 * a // 1) * (256 * b // 1) for a, b in zip(left, right))

    def search_brute_force(query_id: int, query: list[float]) -> list[tuple]:
        ranked = sorted(
            (-quantised_dot_product(query, v), key)
            for key, v in valid_rows
            if key != query_id
        )[:3]
        return [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(ranked, start=1)
        ]

    result_df = top_k(vectors, vectors, 3, skip_own_id=True)
    assert sorted(collect_tuples(result_df)) == [
        hit for row in valid_rows[:-1] for hit in search_brute_force(*row)
    ]
    assert top_k(vectors.limit(0), vectors, 3).isEmpty()
