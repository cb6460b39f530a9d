"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from orderhouse.llm import jobs
from orderhouse.llm.jaccard import Similarity, drop_near_duplicates, near_duplicates
from orderhouse.llm.jaccard.families import NUM_COUNTERS, signatures
from orderhouse.llm.jaccard.shingles import ShingleSets
from orderhouse.llm.jaccard.tiles import build_bitmaps
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_text,
)
from tests.support import sort_rows, settings, read_parquet_rows


def shingles(text: str | None, length: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return {tuple(words[start : start + length]) for start in starts}


def find_similar_pairs(
    sets: list[set], similarity: Similarity
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= similarity.percent * (len(set_a) + len(set_b) - overlap)
    ]


def cluster_brute_force(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], similarity.words) for row in rows]
    labels, degrees = list(ids), [0] * len(rows)
    for a, b in find_similar_pairs(sets, similarity):
        if None not in (ids[a], ids[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return sort_rows(zip(ids, map(len, sets), labels, degrees))


def generate_near_duplicate_chains(random: Random) -> list[str]:
    """Chain small edits to texts of varied length so pairs fall on both sides of any threshold."""
    texts = []
    for length in (4, 7, 9, 12, 20, 35, 60, 110, 300):
        texts.append(generate_text(random, length))
        for step in range(14):
            extended_text = f"{texts[-1]} {generate_text(random, 1 + length // 8)}"
            texts.append(
                extended_text
                if step % 2
                else perturb_text(random, texts[-1], 1 + length // 60)
            )
    return texts


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = Random(7)
    original = generate_text(random, 120)
    long_text = generate_text(random, 100_000)
    footer = generate_text(random, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        long_text,
        perturb_text(random, long_text, 50),
    ]
    texts += [perturb_text(random, original, random.randrange(6)) for _ in range(70)]
    texts += [
        f"{generate_text(random, random.randrange(40))} {footer}" for _ in range(40)
    ]
    texts += generate_near_duplicate_chains(random)
    base_rows = list(zip(random.sample(range(-500, 500), len(texts)), texts))
    return [*base_rows, base_rows[30], (None, original)]


@pytest.mark.parametrize(
    "similarity", [Similarity(1, 30), Similarity(2, 80), Similarity(4, 85)]
)
@pytest.mark.parametrize("seed", range(5))
def test_signature_and_bitmap_filters_have_no_false_negatives(similarity, seed):
    texts = generate_near_duplicate_chains(Random(seed))
    sets = ShingleSets.of(pa.array(texts), similarity.words)
    exact_sets = [shingles(text, similarity.words) for text in texts]
    rarity = np.random.default_rng(seed).integers(1, 17, NUM_COUNTERS, np.uint8)
    doc_signatures = signatures(sets, similarity, rarity).to_pylist()
    bitmaps = build_bitmaps(sets)
    assert sets.sizes.tolist() == list(map(len, exact_sets))
    for a, b in find_similar_pairs(exact_sets, similarity):
        assert exact_sets[a] == exact_sets[b] or set(doc_signatures[a]) & set(
            doc_signatures[b]
        )
        assert np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum() <= len(
            exact_sets[a] ^ exact_sets[b]
        )


def test_components_and_degrees_are_exact_when_group_spans_many_tiles(spark, rows):
    similarity = Similarity(4, 85)
    with settings(spark, NO_BROADCAST_CONF):
        result_df = near_duplicates(
            documents(spark, rows), similarity, True, chunk_shingles=2000
        )
    assert sort_rows(result_df) == cluster_brute_force(rows, similarity)


def test_skipping_already_connected_tiles_preserves_components(spark, rows):
    result_df = near_duplicates(documents(spark, rows), chunk_shingles=600)
    assert sort_rows(result_df) == sort_rows(
        row[:3] for row in cluster_brute_force(rows, Similarity())
    )


def test_drops_higher_id_of_pair_exactly_at_threshold(spark):
    docs = documents(
        spark, [(3, "a b c d"), (2, "a b c d e"), (1, "a b c"), (None, "a b c")]
    )
    deduplicated_df = drop_near_duplicates(docs, Similarity(1, 80))
    assert sort_rows(deduplicated_df) == sort_rows(docs.filter("NOT doc_id <=> 3"))


def test_job_matches_brute_force(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(f"{tiny_dir}/documents.parquet")
    ]
    result_df = jobs.near_duplicate_groups(spark, tiny_dir)
    assert sort_rows(result_df) == cluster_brute_force(rows, Similarity(4, 85))
