"""Test mix targets against iterative redistribution, and mix outputs against their blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderhouse.llm.jobs import STANDARD_MIX
from orderhouse.llm.mixing import Mix, MixRecipe
from orderhouse.llm.mixing.slots import fill_slots, permute_index
from orderhouse.operators.frames import create_literal_df
from tests.llm.corpus import NO_BROADCAST_CONF, EDGE_CASE_TEXTS, documents, split_words
from tests.support import sort_rows, physical_plan, settings, collect_tuples

SOURCES = ["B", "a", "a1", "b", "hot", "é", None]
RECIPE = replace(STANDARD_MIX, block_words=16, shard_blocks=50)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = Random(3)
    sizes = [20_000, *(random.randrange(90) for _ in range(200))]
    texts = [
        "\n".join(f"{doc_id}.{i}" for i in range(size))
        for doc_id, size in enumerate(sizes)
    ]
    sources = ["hot", *random.choices(SOURCES, [1, 2, 4, 8, 9, 1, 2], k=len(sizes) - 1)]
    base_rows = [
        (doc_id, text, None, source)
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    return [
        *base_rows,
        base_rows[7],
        *((None, text, None, "b") for text in EDGE_CASE_TEXTS),
    ]


def compute_redistributed_targets(sizes: Counter) -> dict:
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(SOURCES)}
    capped_targets: dict = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def test_mix_meets_targets_in_all_three_outputs(spark, rows):
    sizes = Counter(source for _, text, _, source in rows for _ in split_words(text))
    targets = compute_redistributed_targets(sizes)
    docs = documents(spark, rows)
    with settings(spark, NO_BROADCAST_CONF):
        mix = Mix(docs, RECIPE)
        output_dfs = mix.taken(), mix.blocks(), mix.documents()
        allocations, blocks, mixed_docs = (df.collect() for df in output_dfs)
    assert not any(
        keyword in physical_plan(df)
        for df in output_dfs
        for keyword in ("Python", "Arrow")
    )

    assert sort_rows(row[:3] for row in allocations) == sort_rows(
        (doc_id, len(split_words(text)), sizes[source])
        for doc_id, text, _, source in rows
    )
    assert all(row.taken <= 2 * row.size for row in allocations)
    for source, target in targets.items():
        source_rows = [row for row in allocations if row.source_size == sizes[source]]
        lengths = [len(block.tokens) for block in blocks if block.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert (
            sum(row.taken for row in source_rows)
            == sum(lengths)
            == pytest.approx(target, abs=0.5)
        )
        assert sum(length != RECIPE.block_words for length in lengths) <= 2

    assert len({(block.shard, block.position) for block in blocks}) == len(blocks)
    assert output_dfs[2].dtypes == docs.dtypes and all(
        row.n_chars == len(row.text) for row in mixed_docs
    )
    block_word_counts = Counter(word for block in blocks for word in block.tokens)
    assert block_word_counts == Counter(
        word for row in mixed_docs for word in split_words(row.text)
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark, rows):
    baseline, repartitioned, reseeded = (
        sort_rows(
            Mix(
                documents(spark, rows, num_partitions), replace(RECIPE, seed=seed)
            ).taken()
        )
        for num_partitions, seed in ((1, 0), (5, 0), (5, 1))
    )
    assert baseline == repartitioned != reseeded


def test_many_duplicate_and_empty_rows_are_counted_without_skew(spark):
    duplicate_rows = [(0, "one two three", None, "a")] * 6000
    empty_rows = [(doc_id, None, None, "b") for doc_id in range(1, 6001)]
    unique_rows = [
        (doc_id, f"word{doc_id}", None, "a") for doc_id in range(6001, 12_001)
    ]
    rows = [*duplicate_rows, *empty_rows, *unique_rows]
    with settings(spark, NO_BROADCAST_CONF):
        mix = Mix(documents(spark, rows), MixRecipe([1], block_words=16))
        allocations_df = mix.taken()
        mixed_df = mix.documents().select("doc_id", "text")
        assert Counter(collect_tuples(allocations_df.select("size", "taken"))) == {
            (n, n): 6000 for n in (0, 1, 3)
        }
        assert Counter(collect_tuples(mixed_df)) == Counter(
            row[:2] for row in [*duplicate_rows, *unique_rows]
        )
        assert re.search(r"hashpartitioning\(.*salt#", physical_plan(mixed_df))
        pieces = mix._pieces("left").select("pile", "source_no", "block").collect()
    assert max(Counter(piece.pile for piece in pieces).values()) < 400
    assert max(Counter(piece[1:] for piece in pieces).values()) < 400


def test_permute_index_is_a_permutation_for_each_size(spark):
    sizes_df = create_literal_df(
        spark, [(1,), (2,), (7,), (64,), (1000,)], "size bigint"
    )
    indexes = F.sequence(F.lit(0), F.col("size") - 1)
    permuted_indexes = F.transform(
        indexes, lambda index: permute_index(index, F.col("size"), F.lit(1))
    )
    for size, permutation in collect_tuples(sizes_df.select("size", permuted_indexes)):
        assert sorted(permutation) == list(range(size))
    assert abs(np.corrcoef(permutation, range(size))[0, 1]) < 0.1


def test_counts_per_shard_match_multinomial_mean_and_variance(spark):
    recipe = MixRecipe(
        {"a": 3, "b": 1}, total_share=0.1, block_words=1, shard_blocks=100
    )
    sizes = [(name, 100_000) for name in ("a", "b", "unweighted")]
    sources = recipe.targets(
        create_literal_df(spark, sizes, "source string, source_size bigint")
    )
    counts = fill_slots(sources, recipe).groupBy("source_no", "shard").count().collect()
    first_source_counts = [
        count for source, shard, count in counts if source == 0 and shard < 280
    ]
    assert {source for source, _, _ in counts} == {0, 1}
    assert np.mean(first_source_counts) == pytest.approx(75, abs=1)
    assert np.var(first_source_counts) == pytest.approx(100 * 0.75 * 0.25, rel=0.3)


def test_large_slot_table_is_built_in_parallel_and_not_broadcast(spark):
    docs = documents(
        spark, [(doc_id, "word " * 1000, None, "only") for doc_id in range(30)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 20_000}):
        slots_df = Mix(docs, MixRecipe([1], block_words=1, shard_blocks=1000)).slots
        joined_df = (
            spark.range(100_000).toDF("block").join(slots_df, "block", "left_anti")
        )
        assert len(joined_df.collect()) == 70_000
    assert "Broadcast" not in physical_plan(joined_df)
    assert len(slots_df.inputFiles()) > 1
