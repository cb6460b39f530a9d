"""Group shingle sets into candidate groups (families) so comparisons stay within each group.

The shingle hash range is split into more parts than the maximum symmetric difference of two
matching sets, so they must agree on at least one whole part (Arasu, Ganti and Kaushik, VLDB 2006).
Because all sets rank parts the same way, they also agree on one of their top `differences` + 1
parts, and only those are emitted as signatures. Parts with rare shingles rank highest, which keeps
boilerplate from generating candidates. There are no false negatives, regardless of the ranking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.arrays import (
    changes,
    to_list_array,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    mix64,
    split_text_batches,
)
from orderhouse.llm.documents import ROW_KEY
from orderhouse.llm.jaccard.shingles import ShingleSets, Similarity
from orderhouse.llm.tasks import arrow_schema, map_texts
from orderhouse.operators.components import connected_components
from orderhouse.operators.joins import join_salted
from orderhouse.operators.membership import build_membership_filter
from orderhouse.storage.workspace import stage

# Corpus-wide shingle frequencies use a fixed-size table of hashed counters, aggregated by stripe.
NUM_COUNTERS = 1 << 20
NUM_STRIPES = 256
MAX_RARITY = 16
PARTS_PER_SIGNATURE = 1.5
PROFILE_DDL = "doc_id bigint, text_hash bigint, n_shingles bigint, set_key binary, signatures array<bigint>"


def compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the shingle set size, 128-bit `set_key` and signatures of each keyed text."""
    rarity = _rarity_scores(texts, similarity.words)
    schema = arrow_schema(PROFILE_DDL)

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = ShingleSets.of(batch["text"], similarity.words)
            set_keys = [xxhash.xxh3_128_digest(shingles) for shingles in sets.each()]
            profile_cols = [sets.sizes, set_keys, signatures(sets, similarity, rarity)]
            yield pa.record_batch(
                [*batch.select(ROW_KEY).columns, *profile_cols], schema=schema
            )

    return map_texts(texts, build_profiles, PROFILE_DDL)


def find_candidate_groups(profiles: DataFrame) -> DataFrame:
    """Assign a `family` to each `node` (hashed set key) that shares a signature with another."""
    exploded = profiles.select(F.xxhash64("set_key"), F.explode("signatures")).toDF(
        "node", "part"
    )
    shared_parts = stage(
        exploded.groupBy("part")
        .agg(F.min("node").alias("a"), F.max("node").alias("b"))
        .filter("a != b")
        .drop("b"),
        "shared_parts",
    )
    candidates = exploded.filter(build_membership_filter(shared_parts, ["part"]))
    edges = join_salted(candidates, shared_parts.toDF("shared", "a"), "part", "shared")
    return connected_components(edges.select("a", F.col("node").alias("b"))).toDF(
        "node", "family"
    )


def signatures(
    sets: ShingleSets, similarity: Similarity, rarity: np.ndarray
) -> pa.ListArray:
    """Return each set's signatures. A pair's larger set determines the hash range granularity."""

    def level_for(size: np.ndarray) -> np.ndarray:
        num_parts = PARTS_PER_SIGNATURE * (similarity.most_differences(size) + 1)
        return np.ceil(np.log2(num_parts)).astype(np.uint64)

    top_k = similarity.most_differences(sets.sizes) + 1
    level = level_for(sets.sizes)
    max_level = level_for(similarity.largest_partner(sets.sizes))
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    while len(rows := np.flatnonzero((top_k > 1) & (level <= max_level))):
        set_idx, values = _select_best_parts(
            sets.take(rows), level[rows], top_k[rows], rarity
        )
        results.append((rows[set_idx], mix64(values + level[rows][set_idx])))
        level = level + 1
    set_idx, values = map(np.concatenate, zip(*results))
    values_by_set = values[np.argsort(set_idx, kind="stable")].view(np.int64)
    return to_list_array(values_by_set, np.bincount(set_idx, minlength=len(sets.sizes)))


def _select_best_parts(
    sets: ShingleSets, level: np.ndarray, top_k: np.ndarray, rarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and shingle hash sum of each set's `top_k` parts out of 2**level.

    A set may have fewer than `top_k` non-empty parts. A matching set can then lack a common part
    only if it also has too few, so these sets emit their individual shingles as well.
    """
    set_idx = group_indices(sets.sizes)
    starts = np.flatnonzero(changes(set_idx, sets.shingles >> (64 - level)[set_idx]))
    weight = np.add.reduceat(
        rarity[_counter_index(sets.shingles)], starts, dtype=np.int64
    )
    ranked = np.argsort((set_idx[starts] << 32) - weight, kind="stable")
    num_parts = np.bincount(set_idx[starts])
    best = ranked[
        concat_ranges(counts_to_offsets(num_parts)[:-1], np.minimum(num_parts, top_k))
    ]
    is_sparse = (num_parts < top_k)[set_idx]
    return (
        np.concatenate([set_idx[starts[best]], set_idx[is_sparse]]),
        np.concatenate(
            [np.add.reduceat(sets.shingles, starts)[best], sets.shingles[is_sparse]]
        ),
    )


def _rarity_scores(texts: DataFrame, shingle_length: int) -> np.ndarray:
    """Score each counter from `MAX_RARITY` down to 1 as its count exceeds the 90th percentile."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in split_text_batches(batches):
            np.add.at(
                counts,
                _counter_index(ShingleSets.of(batch["text"], shingle_length).shingles),
                1,
            )
        if counts.any():
            stripes = to_list_array(
                counts.astype(np.int32),
                np.full(NUM_STRIPES, NUM_COUNTERS // NUM_STRIPES),
            )
            yield pa.record_batch({"stripe": np.arange(NUM_STRIPES), "counts": stripes})

    def sum_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(NUM_COUNTERS // NUM_STRIPES, np.int64)
        for batch in batches:
            total += (
                batch["counts"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
        yield pa.record_batch(
            {"stripe": batch["stripe"][:1], "total": [total.tobytes()]}
        )

    partials = map_texts(
        texts.select("text"), count_shingles, "stripe bigint, counts array<int>"
    )
    totals = partials.groupBy("stripe").applyInArrow(
        sum_stripe, "stripe bigint, total binary"
    )
    counts = np.zeros((NUM_STRIPES, NUM_COUNTERS // NUM_STRIPES), np.int64)
    for row in totals.collect():
        counts[row.stripe] = np.frombuffer(row.total, np.int64)
    median, p90 = np.quantile(counts, [0.5, 0.9])
    excess = np.maximum(counts.ravel() - p90, 0) / max(p90 - median, 1)
    return np.ceil(MAX_RARITY / (1 + excess)).astype(np.uint8)


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (NUM_COUNTERS - 1)
