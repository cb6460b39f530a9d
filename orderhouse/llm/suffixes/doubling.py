"""Distributed prefix doubling with discarding (Manber and Myers, 1993; Dementiev et al., 2008).

Suffixes are first ranked by their leading bytes. Each round then pairs a position's rank with the
rank at an increasing offset, sorts the pairs in Spark, and reranks them. Unique suffixes are
discarded, and iteration stops when no suffixes remain or the prefix length reaches the threshold.

A rank is the smallest position with the same prefix, rather than an index in sorted order. Within a
repeated substring, positions and ranks therefore increase together and can be run-length encoded
as one row. Runs that may share a prefix have the same `family` and are shuffled to the same task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.arrays import split_text_batches, rebatch_by_group
from orderhouse.llm.suffixes import ranks
from orderhouse.llm.suffixes.minimizers import doubling_offsets
from orderhouse.llm.tasks import map_texts
from orderhouse.operators.joins import join_summary
from orderhouse.operators.membership import build_membership_filter
from orderhouse.storage.workspace import release_shuffles, stage

RUN_DDL = "text_no bigint, start int, length int"
SEEDS_DDL = f"{RUN_DDL}, family bigint, content binary"
RANKS_DDL = f"{RUN_DDL}, rank_text bigint, rank_start int"
PAIRS_DDL = f"{RANKS_DDL}, next_text bigint, shift int"
# Only `rank_start` varies within a run of pairs. The second rank's offset is `rank_start + shift`.
RUN_CONSTANT_COLUMNS = ("rank_text", "next_text", "shift")
POSITIONS_PER_BATCH = 1 << 17


def find_repeated_windows(
    segments: DataFrame, window: int, seed: int, family_limit: int
) -> DataFrame:
    """Return the runs of positions whose next `window` bytes also occur at another position.

    `segments` is a materialized table of disjoint text segments: `text_no`, `start` and `content`.
    """

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            ranks.seed_runs(batch, seed)
            for batch in split_text_batches(batches, 1 << 18, "content")
        )

    step = F.col("step")
    prefix_key = F.col("content").substr(step + 1, F.lit(seed))
    classify_seeds = partial(ranks.seed_classes, seed=seed)
    seeds = map_texts(segments, extract_seeds, SEEDS_DDL)
    ranked = _rank_runs(seeds, [], classify_seeds, prefix_key, family_limit)
    prefix_length = seed

    pair_key = F.struct(*RUN_CONSTANT_COLUMNS, F.col("rank_start") + step)
    family = F.xxhash64(
        *RUN_CONSTANT_COLUMNS, F.floor(F.col("rank_start") / ranks.CELL_SIZE)
    )
    for offset in doubling_offsets(seed, window):
        build_pairs = partial(
            ranks.paired, offset=offset, shortest=window - prefix_length + 1
        )
        pairs = stage(
            _map_sorted_groups(build_pairs, PAIRS_DDL, ranked, "text_no", ["start"]),
            "rank_pairs",
        )
        release_shuffles(pairs.sparkSession)
        if pairs.isEmpty():
            return pairs
        pairs = pairs.withColumn("family", family)
        sort_cols = [*RUN_CONSTANT_COLUMNS, "rank_start"]
        ranked = _rank_runs(
            pairs, sort_cols, ranks.pair_classes, pair_key, family_limit
        )
        prefix_length += offset
    return ranked


def _rank_runs(
    runs: DataFrame,
    sort_cols: Sequence[str],
    classify: Callable[[pa.RecordBatch], np.ndarray],
    key: Column,
    family_limit: int,
) -> DataFrame:
    """Rank the positions in `runs` by `key` at each `step`. `classify` computes the same grouping.

    Families with more than `family_limit` positions are too large for one task and fall back to
    ranking with one row per position.
    """

    def rerank(batch: pa.RecordBatch) -> pa.RecordBatch:
        return ranks.rerank_positions(batch, classify(batch))

    family_sizes = runs.groupBy("family").agg(F.sum("length").alias("positions"))
    skewed_families = stage(
        family_sizes.filter(F.col("positions") > family_limit), "crowded_families"
    )
    is_skewed = build_membership_filter(skewed_families, ["family"])
    ranked_runs = _map_sorted_groups(
        rerank, RANKS_DDL, runs.filter(~is_skewed), "family", sort_cols
    )
    return ranked_runs.union(_rank_per_position(runs.filter(is_skewed), key))


def _rank_per_position(runs: DataFrame, key: Column) -> DataFrame:
    """Rank with one row per position. Partial aggregation and a splittable join handle key skew."""
    position = F.struct(
        "text_no", (F.col("start") + F.col("step")).alias("start")
    ).alias("own")
    steps = F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    positions = runs.withColumn("step", steps).select(key.alias("key"), position)
    key_ranks = positions.groupBy("key").agg(
        F.min("own").alias("rank"), F.count("*").alias("members")
    )
    duplicates = join_summary(positions, key_ranks.filter("members > 1"), ["key"])
    return duplicates.select("own.*", F.lit(1), "rank.*")


def _map_sorted_groups(
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    ddl: str,
    runs: DataFrame,
    group_col: str,
    sort_cols: Sequence[str],
) -> DataFrame:
    """Repartition and sort the runs, then apply `batch_fn` to batches of complete groups."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            batch_fn,
            rebatch_by_group(batches, group_col, "length", POSITIONS_PER_BATCH),
        )

    return (
        runs.repartition(group_col)
        .sortWithinPartitions(group_col, *sort_cols)
        .mapInArrow(process_partition, ddl)
    )
