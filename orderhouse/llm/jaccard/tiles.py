"""Compare the sets of a candidate group (family) in bounded tiles, banded by set size.

Matching sets fall in the same or adjacent size bands. Each band is split into chunks, and a tile
compares one chunk with itself or with another. Within a tile, hashed bitmaps give an upper bound on
each overlap (Sandes, Teodoro and Melo, 2017), and only pairs that pass this filter are intersected.
Tasks emit one row per matched set rather than one per pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.arrays import group_indices
from orderhouse.llm.documents import ROW_KEY, join_texts
from orderhouse.llm.jaccard.shingles import ShingleSets, Similarity
from orderhouse.llm.tasks import arrow_schema
from orderhouse.operators.joins import join_summary
from orderhouse.storage.workspace import stage

# Every set counts as at least this many shingles, which also bounds the number of sets per chunk.
MIN_WEIGHT = 256
BITS_PER_SHINGLE = 2
EDGES_DDL = "a bigint, b bigint, links bigint"


def assign_chunks(
    members: DataFrame, similarity: Similarity, chunk_shingles: int
) -> DataFrame:
    """Stage each member with its `own` chunk and the `nearby` cells that may contain matches.

    A cell groups the members with the same `family`, size `band` and `settled` flag.
    """
    band_width = math.log(100 / similarity.percent) + 1e-6
    cell_keys = ["family", "band", "settled"]
    banded = members.withColumn("band", F.floor(F.log("n_shingles") / band_width))
    weight = F.sum(F.greatest("n_shingles", F.lit(MIN_WEIGHT)))
    band_window = Window.partitionBy("family").orderBy("band").rangeBetween(-1, 1)
    nearby_cells = F.collect_list(F.struct("band", "settled", "chunks")).over(
        band_window
    )
    cells = (
        banded.groupBy(*cell_keys)
        .agg(F.least(F.ceil(weight / chunk_shingles), F.count("*")).alias("chunks"))
        .withColumn("nearby", nearby_cells)
    )
    own_chunk = F.struct(
        "band", "settled", F.pmod("text_hash", "chunks").alias("chunk")
    ).alias("own")
    chunked = join_summary(banded, cells, cell_keys).select(
        *members.columns, own_chunk, "nearby"
    )
    return stage(chunked, "placed")


def compare(
    chunked: DataFrame, docs: DataFrame, similarity: Similarity, tile_filter: Column
) -> DataFrame:
    """Compare the tiles selected by `tile_filter`, a symmetric predicate on `own` and `other`.

    Each output row means that, in one tile, set `a` is connected to set `b` and matches `links`
    documents.
    """
    chunk = F.explode(F.sequence(F.lit(0), F.col("cell.chunks") - 1))
    tile_key = F.struct(
        "family", F.least("own", "other"), F.greatest("own", "other")
    ).alias("tile")
    side = F.when(F.col("own") != F.col("other"), F.col("own") > F.col("other")).alias(
        "is_right"
    )
    schema = arrow_schema(EDGES_DDL)

    def process_tile(members: pa.Table) -> pa.Table:
        return _compare_tile(members, similarity, schema)

    return (
        join_texts(chunked, docs)
        .dropDuplicates(list(ROW_KEY))
        .withColumn("cell", F.explode("nearby"))
        .withColumn("chunk", chunk)
        .withColumn("other", F.struct("cell.band", "cell.settled", "chunk"))
        .filter(tile_filter)
        .select(tile_key, side, "doc_id", "copies", "text")
        .groupBy("tile")
        .applyInArrow(process_tile, EDGES_DDL)
    )


def _compare_tile(
    members: pa.Table, similarity: Similarity, schema: pa.Schema
) -> pa.Table:
    members = members.sort_by("is_right")
    is_diagonal = members["is_right"].null_count > 0
    sides = members["is_right"].to_pylist()
    num_left = len(sides) - 1 if is_diagonal else sides.count(False)
    if num_left in (0, len(sides)):
        return schema.empty_table()
    sets = ShingleSets.of(members["text"].combine_chunks(), similarity.words)
    ids = members["doc_id"].to_numpy()
    copies = members["copies"].to_numpy()
    bitmaps = build_bitmaps(sets)
    deltas = _delta_encode_sets(sets)
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for i, delta in enumerate(deltas.each()[:num_left]):
        start = i + 1 if is_diagonal else num_left
        size_sums = sets.sizes[i] + sets.sizes
        min_differences = np.bitwise_count(bitmaps[start:] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = (size_sums[start:] - min_differences) // 2
        candidates = start + np.flatnonzero(
            similarity.is_reached(max_overlap, size_sums[start:])
        )
        overlap = (
            size_sums[candidates]
            - _symmetric_difference_sizes(delta, deltas.take(candidates))
        ) // 2
        matches = candidates[similarity.is_reached(overlap, size_sums[candidates])]
        if len(matches):
            link_counts[matches] += copies[i]
            link_counts[i] += copies[matches].sum()
            roots_to_merge = np.append(roots[matches], roots[i])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table([ids, roots, link_counts], schema=schema).filter(link_counts > 0)


def build_bitmaps(sets: ShingleSets) -> np.ndarray:
    """Build one bitmap of 64-bit words per set. Each differing bit implies a differing shingle."""
    width = 64 * math.ceil(BITS_PER_SHINGLE * sets.sizes.max() / 64)
    bits = np.zeros((len(sets.sizes), width), bool)
    bits[group_indices(sets.sizes), sets.shingles % width] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _delta_encode_sets(sets: ShingleSets) -> ShingleSets:
    """Encode each set as its symmetric difference from the shingles found in most sets.

    This preserves pairwise symmetric differences, and near duplicates have much shorter deltas.
    """
    shingles, frequencies = np.unique(sets.shingles, return_counts=True)
    base_set = shingles[2 * frequencies > len(sets.sizes)]
    deltas = [
        np.setxor1d(shingle_set, base_set, assume_unique=True)
        for shingle_set in sets.each()
    ]
    return ShingleSets(
        np.concatenate(deltas), np.array([len(delta) for delta in deltas])
    )


def _symmetric_difference_sizes(query: np.ndarray, others: ShingleSets) -> np.ndarray:
    """Return the symmetric difference size of `query` with each of `others`. All must be sorted."""
    if len(query) == 0:
        return others.sizes
    is_common = (
        query.take(np.searchsorted(query, others.shingles), mode="clip")
        == others.shingles
    )
    overlap = np.bincount(
        group_indices(others.sizes)[is_common], minlength=len(others.sizes)
    )
    return len(query) + others.sizes - 2 * overlap
