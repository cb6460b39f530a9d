"""Distributed top-k search: score each query block against each corpus shard and merge the hits."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.arrays import group_indices
from orderhouse.llm.search.maxscore import IndexShard
from orderhouse.llm.tasks import arrow_schema
from orderhouse.operators.groups import top_n_per_key
from orderhouse.storage.workspace import stage

# Approximate maximum number of weights per shard or query block. A task holds one of each.
MOST_WEIGHTS = 1 << 20
# Minimum queries per block when blocks are split further to use all task slots.
MIN_QUERIES = 32
HITS_DDL = "query_id bigint, id bigint, score bigint"


def quantised(
    rows: DataFrame, key: str, vector_col: str, scale: int = 256
) -> DataFrame:
    """Quantise dense vectors for `top_k`, mapping component x to the weight `floor(scale * x)`.

    A vector is dropped if it is null, or has a component that is null, non-finite or too large for
    a 64-bit weight.
    """
    scaled = F.transform(vector_col, lambda component: component.cast("double") * scale)
    is_valid = F.forall("scaled", lambda value: F.abs(value) < 2.0**63)
    return (
        rows.select(F.col(key).alias("id"), scaled.alias("scaled"))
        .filter(is_valid)
        .select(
            "id",
            F.transform("scaled", lambda _, index: index).alias("terms"),
            F.transform("scaled", lambda value: F.floor(value)).alias("weights"),
        )
    )


def top_k(
    corpus: DataFrame, queries: DataFrame, k: int, skip_own_id: bool = False
) -> DataFrame:
    """Return the top `k` inner products for each query as `query_id`, `rank`, `id` and `score`.

    Both inputs need an integer `id` and parallel integer arrays `terms` and `weights`. Missing
    terms have weight 0 and duplicate terms are summed, so an empty vector always scores 0. Rows
    with a null in any of these columns or with mismatched array lengths are dropped. Duplicate
    corpus rows are ranked separately, and ties are broken by lowest id. Nothing is broadcast, so
    both inputs can be arbitrarily large.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus, _, num_shards = _stage_vectors(corpus, "vectors")
    queries = queries.select("id", "terms", "weights").distinct()
    queries, num_queries, num_blocks = _stage_vectors(queries, "queries")
    slots_per_shard = corpus.sparkSession.sparkContext.defaultParallelism / num_shards
    num_blocks = max(
        num_blocks, min(math.ceil(slots_per_shard), num_queries // MIN_QUERIES)
    )
    schema = arrow_schema(HITS_DDL)

    def search_shard(vectors: pa.Table, query_block: pa.Table) -> pa.Table:
        if len(vectors) == 0 or len(query_block) == 0:
            return schema.empty_table()
        shard = _build_index(vectors)
        query_ids = query_block["id"].to_pylist()
        results = [
            shard.best(
                terms.as_py(), weights.as_py(), k, query_id if skip_own_id else None
            )
            for query_id, terms, weights in zip(
                query_ids, query_block["terms"], query_block["weights"]
            )
        ]
        repeated_ids = np.repeat(query_ids, [len(ids) for ids, _ in results])
        return pa.table(
            [repeated_ids, *map(np.concatenate, zip(*results))], schema=schema
        )

    shards = corpus.select(
        "*",
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    blocks = queries.select(
        "*",
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
    )
    cogrouped = shards.groupBy("shard", "block").cogroup(
        blocks.groupBy("shard", "block")
    )
    hits = cogrouped.applyInArrow(search_shard, HITS_DDL)
    sort_order = [F.desc("score"), F.asc("id")]
    top_hits = top_n_per_key(hits, ["query_id"], sort_order, k, "rank")
    return top_hits.select("query_id", "rank", "id", "score")


def _stage_vectors(vectors: DataFrame, label: str) -> tuple[DataFrame, int, int]:
    """Stage the valid vectors and return them with their row count and required partition count."""
    terms, weights = (
        F.col(name).cast("array<bigint>") for name in ("terms", "weights")
    )
    has_no_nulls = F.forall(F.concat(terms, weights), lambda value: value.isNotNull())
    valid_vectors = vectors.filter(
        F.col("id").isNotNull() & has_no_nulls & (F.size(terms) == F.size(weights))
    )
    row_no = F.monotonically_increasing_id().alias("row_no")
    staged = stage(
        valid_vectors.select(F.col("id").cast("bigint"), terms, weights, row_no), label
    )
    num_rows, total_size = staged.agg(F.count("*"), F.sum(F.size("terms") + 1)).first()
    return staged, num_rows, math.ceil((total_size or 1) / MOST_WEIGHTS)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("row_no"), num_partitions)


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _build_index(vectors: pa.Table) -> IndexShard:
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    row_indices = group_indices(terms.value_lengths().to_numpy())
    ids = vectors["id"].to_numpy()
    return IndexShard(
        ids, row_indices, terms.flatten().to_numpy(), weights.flatten().to_numpy()
    )
