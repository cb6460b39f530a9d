"""Range and Bloom prefilters that avoid shuffling a wide table's non-matching rows in a join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.operators.joins import join_summary, join_summary_salted
from orderhouse.operators.sizing import fits_broadcast

# The Bloom filter is sent to every task, so cap it at this many 64-bit words (16 MB).
MAX_BLOOM_WORDS = 1 << 21
KEYS_PER_WORD = 4
BITS_PER_KEY = 4


class KeyStats(NamedTuple):
    """The key count and a range predicate on the leading key column."""

    key_count: int
    in_range: Column


def compute_key_stats(keys_df: DataFrame, key: Sequence[str]) -> KeyStats:
    """Compute the key count and a min/max range predicate on the leading key column.

    Nulls count as in range, so the predicate never evaluates to null. It uses only simple
    comparisons, which let a Parquet scan skip row groups and pages.
    """
    leading_col = F.col(key[0])
    key_count, min_key, max_key = keys_df.agg(
        F.count("*"), F.min(leading_col), F.max(leading_col)
    ).first()
    if min_key is None:
        return KeyStats(key_count, leading_col.isNull())
    return KeyStats(
        key_count,
        leading_col.isNull() | leading_col.between(F.lit(min_key), F.lit(max_key)),
    )


def build_membership_filter(
    keys_df: DataFrame, key: Sequence[str], stats: KeyStats | None = None
) -> Column:
    """Build a predicate on `key` that matches every row of `keys_df`, with few false positives.

    Combines a range check on the leading column with a size-capped Bloom filter. Too many keys
    raise the false positive rate but never cause false negatives. `keys_df` is scanned twice, so
    it should be materialized. Passing precomputed `stats` saves one scan.
    """
    key_count, in_range = stats or compute_key_stats(keys_df, key)
    if key_count == 0:
        return F.lit(False)
    num_words = min(MAX_BLOOM_WORDS, key_count // KEYS_PER_WORD + 1)
    key_hash = F.xxhash64(*key)
    word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
    mask = reduce(
        Column.bitwiseOR, (_bit_mask(key_hash, 6 * i) for i in range(BITS_PER_KEY))
    )
    bloom_words = (
        keys_df.select(word_index.alias("word"), mask.alias("bits"))
        .union(
            keys_df.sparkSession.range(0, num_words, numPartitions=1).select(
                "id", F.lit(0)
            )
        )
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"])
        .scalar()
    )
    return in_range & (
        F.get(bloom_words, word_index.cast("int")).bitwiseAND(mask) == mask
    )


def _bit_mask(key_hash: Column, offset: int) -> Column:
    """Build a single-bit mask from the six hash bits at `offset`; a shift ignores higher bits."""
    bit_index = F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def join_with_prefilter(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str,
    salted: bool = False,
) -> DataFrame:
    """Join `df` to the materialized `lookup_df`, which matches only a small fraction of its rows.

    `how` is inner, left, left_semi or left_anti, and the join is null-safe. If `lookup_df` is too
    large to broadcast, only rows that pass `build_membership_filter` are shuffled. Set `salted` if
    the key may be skewed; this requires sampling the keys of `df` within the range of `lookup_df`.
    """
    if fits_broadcast(lookup_df):
        return join_summary(df, lookup_df, key, how)
    keys_df = lookup_df.select(
        *(F.col(name).cast(df.schema[name].dataType) for name in key)
    )
    stats = compute_key_stats(keys_df, key)
    is_candidate = build_membership_filter(keys_df, key, stats)
    in_range_df = df.filter(stats.in_range)
    join_func = (
        partial(join_summary_salted, source=in_range_df) if salted else join_summary
    )
    joined = join_func(df.filter(is_candidate), lookup_df, key, how)
    if how in ("inner", "left_semi"):
        return joined
    return df.filter(~is_candidate).unionByName(joined, allowMissingColumns=True)
