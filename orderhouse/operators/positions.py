"""Consecutive row numbering without moving an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.literals import complex_literal
from orderhouse.storage.workspace import checkpoint_rows

BLOCK_BITS = 16
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def block_row_offset(
    key: Sequence[str], order_by: Sequence[str], count_col: str
) -> Column:
    """Sum the row counts of a group's preceding blocks, given a table with one row per block."""
    preceding = (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(count_col).over(preceding), F.lit(0))


def with_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a sorted DataFrame, preserving its order.

    Sorting picks partition boundaries by sampling, so the input is checkpointed first. Each task
    then offsets its row indexes by the total size of the preceding partitions. Only one count per
    partition is collected to the driver.
    """
    checkpointed = checkpoint_rows(sorted_df)
    partition_ids = checkpointed.select(F.spark_partition_id().alias("partition"))
    sizes = dict(partition_ids.groupBy("partition").count().collect())
    preceding_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    )
    offsets = complex_literal(
        list(accumulate(preceding_sizes, initial=1)), "array<bigint>"
    )
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return checkpointed.withColumn(
        output_col, offsets[F.spark_partition_id()] + row_index
    )


def renumber(
    df: DataFrame,
    key: Sequence[str],
    sequence_col: str,
    output_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Number each key's rows from 1 by `sequence_col`, a unique integer that may have gaps.

    Each key's rows are split into blocks of at most 2**block_bits and numbered within each block.
    A key's first block needs no offset, so the offset table stays small for any number of keys.
    """
    block_key = [*key, "block"]
    with_blocks = df.withColumn("block", F.shiftright(sequence_col, block_bits))
    offsets = (
        with_blocks.groupBy(*block_key)
        .count()
        .select(*block_key, block_row_offset(key, ["block"], "count").alias("offset"))
        .filter(F.col("offset") > 0)
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_key).orderBy(sequence_col)
    )
    return (
        with_blocks.withColumn(output_col, block_row_number)
        .join(offsets, block_key, "left")
        .select(
            *df.columns,
            (F.coalesce("offset", F.lit(0)) + F.col(output_col)).alias(output_col),
        )
    )
