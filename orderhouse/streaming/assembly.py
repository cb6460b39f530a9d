"""Match streamed new orders with their line items, which arrive separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderhouse.functions.arithmetic import exact_sum
from orderhouse.refresh.feed import DELETE, INSERT_KINDS, rejection_reason
from orderhouse.schema import LINEITEM
from orderhouse.streaming.compaction import (
    build_compacting_writer,
    read_compacted_records,
)

# A fragment is either the order record itself (null `line_no`) or one of its line items.
FRAGMENT_KEY = ("set_no", "orderkey", "line_no")
FRAGMENTS_DDL = (
    "set_no int, orderkey bigint, line_no int, "
    "record_id bigint, arrived_at timestamp_ntz, amount decimal(15,2)"
)


def maintain_assembly(feed: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that keeps the record with the lowest `record_id` per new order fragment.

    Fragments are stored in `folder` by refresh set. A micro-batch rewrites only the affected sets.
    """
    is_line = F.col("kind") == INSERT_KINDS[LINEITEM]
    fragments = feed.filter(
        (F.col("kind") != DELETE) & rejection_reason().isNull()
    ).select(
        "set_no",
        "orderkey",
        F.when(is_line, F.col("l_linenumber")).alias("line_no"),
        "record_id",
        "arrived_at",
        F.when(is_line, F.col("l_extendedprice"))
        .otherwise(F.col("o_totalprice"))
        .alias("amount"),
    )
    return build_compacting_writer(
        fragments, folder, F.col("set_no"), _deduplicate_fragments
    )


def read_current_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match state, line count, amounts and arrival time span per set and order."""
    is_line = F.col("line_no").isNotNull()
    amount = F.col("amount")
    state = F.when(F.every(is_line), "no_order").when(F.some(is_line), "matched")
    wait_seconds = F.timestamp_diff("SECOND", F.min("arrived_at"), F.max("arrived_at"))
    return (
        read_compacted_records(spark, folder, FRAGMENTS_DDL)
        .groupBy("set_no", "orderkey")
        .agg(
            state.otherwise("no_lines").alias("state"),
            F.max(F.when(~is_line, amount)).alias("o_totalprice"),
            F.count("line_no").alias("line_count"),
            exact_sum(F.when(is_line, amount), 2).alias("sum_price"),
            wait_seconds.alias("wait_seconds"),
        )
    )


def _deduplicate_fragments(pieces: DataFrame) -> DataFrame:
    value_columns = (name for name in pieces.columns if name not in FRAGMENT_KEY)
    return pieces.groupBy(*FRAGMENT_KEY).agg(
        *(F.min_by(name, "record_id").alias(name) for name in value_columns)
    )
