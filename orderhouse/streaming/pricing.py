"""Incremental monthly pricing summary over a stream of line items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderhouse.functions.arithmetic import charge, exact_sum, revenue
from orderhouse.operators.frames import create_literal_df
from orderhouse.operators.joins import HotKeys
from orderhouse.plans.pricing import PRICING_GROUP, shipped_by_cutoff
from orderhouse.schema import LINEITEM
from orderhouse.storage.snapshots import Snapshot, SnapshotFolder, StoredTable
from orderhouse.streaming.running import build_snapshot_writer

GROUP_COLUMNS = ("ship_month", *PRICING_GROUP)
SALT_BUCKETS = 256
SUMMARY_DDL = (
    "ship_month date, l_returnflag string, l_linestatus string, count_order bigint, "
    "sum_qty decimal(38,2), sum_disc_price decimal(38,4), sum_charge decimal(38,6)"
)


def maintain_summary(
    lines: DataFrame, folder: str, days_back: int = 90, backlog: DataFrame | None = None
) -> DataStreamWriter:
    """Incrementally update the summary in `folder`, dropping duplicates however late they arrive.

    The state store retains every line item seen. Rows are first deduplicated within salt buckets,
    so that a heavily duplicated line item does not overload a single task.

    A catch-up-only run can pass the pending line items as the static DataFrame `backlog`. Only its
    hot order keys are then salted, and all other rows are shuffled and stored in state once instead
    of twice. The result is the same. Pass `backlog` to either all runs on a folder or none.
    """
    dedup_columns = [
        *LINEITEM.key,
        *GROUP_COLUMNS,
        "l_quantity",
        "l_extendedprice",
        "l_discount",
        "l_tax",
    ]
    shipped = (
        lines.filter(shipped_by_cutoff(days_back))
        .withColumn("ship_month", F.trunc("l_shipdate", "month"))
        .select(*dedup_columns)
    )
    if backlog is None:
        pre_deduplicated = _deduplicate_per_salt(shipped)
    else:
        is_hot = _has_hot_order_key(backlog)
        pre_deduplicated = shipped.filter(~is_hot).unionByName(
            _deduplicate_per_salt(shipped.filter(is_hot))
        )
    return build_snapshot_writer(
        pre_deduplicated.dropDuplicates(dedup_columns), folder, _merge_batch
    )


def read_current_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the summary as of the last committed micro-batch."""
    latest = SnapshotFolder(spark, folder).latest()
    return latest["summary"] if latest else create_literal_df(spark, [], SUMMARY_DDL)


def _has_hot_order_key(backlog: DataFrame) -> Column:
    """Return a non-null predicate that matches order keys that are null or hot in `backlog`."""
    key_column = "l_orderkey"
    hot_keys = [
        key for key in HotKeys(backlog, key_column)[key_column] if key is not None
    ]
    return F.col(key_column).isNull() | F.col(key_column).isin(hot_keys)


def _deduplicate_per_salt(lines: DataFrame) -> DataFrame:
    return (
        lines.withColumn("lane", F.spark_partition_id() % SALT_BUCKETS)
        .dropDuplicates()
        .drop("lane")
    )


def _merge_batch(
    batch: DataFrame, latest: Snapshot | None, snapshots: SnapshotFolder
) -> dict[str, StoredTable]:
    totals = (
        batch.groupBy(*GROUP_COLUMNS, "l_discount", "l_tax")
        .agg(
            F.count("*").alias("count_order"),
            F.sum("l_quantity").alias("sum_qty"),
            F.sum("l_extendedprice").alias("l_extendedprice"),
        )
        .withColumns({"sum_disc_price": revenue(), "sum_charge": charge()})
    )
    if latest:
        totals = totals.unionByName(latest["summary"], allowMissingColumns=True)
    summary = totals.groupBy(*GROUP_COLUMNS).agg(
        F.sum("count_order").alias("count_order"),
        exact_sum("sum_qty", 2).alias("sum_qty"),
        exact_sum("sum_disc_price", 4).alias("sum_disc_price"),
        exact_sum("sum_charge", 6).alias("sum_charge"),
    )
    return snapshots.write({"summary": summary})
