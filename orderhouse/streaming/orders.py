"""Incremental maintenance of the orders table from a stream of change records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderhouse.inputs import REFRESH_FEED
from orderhouse.operators.groups import first_per_key
from orderhouse.operators.membership import join_with_prefilter
from orderhouse.refresh.feed import DELETE, INSERT_KINDS
from orderhouse.refresh.merge import (
    get_latest_deletes,
    merge_changes,
    split_files_by_keys,
)
from orderhouse.schema import ORDERS
from orderhouse.storage.snapshots import Snapshot, SnapshotFolder, StoredTable
from orderhouse.storage.workspace import stage, unique_name
from orderhouse.streaming.compaction import read_partitions
from orderhouse.streaming.running import build_snapshot_writer

# Each micro-batch writes its own change log. Above this count, the logs are compacted into one.
MOST_LOGS = 16


def maintain_orders(
    feed: DataFrame, stored: DataFrame, folder: str
) -> DataStreamWriter:
    """Merge the feed into the `stored` orders, publishing a snapshot in `folder` per micro-batch.

    Each batch recomputes its keys from `stored` and their change history, so late-arriving records
    give the same result as in-order ones. After the first batch, only files that contain those keys
    are rewritten. The table is plain Parquet and can be read from the folder with `Warehouse.open`.
    """

    def process_batch(
        batch: DataFrame, latest: Snapshot | None, snapshots: SnapshotFolder
    ) -> dict[str, StoredTable]:
        spark = snapshots.spark
        batch_log = snapshots.write({unique_name("records"): _compact_changes(batch)})
        logs = _get_change_logs(latest) | batch_log
        if len(logs) > MOST_LOGS:
            logs = snapshots.write(
                {
                    unique_name("records"): _compact_changes(
                        _read_change_logs(spark, logs)
                    )
                }
            )

        changed_keys = stage(
            _read_change_logs(spark, batch_log).select("orderkey").distinct(),
            "named_keys",
        )
        history = join_with_prefilter(
            _read_change_logs(spark, logs), changed_keys, ["orderkey"], "left_semi"
        )
        keys = changed_keys.toDF(*ORDERS.key)
        base_orders = join_with_prefilter(stored, keys, ORDERS.key, "left_semi")
        merged_df = merge_changes(
            base_orders, ORDERS, history, get_latest_deletes(history)
        )

        rewrite_df, untouched_files = (
            split_files_by_keys(latest[ORDERS.name], keys) if latest else (stored, [])
        )
        unchanged_df = join_with_prefilter(rewrite_df, keys, ORDERS.key, "left_anti")
        output_df = merged_df.unionByName(unchanged_df, allowMissingColumns=True)
        (written_table,) = snapshots.write({ORDERS.name: output_df}).values()
        return logs | {
            ORDERS.name: written_table._replace(shared_files=tuple(untouched_files))
        }

    changes = feed.filter(F.col("kind").isin(INSERT_KINDS[ORDERS], DELETE))
    columns = ("orderkey", "set_no", "kind", "record_id", *ORDERS.columns[1:])
    return build_snapshot_writer(changes.select(*columns), folder, process_batch)


def read_retained_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the retained changes as of the last committed micro-batch, using the feed's schema."""
    return _read_change_logs(
        spark, _get_change_logs(SnapshotFolder(spark, folder).latest())
    )


def read_current_orders(stored: DataFrame, folder: str) -> DataFrame:
    """Read the latest orders snapshot, falling back to `stored` if none has been published."""
    if latest := SnapshotFolder(stored.sparkSession, folder).latest():
        return latest[ORDERS.name]
    return stored.selectExpr(
        "*", "int(NULL) AS source_set", "bigint(NULL) AS source_record"
    )


def _get_change_logs(snapshot: Snapshot | None) -> dict[str, StoredTable]:
    tables = snapshot.tables if snapshot else {}
    return {name: table for name, table in tables.items() if name != ORDERS.name}


def _read_change_logs(
    spark: SparkSession, logs: Mapping[str, StoredTable]
) -> DataFrame:
    return read_partitions(spark, logs.values(), REFRESH_FEED.ddl)


def _compact_changes(changes: DataFrame) -> DataFrame:
    """Keep each key's latest delete and its first insert in each later refresh set.

    A late-arriving delete can make any of those inserts the effective one.
    """
    set_no = F.col("set_no")
    is_delete = F.col("kind") == DELETE
    # After deduplication, an order has at most two records per refresh set.
    last_delete_set = F.max(F.when(is_delete, set_no)).over(
        Window.partitionBy("orderkey")
    )
    is_superseded = (set_no < last_delete_set) | (
        (set_no == last_delete_set) & ~is_delete
    )
    return (
        first_per_key(changes, ["orderkey", "set_no", "kind"], ["record_id"])
        .withColumn("is_spent", is_superseded)
        .filter("is_spent IS NOT TRUE")
        .drop("is_spent")
    )
