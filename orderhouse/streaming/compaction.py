"""Incremental compaction of streaming records into independently rewritten partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderhouse.operators.frames import create_literal_df
from orderhouse.storage.files import Folder
from orderhouse.storage.snapshots import Snapshot, SnapshotFolder, StoredTable
from orderhouse.streaming.running import build_snapshot_writer


def build_compacting_writer(
    stream: DataFrame,
    folder: str,
    partition_expr: Column,
    compact: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a writer that maintains the result of `compact` over all records so far in `folder`.

    `partition_expr` must be a low-cardinality integer that is equal for records that need to be
    compacted together. Each micro-batch is compacted with only the partitions it affects.
    """

    def process_batch(
        batch: DataFrame, latest: Snapshot | None, snapshots: SnapshotFolder
    ) -> dict[str, StoredTable]:
        spark = batch.sparkSession
        ddl = batch.schema.toDDL()
        partitions = dict(latest.tables) if latest else {}
        if partitions:
            affected = {
                f"part={value}"
                for (value,) in batch.select(partition_expr).distinct().collect()
            }
            existing = (
                partition for name, partition in partitions.items() if name in affected
            )
            batch = batch.unionByName(read_partitions(spark, existing, ddl))
        output_dir = Folder(spark, snapshots.new_path("parts"))
        compact(batch).withColumn("part", partition_expr).write.partitionBy(
            "part"
        ).parquet(output_dir.path)
        return partitions | {
            name: StoredTable(output_dir / name, ddl) for name in output_dir.names()
        }

    return build_snapshot_writer(stream, folder, process_batch)


def read_compacted_records(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """Read all partitions as of the last committed micro-batch."""
    latest = SnapshotFolder(spark, folder).latest()
    return read_partitions(spark, latest.tables.values() if latest else (), ddl)


def read_partitions(
    spark: SparkSession, partitions: Iterable[StoredTable], ddl: str
) -> DataFrame:
    """Read the given partitions, or return an empty DataFrame if there are none."""
    paths = [partition.path for partition in partitions]
    return (
        spark.read.schema(ddl).parquet(*paths)
        if paths
        else create_literal_df(spark, [], ddl)
    )
