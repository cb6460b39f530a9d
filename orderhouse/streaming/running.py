"""Helpers for reading tables as streams and running streaming queries over available data."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderhouse.schema import Table
from orderhouse.storage.snapshots import Snapshot, SnapshotFolder, StoredTable
from orderhouse.storage.workspace import is_local_mode

BYTES_PER_BATCH = 256 * 2**30
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state store's row count would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Given a micro-batch and the latest snapshot, writes and returns the next snapshot's tables.
BatchHandler = Callable[
    [DataFrame, Snapshot | None, SnapshotFolder], Mapping[str, StoredTable]
]


def read_stream(
    spark: SparkSession, path: str, table: Table, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream existing and new Parquet files at `path` in size-limited micro-batches."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    reader = _create_stream_session(spark).readStream.schema(table.ddl)
    reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(f"{parent}/{{{name}}}")


def _create_stream_session(spark: SparkSession) -> SparkSession:
    """Clone the session and default to the RocksDB state store, preserving explicit settings."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    defaults = {}
    if is_local_mode(spark):
        # Streaming cannot coalesce small partitions at runtime, and each has its own state store.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in (ROCKSDB_STATE_SETTINGS | defaults).items():
        if session.conf.get(name, None) is None:
            session.conf.set(name, value)
    return session


def catch_up(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def build_snapshot_writer(
    stream: DataFrame, folder: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that publishes one snapshot in `folder` per micro-batch.

    Each snapshot records its batch ID to make writes idempotent. If Spark replays that batch after
    a restart, it is executed only to update the state store and is not applied again.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        snapshots = SnapshotFolder(batch.sparkSession, folder)
        latest = snapshots.latest()
        if latest is None or latest.notes["batch_id"] < batch_id:
            snapshots.publish(
                handler(batch, latest, snapshots), after=latest, batch_id=batch_id
            )
        elif latest.notes["batch_id"] == batch_id:
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the snapshots in {folder} are ahead of the stream's checkpoint"
            )

    writer = stream.writeStream.option("checkpointLocation", f"{folder}/progress")
    return writer.foreachBatch(commit_batch)
