"""Broadcast and partitioning decisions based on Spark's DataFrame size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.storage.workspace import stage


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's file-based size estimate for `df` fits the broadcast threshold."""
    return _estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def materialize_for_join(df: DataFrame, label: str) -> DataFrame:
    """Prepare the selective side of a join so that it is broadcast if its actual size allows.

    Spark's estimate ignores the rows removed by filters and aggregates. AQE learns the actual size
    only after shuffling the large side. Unless the estimate already fits the broadcast threshold,
    `df` is therefore staged so that Spark can use its size on disk.
    """
    return df if fits_broadcast(df) else stage(df, label)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Rebalance `df` before expensive processing if its scan has too few splits for the cluster.

    Large inputs already have enough splits, and tiny inputs are not worth the shuffle.
    """
    conf = _get_sql_conf(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    min_bytes = conf.filesOpenCostInBytes()
    max_bytes = parallelism * conf.filesMaxPartitionBytes()
    return (
        df.hint("rebalance") if min_bytes < _estimate_size_bytes(df) < max_bytes else df
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for `df`: one per split, and at least the default parallelism.

    The split count is capped at the session's shuffle partitions, because size estimates after a
    join can be far too high.
    """
    conf = _get_sql_conf(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_splits = _estimate_size_bytes(df) // conf.filesMaxPartitionBytes()
    return max(parallelism, min(num_splits, conf.numShufflePartitions()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
