"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import gc
import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    with _shared_folder_lock:
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
        )
        if folder is None:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            folder = tempfile.mkdtemp(prefix="orderhouse-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a folder, view or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{unique_name(prefix)}"


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared folder and read it back.

    This truncates the lineage and gives Spark accurate size statistics. Joins with the result use
    a broadcast if it is under the session's threshold, and a splittable shuffle otherwise.
    The table is unique to this call and is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, prefix)
    df.write.mode("errorifexists").parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can delete the shuffle files of completed steps.

    Use this in jobs with many large steps. Spark deletes shuffle files only when their plans are
    garbage collected, which can otherwise take 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint `df` in the shared folder, preserving partitions and the row order within each."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
