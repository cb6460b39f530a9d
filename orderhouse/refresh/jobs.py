"""Jobs that refresh the warehouse in a data directory from that directory's refresh feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.inputs import LANDING_LINES, REFRESH_FEED, read_input
from orderhouse.refresh.accounts import (
    account_for_deletes,
    account_for_inserts,
    summarize_orders,
)
from orderhouse.refresh.feed import DELETE, INSERT_KINDS
from orderhouse.refresh.history import pricing_summary_per_set
from orderhouse.refresh.merge import apply_files, apply_sets
from orderhouse.refresh.segments import write_scripts, write_segmented
from orderhouse.sources.database import Database
from orderhouse.sources.loading import source_from_landed, load
from orderhouse.sources.refresh_files import read_set_keys, read_set_lines
from orderhouse.storage.workspace import new_work_folder
from orderhouse.warehouse import Warehouse


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[Warehouse, DataFrame]:
    return Warehouse.from_folder(spark, data_dir), read_input(
        spark, data_dir, REFRESH_FEED
    )


def apply_refresh_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all refresh sets, publish a snapshot and summarize each remaining order key."""
    wh, feed = _read_inputs(spark, data_dir)
    return summarize_orders(apply_sets(wh, feed, new_work_folder(spark, "refreshed")))


def apply_refresh_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the inserts of all sets, publish a snapshot and return a reconciliation report."""
    wh, feed = _read_inputs(spark, data_dir)
    feed = feed.filter(F.col("kind").isin(*INSERT_KINDS.values()))
    apply_sets(wh, feed, new_work_folder(spark, "enlarged"))
    return account_for_inserts(wh, feed)


def apply_refresh_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deletes of all sets, publish a snapshot and return a reconciliation report."""
    wh, feed = _read_inputs(spark, data_dir)
    feed = feed.filter(F.col("kind") == DELETE)
    apply_sets(wh, feed, new_work_folder(spark, "reduced"))
    return account_for_deletes(wh, feed)


def apply_refresh_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bulk delivery, merge its refresh files and summarize each remaining order key."""
    lines = read_input(spark, data_dir, LANDING_LINES)
    wh = load(
        source_from_landed(lines, "bulk"), Database.in_workspace(spark, "delivered")
    ).warehouse
    refresh_lines = lines.filter(F.col("file_name").startswith("refresh/"))
    return summarize_orders(
        apply_files(wh, refresh_lines, new_work_folder(spark, "refreshed"))
    )


def pricing_summary_per_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pricing summary after each refresh set is applied."""
    wh, feed = _read_inputs(spark, data_dir)
    return pricing_summary_per_set(wh.lineitem, feed)


def write_refresh_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each refresh set as four file segments and return their row counts and key ranges."""
    feed = read_input(spark, data_dir, REFRESH_FEED)
    folder = new_work_folder(spark, "refresh_files")
    write_segmented(feed, folder, insert_segments=4, delete_segments=4)
    return (
        read_set_keys(spark, folder)
        .groupBy("set_no", "kind", "segment")
        .agg(
            F.count("*").alias("row_count"),
            F.min("orderkey").alias("first_key"),
            F.max("orderkey").alias("last_key"),
        )
    )


def write_refresh_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each set's inserts as four segments of SQL scripts, and return their statements."""
    feed = read_input(spark, data_dir, REFRESH_FEED)
    scripts_path = write_scripts(
        feed, new_work_folder(spark, "refresh_scripts"), segments=4
    )
    values = F.split(F.regexp_extract("line", r"VALUES \((.*)", 1), ", ", 5)
    return read_set_lines(spark, scripts_path).select(
        "set_no",
        "segment",
        "kind",
        values[0].cast("bigint").alias("orderkey"),
        F.when(F.col("kind") == "line", values[3].cast("int")).alias("l_linenumber"),
        F.col("line").alias("statement"),
    )
