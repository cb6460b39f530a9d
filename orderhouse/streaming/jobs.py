"""Streaming jobs that process all available input in a data directory, then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import exact_sum
from orderhouse.inputs import LANDING_LINES, REFRESH_FEED, input_path
from orderhouse.operators.joins import equi_join_condition
from orderhouse.schema import LINEITEM, Table
from orderhouse.sources.lines import filter_table_lines
from orderhouse.storage.workspace import new_work_folder
from orderhouse.streaming.assembly import read_current_assembly, maintain_assembly
from orderhouse.streaming.loading import load_continuously, read_loaded_lines
from orderhouse.streaming.orders import (
    read_current_orders,
    read_retained_changes,
    maintain_orders,
)
from orderhouse.streaming.pricing import read_current_summary, maintain_summary
from orderhouse.streaming.running import catch_up, read_stream
from orderhouse.warehouse import Warehouse, table_path


def _read_input_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_stream(spark, input_path(data_dir, table), table)


def stream_load_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bulk delivery's line items as a stream and return load statistics per file."""
    lines = filter_table_lines(
        _read_input_stream(spark, data_dir, LANDING_LINES), "bulk", LINEITEM
    )
    folder = new_work_folder(spark, "streamed_load")
    catch_up(load_continuously(lines, LINEITEM, folder))
    is_loaded = F.col("reason").isNull()
    return (
        read_loaded_lines(spark, LINEITEM, folder)
        .groupBy("file_name")
        .agg(
            F.count_if(is_loaded).alias("loaded"),
            F.count_if(~is_loaded).alias("rejected"),
            exact_sum(F.when(is_loaded, F.col("l_extendedprice")), 2).alias(
                "sum_price"
            ),
        )
    )


def stream_pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all line items and return the resulting monthly pricing summary."""
    lines = read_stream(spark, table_path(data_dir, LINEITEM), LINEITEM)
    folder = new_work_folder(spark, "streamed_summary")
    backlog = Warehouse.from_folder(spark, data_dir).lineitem
    catch_up(maintain_summary(lines, folder, backlog=backlog))
    return read_current_summary(spark, folder)


def stream_apply_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the refresh feed to orders and return the final state of each key in the feed."""
    base_orders = Warehouse.from_folder(spark, data_dir).orders
    folder = new_work_folder(spark, "streamed_orders")
    catch_up(
        maintain_orders(
            _read_input_stream(spark, data_dir, REFRESH_FEED), base_orders, folder
        )
    )
    changed_keys = read_retained_changes(spark, folder).select("orderkey").distinct()
    state = (
        F.when(F.col("o_orderkey").isNull(), "absent")
        .when(F.col("source_record").isNull(), "original")
        .otherwise("inserted")
    )
    return changed_keys.join(
        read_current_orders(base_orders, folder),
        equi_join_condition(orderkey="o_orderkey"),
        "left",
    ).select(
        "orderkey", state.alias("state"), "source_record", "o_custkey", "o_totalprice"
    )


def stream_order_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the feed's new orders to their line items and report which are still unmatched."""
    folder = new_work_folder(spark, "streamed_assembly")
    catch_up(
        maintain_assembly(_read_input_stream(spark, data_dir, REFRESH_FEED), folder)
    )
    return read_current_assembly(spark, folder)
