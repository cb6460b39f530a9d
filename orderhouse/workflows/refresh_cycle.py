"""End-to-end warehouse lifecycle: generate files, load them and apply refresh files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.generation.refresh_sets import write_refresh_sets
from orderhouse.generation.tables import WarehouseGenerator
from orderhouse.refresh.accounts import summarize_orders
from orderhouse.refresh.feed import get_deletes, build_feed_from_files
from orderhouse.refresh.merge import apply_sets
from orderhouse.sources.database import Database
from orderhouse.sources.formats import DELIMITED, WITHOUT_FINAL_PIPE
from orderhouse.sources.lines import read_lines
from orderhouse.sources.refresh_files import import_changes
from orderhouse.workflows.provisioning import provision_through_files


def run_refresh_cycle(
    generator: WarehouseGenerator,
    num_sets: int,
    output_dir: str,
    database_name: str,
    final_pipe: bool = True,
) -> DataFrame:
    """Generate, load and refresh a warehouse via files, and return each order's lineage and totals.

    The refreshed tables are published to `<output_dir>/refreshed`. Each step overwrites or reuses
    its previous output, so rerunning after an interruption produces the same tables.
    """
    spark = generator.spark
    file_format = DELIMITED if final_pipe else WITHOUT_FINAL_PIPE
    database = Database(spark, database_name, f"{output_dir}/loaded")
    provision_through_files(generator, f"{output_dir}/files", database, final_pipe)
    write_refresh_sets(
        generator, f"{output_dir}/sets", range(1, num_sets + 1), file_format=file_format
    )
    change_feed = build_feed_from_files(
        import_changes(read_lines(spark, f"{output_dir}/sets"), f"{output_dir}/changes")
    )
    remaining_orders = summarize_orders(
        apply_sets(database.warehouse(), change_feed, f"{output_dir}/refreshed")
    )
    deleted_orders = get_deletes(change_feed).withColumn("line_count", F.lit(0))
    return remaining_orders.unionByName(
        deleted_orders, allowMissingColumns=True
    ).select(
        F.col("orderkey").alias("o_orderkey"),
        F.col("source_set").alias("inserted_by"),
        F.col("set_no").alias("deleted_by"),
        "line_count",
        "sum_qty",
    )
