"""Partition, bucket and sort tables as a substitute for secondary indexes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import exact_sum
from orderhouse.schema import (
    CUSTOMER,
    LINEITEM,
    ORDERS,
    PARTSUPP,
    SUPPLIER,
    TABLES,
    YEAR_PARTITIONS,
    Table,
)
from orderhouse.sources.database import Database
from orderhouse.storage.snapshots import Layout
from orderhouse.warehouse import Warehouse

LINES_PER_BUCKET = 20_000_000
MIN_BUCKETS = 4

# Unpartitioned tables are sorted by these columns, if any, and then by their primary key.
LEADING_SORT_COLUMNS = {SUPPLIER: ("s_nationkey",), CUSTOMER: ("c_nationkey",)}
# The column summed as a control total to validate a rewritten table.
CONTROL_AMOUNT_COLUMNS = {
    SUPPLIER: "s_acctbal",
    PARTSUPP: "ps_supplycost",
    CUSTOMER: "c_acctbal",
    ORDERS: "o_totalprice",
    LINEITEM: "l_extendedprice",
}


def cluster(
    wh: Warehouse,
    database: Database,
    tables: tuple[Table, ...] = TABLES,
    buckets: int | None = None,
) -> Warehouse:
    """Rewrite tables into `database` for date-range scans and key lookups, with rows unchanged.

    Orders and line items are partitioned by year for partition pruning, and bucketed identically
    on the order key so that they join without a shuffle. The other tables are sorted, so that
    Parquet statistics narrow a lookup down to a few row groups.
    """
    if buckets is None:
        buckets = max(MIN_BUCKETS, math.ceil(wh.lineitem.count() / LINES_PER_BUCKET))

    def prepare_for_write(table: Table) -> DataFrame:
        if table in YEAR_PARTITIONS:
            year_column, date_column = YEAR_PARTITIONS[table]
            return wh[table].withColumn(year_column, F.year(date_column))
        # Using the partition ID as a tiebreaker lets a skewed key be split across tasks.
        sort_keys = (
            *LEADING_SORT_COLUMNS.get(table, ()),
            *table.key,
            F.spark_partition_id(),
        )
        return wh[table].orderBy(*sort_keys)

    layouts = {
        table: Layout(buckets, table.key[:1], table.key, [year_column])
        for table, (year_column, _) in YEAR_PARTITIONS.items()
    }
    snapshot = database.save(
        {table: prepare_for_write(table) for table in tables}, layouts
    )
    return wh.replacing({table: snapshot[table.name] for table in tables})


def compute_control_totals(df: DataFrame, table: Table) -> DataFrame:
    """Compute the row count, key range and total amount, per year for year-partitioned tables."""
    key = table.key[0]
    aggregates = (
        F.count("*").alias("row_count"),
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
        exact_sum(CONTROL_AMOUNT_COLUMNS[table], 2).alias("amount"),
    )
    if table in YEAR_PARTITIONS:
        summary = df.groupBy(F.year(YEAR_PARTITIONS[table][1]).alias("data_year")).agg(
            *aggregates
        )
    else:
        summary = df.agg(F.lit(None).cast("int").alias("data_year"), *aggregates)
    return summary.select(F.lit(table.name).alias("table_name"), "*")
