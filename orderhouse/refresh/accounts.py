"""Reconciliation reports for a refresh, per refresh set and per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import exact_sum, sum_or_zero
from orderhouse.operators.frames import union_all
from orderhouse.operators.joins import mark_present, regroup
from orderhouse.refresh.feed import INSERT_KINDS, get_deletes
from orderhouse.schema import LINEITEM, ORDERS, Table
from orderhouse.storage.snapshots import Snapshot
from orderhouse.warehouse import Warehouse

AMOUNT_COLUMNS = {ORDERS: "o_totalprice", LINEITEM: "l_extendedprice"}


def account_for_inserts(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Summarize insert outcomes by refresh set and kind, ignoring the feed's deletes."""
    return union_all(_reconcile_table(wh[table], table, feed) for table in INSERT_KINDS)


def _reconcile_table(stored: DataFrame, table: Table, feed: DataFrame) -> DataFrame:
    """Summarize insert outcomes for one table.

    Records are pre-aggregated by set and key, so each key's window partition has one row per set.
    """
    inserts = feed.filter(F.col("kind") == INSERT_KINDS[table]).withColumnRenamed(
        "orderkey", table.key[0]
    )
    counts_by_set_and_key = (
        mark_present(inserts, stored, table.key, "is_stored")
        .groupBy("set_no", "kind", *table.key, "is_stored")
        .agg(
            F.count("*").alias("records"),
            F.min_by(AMOUNT_COLUMNS[table], "record_id").alias("amount"),
        )
    )
    is_valid = F.col(table.key[-1]).isNotNull()
    is_stored = F.col("is_stored")
    is_new = is_valid & ~is_stored
    is_inserted = F.col("wins")
    is_first_set = F.col("set_no") == F.min("set_no").over(
        Window.partitionBy(*table.key)
    )

    def count_records_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("records")))

    return (
        counts_by_set_and_key.withColumn("wins", is_new & is_first_set)
        .groupBy("set_no", "kind")
        .agg(
            F.count_if(is_inserted).alias("inserted"),
            count_records_where(is_stored).alias("stored_already"),
            (count_records_where(is_new) - F.count_if(is_inserted)).alias("repeated"),
            count_records_where(~is_valid).alias("rejected"),
            exact_sum(F.when(is_inserted, F.col("amount")), 2).alias("amount"),
        )
        .withColumn("rows_after", _row_count(stored) + _running_total("inserted"))
    )


def account_for_deletes(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Summarize delete outcomes by refresh set, ignoring the feed's inserts.

    A key that appears in several sets is deleted in the first. Each key's window partition has
    one row per set.
    """
    deletes = get_deletes(feed)
    stored_keys = union_all(
        wh[table]
        .select(table.key[0], F.lit(table == ORDERS))
        .toDF("orderkey", "is_order")
        for table in INSERT_KINDS
    )
    matched_counts = regroup(
        stored_keys.join(regroup(deletes, ["orderkey"]), "orderkey", "left_semi"),
        ["orderkey"],
        F.count_if(F.col("is_order")).alias("orders"),
        F.count_if(~F.col("is_order")).alias("lines"),
    )
    is_first_set = F.col("set_no") == F.min("set_no").over(
        Window.partitionBy("orderkey")
    )
    removes_rows = F.col("removes")
    return (
        deletes.distinct()
        .join(matched_counts, "orderkey", "left")
        .withColumn("removes", is_first_set & F.col("orders").isNotNull())
        .groupBy("set_no", "kind")
        .agg(
            F.count("*").alias("delete_keys"),
            sum_or_zero(F.when(removes_rows, F.col("orders"))).alias("orders_removed"),
            sum_or_zero(F.when(removes_rows, F.col("lines"))).alias("lines_removed"),
            F.count_if(~removes_rows).alias("absent_keys"),
        )
        .withColumns(
            {
                "orders_left": _row_count(wh.orders) - _running_total("orders_removed"),
                "lines_left": _row_count(wh.lineitem) - _running_total("lines_removed"),
            }
        )
        .drop("kind")
    )


def summarize_orders(snapshot: Snapshot) -> DataFrame:
    """Return one summary row per order key present in either table of a refreshed snapshot."""
    orders = snapshot[ORDERS.name].select(
        F.col("o_orderkey").alias("orderkey"),
        F.lit(True).alias("has_order"),
        "o_totalprice",
        "source_set",
    )
    line_totals = (
        snapshot[LINEITEM.name]
        .groupBy(F.col("l_orderkey").alias("orderkey"))
        .agg(
            F.count("*").alias("line_count"),
            exact_sum("l_quantity", 2).alias("sum_qty"),
        )
    )
    return orders.join(line_totals, "orderkey", "full").fillna(
        {"has_order": False, "line_count": 0}
    )


def _running_total(column: str) -> Column:
    """Return the running total of `column` per kind. Expects one row per set and kind."""
    return F.sum(column).over(Window.partitionBy("kind").orderBy("set_no"))


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()
