"""Fulfilment queries for unshipped and late orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import exact_sum, revenue, sum_or_zero
from orderhouse.functions.dates import in_period
from orderhouse.operators.joins import join_preaggregated, equi_join_condition
from orderhouse.plans.selections import (
    filter_nations_by_name,
    join_orders_to_customers,
    filter_suppliers_by_nation,
)
from orderhouse.schema import LINEITEM, ORDERS
from orderhouse.warehouse import Warehouse

HIGH_PRIORITIES = ("1-URGENT", "2-HIGH")


def is_late() -> Column:
    """Return a predicate for line items received after their commit date."""
    return F.col("l_receiptdate") > F.col("l_commitdate")


def shipping_priority_ordering() -> list[Column]:
    """Return the sort order for unshipped orders. The order key breaks ties deterministically."""
    return [F.desc("revenue"), F.asc("o_orderdate"), F.asc("l_orderkey")]


def shipping_priority(
    wh: Warehouse,
    *,
    segment: str = "BUILDING",
    day: date = date(1995, 3, 15),
    top: int = 10,
) -> DataFrame:
    """Return a market segment's top orders by unshipped revenue as of `day`."""
    customers = wh.customer.filter(F.col("c_mktsegment") == segment)
    prior_orders = wh.dated(ORDERS, last=day - timedelta(days=1))
    orders = join_orders_to_customers(wh, prior_orders, customers)
    unshipped = join_preaggregated(
        wh.dated(LINEITEM, first=day + timedelta(days=1)),
        orders.select("o_orderkey", "o_orderdate", "o_shippriority"),
        equi_join_condition(l_orderkey="o_orderkey"),
        ["l_orderkey"],
        amount=revenue(),
    )
    return (
        unshipped.groupBy("l_orderkey", "o_orderdate", "o_shippriority")
        .agg(exact_sum("amount", 4).alias("revenue"))
        .select("l_orderkey", "revenue", "o_orderdate", "o_shippriority")
        .orderBy(*shipping_priority_ordering())
        .limit(top)
    )


def order_priority(wh: Warehouse, *, start: date = date(1993, 7, 1)) -> DataFrame:
    """Count a quarter's orders with at least one late line item, by priority."""
    orders = wh.in_period(ORDERS, start, 3)
    late_orders = join_preaggregated(
        wh.lineitem.filter(is_late()),
        orders.select("o_orderkey", "o_orderpriority"),
        equi_join_condition(l_orderkey="o_orderkey"),
        ["l_orderkey"],
        late_lines=F.lit(1),
    )
    return (
        late_orders.select("l_orderkey", "o_orderpriority")
        .distinct()
        .groupBy("o_orderpriority")
        .agg(F.count("*").alias("order_count"))
        .orderBy("o_orderpriority")
    )


def shipping_modes(
    wh: Warehouse,
    *,
    modes: Sequence[str] = ("MAIL", "SHIP"),
    start: date = date(1994, 1, 1),
) -> DataFrame:
    """Count a year's line items shipped on time but received late, by ship mode and order priority.

    A null priority counts as neither high nor low.
    """
    line_items = wh.lineitem.filter(
        F.col("l_shipmode").isin(list(modes))
        & in_period("l_receiptdate", start, 12)
        & (F.col("l_shipdate") < F.col("l_commitdate"))
        & is_late()
    )
    orders = wh.orders.select(
        "o_orderkey", F.col("o_orderpriority").isin(*HIGH_PRIORITIES).alias("is_high")
    )
    group_by = ["l_orderkey", "l_shipmode"]
    is_high_priority = F.col("is_high")
    return (
        join_preaggregated(
            line_items,
            orders,
            equi_join_condition(l_orderkey="o_orderkey"),
            group_by,
            lines=F.lit(1),
        )
        .groupBy("l_shipmode")
        .agg(
            sum_or_zero(F.when(is_high_priority, F.col("lines"))).alias(
                "high_line_count"
            ),
            sum_or_zero(F.when(~is_high_priority, F.col("lines"))).alias(
                "low_line_count"
            ),
        )
        .orderBy("l_shipmode")
    )


def find_orders_with_sole_late_supplier(wh: Warehouse) -> DataFrame:
    """Find completed multi-supplier orders with one `late_supplier`, and count its `late_lines`.

    A single aggregation over the line items replaces two self-joins. An order has multiple
    suppliers if its min and max supplier keys differ, and exactly one late supplier if its min and
    max late supplier keys are equal.
    """
    late_supplier = F.when(is_late(), F.col("l_suppkey"))
    return (
        wh.lineitem.groupBy("l_orderkey")
        .agg(
            (F.min("l_suppkey") != F.max("l_suppkey")).alias("several_suppliers"),
            (F.min(late_supplier) == F.max(late_supplier)).alias("one_was_late"),
            F.min(late_supplier).alias("late_supplier"),
            F.count(late_supplier).alias("late_lines"),
        )
        .filter("several_suppliers AND one_was_late")
        .join(
            wh.orders.filter(F.col("o_orderstatus") == "F"),
            equi_join_condition(l_orderkey="o_orderkey"),
        )
    )


def get_supplier_late_lines(wh: Warehouse, suppliers: DataFrame) -> DataFrame:
    """Return `late_lines` for orders with a sole late supplier, with its name and nation."""
    return join_preaggregated(
        find_orders_with_sole_late_supplier(wh),
        suppliers.select("s_suppkey", "s_name", "s_nationkey"),
        equi_join_condition(late_supplier="s_suppkey"),
        ["late_supplier"],
        late_lines=F.col("late_lines"),
    )


def waiting_suppliers(
    wh: Warehouse, *, nation: str = "UPPER VELDRA", top: int = 100
) -> DataFrame:
    """Rank a nation's suppliers by late line items on completed orders that only they delayed."""
    return (
        get_supplier_late_lines(
            wh, filter_suppliers_by_nation(wh, filter_nations_by_name(wh, nation))
        )
        .groupBy("s_name")
        .agg(F.sum("late_lines").alias("numwait"))
        .orderBy(F.desc("numwait"), "s_name")
        .limit(top)
    )
