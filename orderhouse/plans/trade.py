"""Queries about revenue and profit by nation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import exact_sum, revenue, share
from orderhouse.operators.joins import (
    join_preaggregated,
    join_salted,
    equi_join_condition,
    regroup,
)
from orderhouse.plans.selections import (
    filter_customers_by_nation,
    join_lines_to_parts,
    filter_nations_by_name,
    filter_nations_by_region,
    join_partsupp_to_parts,
    join_orders_to_customers,
    filter_parts,
    filter_suppliers_by_nation,
)
from orderhouse.schema import LINEITEM, ORDERS
from orderhouse.warehouse import Warehouse


def local_supplier_volume(
    wh: Warehouse, *, region: str = "CORVASSE", start: date = date(1994, 1, 1)
) -> DataFrame:
    """Compute a year's revenue per nation in a region, where customer and supplier nation match."""
    nations = filter_nations_by_region(wh, region)
    period_orders = wh.in_period(ORDERS, start, 12)
    orders = join_orders_to_customers(
        wh, period_orders, filter_customers_by_nation(wh, nations), "c_nationkey"
    )
    supplier_lines = _join_suppliers(
        wh, wh.lineitem, filter_suppliers_by_nation(wh, nations)
    )
    return (
        _join_orders(wh, supplier_lines, orders.select("o_orderkey", "c_nationkey"))
        .filter("c_nationkey = s_nationkey")
        .join(wh.nation, equi_join_condition(s_nationkey="n_nationkey"))
        .groupBy("n_name")
        .agg(exact_sum(revenue(), 4).alias("revenue"))
        .orderBy(F.desc("revenue"), "n_name")
    )


def volume_shipping(
    wh: Warehouse,
    *,
    nation: str = "GORVANTH",
    partner: str = "HESPAVON",
    start: date = date(1995, 1, 1),
) -> DataFrame:
    """Compute the yearly value of goods shipped each way between two nations over two years.

    Domestic sales are excluded, so the result is empty if `nation` equals `partner`.
    """
    nations = filter_nations_by_name(wh, nation, partner)
    nation_names = nations.select("n_nationkey", "n_name")
    lines = wh.in_period(LINEITEM, start, 24)
    supplier_lines = _join_suppliers(wh, lines, filter_suppliers_by_nation(wh, nations))
    order_lines = _join_orders(
        wh, supplier_lines, wh.orders.select("o_orderkey", "o_custkey")
    )
    sales = join_preaggregated(
        order_lines.withColumn("l_year", F.year("l_shipdate")),
        filter_customers_by_nation(wh, nations).select("c_custkey", "c_nationkey"),
        equi_join_condition(o_custkey="c_custkey"),
        ["o_custkey", "s_nationkey", "l_year"],
        amount=revenue(),
    )
    return (
        sales.join(nation_names.toDF("s_nationkey", "supp_nation"), "s_nationkey")
        .join(nation_names.toDF("c_nationkey", "cust_nation"), "c_nationkey")
        .filter(F.col("cust_nation") != F.col("supp_nation"))
        .groupBy("supp_nation", "cust_nation", "l_year")
        .agg(exact_sum("amount", 4).alias("revenue"))
        .orderBy("supp_nation", "cust_nation", "l_year")
    )


def market_share(
    wh: Warehouse,
    *,
    nation: str = "CALVETH",
    region: str = "BELMORRA",
    part_type: str = "ECONOMY ANODIZED STEEL",
    start: date = date(1995, 1, 1),
) -> DataFrame:
    """Compute a supplier nation's yearly market share for a region and part type over two years."""
    parts = filter_parts(wh, F.col("p_type") == part_type)
    period_orders = wh.in_period(ORDERS, start, 24)
    orders = join_orders_to_customers(
        wh,
        period_orders,
        filter_customers_by_nation(wh, filter_nations_by_region(wh, region)),
    )
    lines = join_lines_to_parts(wh, wh.lineitem, parts)
    order_lines = _join_orders(wh, lines, orders.select("o_orderkey", "o_orderdate"))
    return (
        _join_suppliers(wh, order_lines, wh.supplier)
        .join(wh.nation, equi_join_condition(s_nationkey="n_nationkey"))
        .groupBy(F.year("o_orderdate").alias("o_year"))
        .agg(share(revenue(), F.col("n_name") == nation).alias("mkt_share"))
        .orderBy("o_year")
    )


def product_profit(wh: Warehouse, *, colour: str = "green") -> DataFrame:
    """Compute profit on parts of the given colour, by supplier nation and order year.

    A line item counts once for each matching partsupp row. Both sides are pre-aggregated by part
    and supplier before the join, which reduces hot keys to a few rows and prevents a many-to-many
    fan-out from duplicate join keys.
    """
    parts = filter_parts(wh, F.col("p_name").contains(colour))
    has_profit_inputs = F.expr(
        "l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND l_quantity IS NOT NULL"
    )
    lines = join_lines_to_parts(wh, wh.lineitem, parts)
    sales = (
        _join_orders(wh, lines, wh.orders.select("o_orderkey", "o_orderdate"))
        .groupBy("l_partkey", "l_suppkey", F.year("o_orderdate").alias("o_year"))
        .agg(
            F.sum(F.when(has_profit_inputs, revenue())).alias("revenue"),
            F.sum(F.when(has_profit_inputs, F.col("l_quantity"))).alias("quantity"),
        )
    )
    supply_costs = regroup(
        join_partsupp_to_parts(wh, parts),
        ["ps_partkey", "ps_suppkey"],
        F.count("ps_supplycost").alias("offers"),
        F.sum("ps_supplycost").alias("cost"),
    )
    return (
        sales.join(
            supply_costs,
            equi_join_condition(l_partkey="ps_partkey", l_suppkey="ps_suppkey"),
        )
        .join(wh.supplier, equi_join_condition(l_suppkey="s_suppkey"))
        .join(wh.nation, equi_join_condition(s_nationkey="n_nationkey"))
        .groupBy(F.col("n_name").alias("nation"), "o_year")
        .agg(
            exact_sum(F.expr("revenue * offers - cost * quantity"), 4).alias(
                "sum_profit"
            )
        )
        .orderBy("nation", F.desc("o_year"))
    )


def _join_orders(wh: Warehouse, lines: DataFrame, orders: DataFrame) -> DataFrame:
    return join_salted(
        lines, orders, "l_orderkey", "o_orderkey", source=wh.hot_keys(LINEITEM)
    )


def _join_suppliers(wh: Warehouse, lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    supplier_nations = suppliers.select("s_suppkey", "s_nationkey")
    return join_salted(
        lines, supplier_nations, "l_suppkey", "s_suppkey", source=wh.hot_keys(LINEITEM)
    )
