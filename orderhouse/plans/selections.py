"""Helpers for filtering parts, suppliers and customers before joining them to the fact tables.

Nation filters use semi joins. Spark estimates a semi join's size from its left side but an inner
join's from the product of both sides, so only a semi join lets it plan a broadcast of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.operators.joins import join_salted, equi_join_condition
from orderhouse.operators.sizing import materialize_for_join
from orderhouse.schema import LINEITEM, ORDERS, PARTSUPP
from orderhouse.warehouse import Warehouse


def filter_parts(wh: Warehouse, condition: Column, *columns: Column | str) -> DataFrame:
    """Select the key and `columns` of matching parts. The result is broadcast if small enough."""
    return materialize_for_join(
        wh.part.filter(condition).select("p_partkey", *columns), "parts"
    )


def join_lines_to_parts(wh: Warehouse, lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Join `lines` to `parts`, using a semi join if `parts` has only its key column."""
    how = "inner" if len(parts.columns) > 1 else "left_semi"
    return join_salted(
        lines, parts, "l_partkey", "p_partkey", how, wh.hot_keys(LINEITEM)
    )


def join_partsupp_to_parts(wh: Warehouse, parts: DataFrame) -> DataFrame:
    """Join the partsupp table to `parts`, using a semi join if `parts` has only its key column."""
    how = "inner" if len(parts.columns) > 1 else "left_semi"
    return join_salted(
        wh.partsupp, parts, "ps_partkey", "p_partkey", how, wh.hot_keys(PARTSUPP)
    )


def join_partsupp_to_suppliers(
    wh: Warehouse, partsupp: DataFrame, suppliers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `partsupp` to `suppliers` on the supplier key."""
    return join_salted(
        partsupp, suppliers, "ps_suppkey", "s_suppkey", how, wh.hot_keys(PARTSUPP)
    )


def join_orders_to_customers(
    wh: Warehouse, orders: DataFrame, customers: DataFrame, *columns: str
) -> DataFrame:
    """Join `orders` to `customers` to add `columns`, using a semi join if none are given."""
    how = "inner" if columns else "left_semi"
    projected_customers = customers.select("c_custkey", *columns)
    return join_salted(
        orders, projected_customers, "o_custkey", "c_custkey", how, wh.hot_keys(ORDERS)
    )


def filter_nations_by_name(wh: Warehouse, *names: str) -> DataFrame:
    """Return the nations with one of the given names."""
    return wh.nation.filter(F.col("n_name").isin(*names))


def filter_nations_by_region(wh: Warehouse, region: str) -> DataFrame:
    """Return the nations in the given region."""
    regions = wh.region.filter(F.col("r_name") == region)
    return wh.nation.join(
        regions, equi_join_condition(n_regionkey="r_regionkey"), "left_semi"
    )


def filter_suppliers_by_nation(wh: Warehouse, nations: DataFrame) -> DataFrame:
    """Return the suppliers in the given nations."""
    return wh.supplier.join(
        nations, equi_join_condition(s_nationkey="n_nationkey"), "left_semi"
    )


def filter_customers_by_nation(wh: Warehouse, nations: DataFrame) -> DataFrame:
    """Return the customers in the given nations."""
    return wh.customer.join(
        nations, equi_join_condition(c_nationkey="n_nationkey"), "left_semi"
    )


def with_region(wh: Warehouse, df: DataFrame, nation_key: str) -> DataFrame:
    """Add the nation and region columns to `df`, dropping unmatched rows."""
    with_nation = df.join(wh.nation, equi_join_condition(n_nationkey=nation_key))
    return with_nation.join(wh.region, equi_join_condition(n_regionkey="r_regionkey"))
