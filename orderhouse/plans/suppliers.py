"""Queries about suppliers and their stock."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import exact_sum, revenue
from orderhouse.functions.text import contains_in_order
from orderhouse.operators.groups import filter_best_per_key
from orderhouse.operators.joins import equi_join_condition, regroup
from orderhouse.plans.selections import (
    join_lines_to_parts,
    filter_nations_by_name,
    filter_nations_by_region,
    join_partsupp_to_parts,
    join_partsupp_to_suppliers,
    filter_parts,
    filter_suppliers_by_nation,
)
from orderhouse.schema import LINEITEM
from orderhouse.warehouse import Warehouse


def min_cost_supplier(
    wh: Warehouse,
    *,
    size: int = 15,
    metal: str = "BRASS",
    region: str = "CORVASSE",
    top: int = 100,
) -> DataFrame:
    """Return a region's cheapest suppliers for each part of a size and metal, including ties."""
    parts = filter_parts(
        wh, (F.col("p_size") == size) & F.col("p_type").endswith(metal), "p_mfgr"
    )
    suppliers = filter_suppliers_by_nation(wh, filter_nations_by_region(wh, region))
    partsupp = join_partsupp_to_suppliers(
        wh, join_partsupp_to_parts(wh, parts), suppliers
    )
    contact_columns = ("s_address", "s_phone", "s_comment")
    return (
        filter_best_per_key(partsupp, ["p_partkey"], "ps_supplycost", F.min)
        .join(wh.nation, equi_join_condition(s_nationkey="n_nationkey"))
        .orderBy(F.desc("s_acctbal"), "n_name", "s_name", "p_partkey", "s_suppkey")
        .select(
            "s_acctbal", "s_name", "n_name", "p_partkey", "p_mfgr", *contact_columns
        )
        .limit(top)
    )


def important_stock(
    wh: Warehouse, *, nation: str = "HESPAVON", fraction: Decimal | None = None
) -> DataFrame:
    """Return the parts that each make up more than `fraction` of a nation's stock value.

    By default the fraction is one over the number of suppliers, which keeps the query equally
    selective at every scale factor.
    """
    suppliers = filter_suppliers_by_nation(wh, filter_nations_by_name(wh, nation))
    stock_values = (
        join_partsupp_to_suppliers(wh, wh.partsupp, suppliers, "left_semi")
        .groupBy("ps_partkey")
        .agg(exact_sum(F.col("ps_supplycost") * F.col("ps_availqty"), 2).alias("value"))
    )
    if fraction is None:
        numerator = 1
        denominator = wh.supplier.agg(F.count("*")).scalar()
    else:
        numerator, denominator = fraction.as_integer_ratio()
    total_value = stock_values.agg(F.sum("value")).scalar()
    return stock_values.filter(
        F.col("value") * denominator > total_value * numerator
    ).orderBy(F.desc("value"), "ps_partkey")


def with_supplier(wh: Warehouse, top_suppliers: DataFrame) -> DataFrame:
    """Add supplier columns to `top_suppliers` by `l_suppkey`, dropping unmatched rows.

    Plain equality would push a not-null filter down into the `top_suppliers` scan only. Null-safe
    equality keeps it identical to the scan that computes the maximum total, so Spark reuses it.
    """
    return top_suppliers.join(
        wh.supplier, F.col("l_suppkey").eqNullSafe(F.col("s_suppkey"))
    )


def top_supplier(wh: Warehouse, *, start: date = date(1996, 1, 1)) -> DataFrame:
    """Return the supplier with the highest revenue in a quarter, including ties."""
    totals = (
        wh.in_period(LINEITEM, start, 3)
        .groupBy("l_suppkey")
        .agg(exact_sum(revenue(), 4).alias("total_revenue"))
    )
    top_suppliers = totals.filter(
        F.col("total_revenue") == totals.agg(F.max("total_revenue")).scalar()
    )
    return (
        with_supplier(wh, top_suppliers)
        .select("s_suppkey", "s_name", "s_address", "s_phone", "total_revenue")
        .orderBy("s_suppkey")
    )


def part_supplier_counts(
    wh: Warehouse,
    *,
    other_than_brand: str = "Brand#45",
    other_than_type: str = "MEDIUM POLISHED",
    sizes: Sequence[int] = (49, 14, 23, 45, 19, 3, 36, 9),
) -> DataFrame:
    """Count distinct suppliers without complaints by part brand, type and size."""
    parts = wh.part.filter(
        (F.col("p_brand") != other_than_brand)
        & ~F.col("p_type").startswith(other_than_type)
        & F.col("p_size").isin(list(sizes))
    )
    suppliers_with_complaints = wh.supplier.filter(
        contains_in_order(F.col("s_comment"), "Customer", "Complaints")
    )
    group_columns = ("p_brand", "p_type", "p_size")
    partsupp = join_partsupp_to_parts(wh, parts.select("p_partkey", *group_columns))
    # Avoid an anti join: Spark would push it below the part filter and shuffle all of partsupp.
    return (
        join_partsupp_to_suppliers(
            wh, partsupp, suppliers_with_complaints.select("s_suppkey"), "left"
        )
        .filter(F.col("s_suppkey").isNull())
        .transform(regroup, [*group_columns, "ps_suppkey"])
        .groupBy(*group_columns)
        .agg(F.count("ps_suppkey").alias("supplier_cnt"))
        .orderBy(F.desc("supplier_cnt"), *group_columns)
    )


def part_promotion(
    wh: Warehouse,
    *,
    colour: str = "forest",
    start: date = date(1994, 1, 1),
    nation: str = "HESPAVON",
) -> DataFrame:
    """Return a nation's suppliers with excess stock of a part of the given colour.

    Excess stock is more than half the quantity of the part that the supplier shipped in the year.
    """
    parts = filter_parts(wh, F.col("p_name").startswith(colour))
    lines = wh.in_period(LINEITEM, start, 12)
    shipped_quantities = regroup(
        join_lines_to_parts(wh, lines, parts),
        ["l_partkey", "l_suppkey"],
        F.sum("l_quantity").alias("shipped"),
    )
    stock_levels = regroup(
        join_partsupp_to_parts(wh, parts),
        ["ps_partkey", "ps_suppkey"],
        F.max("ps_availqty").cast("bigint").alias("stock"),
    )
    overstocked_suppliers = (
        stock_levels.join(
            shipped_quantities,
            equi_join_condition(ps_partkey="l_partkey", ps_suppkey="l_suppkey"),
        )
        .filter("2 * stock > shipped")
        .select("ps_suppkey")
        .distinct()
    )
    return (
        filter_suppliers_by_nation(wh, filter_nations_by_name(wh, nation))
        .join(overstocked_suppliers, equi_join_condition(s_suppkey="ps_suppkey"))
        .select("s_name", "s_address")
        .orderBy("s_name", "s_address")
    )
