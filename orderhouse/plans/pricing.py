"""Queries about prices, discounts and promotions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import (
    CENT,
    charge,
    exact_sum,
    ratio,
    revenue,
    share,
)
from orderhouse.functions.dates import date_literal
from orderhouse.operators.joins import join_preaggregated, equi_join_condition, regroup
from orderhouse.plans.selections import join_lines_to_parts, filter_parts
from orderhouse.schema import LINEITEM
from orderhouse.warehouse import Warehouse

LAST_SHIP_DATE = date(1998, 12, 1)
YEARS_OF_DATA = 7
PRICING_GROUP = ("l_returnflag", "l_linestatus")

# (containers, maximum size) for the small, medium and large product classes.
PRODUCT_CLASSES = (
    (("SM CASE", "SM BOX", "SM PACK", "SM PKG"), 5),
    (("MED BAG", "MED BOX", "MED PKG", "MED PACK"), 10),
    (("LG CASE", "LG BOX", "LG PACK", "LG PKG"), 15),
)
QUANTITY_SPAN = 10
# The query is defined with 'AIR REG', although the ship mode in the data is spelled 'REG AIR'.
AIR_MODES = ("AIR", "AIR REG")


def shipped_by_cutoff(days_back: int = 90) -> Column:
    """Return a predicate for lines shipped at least `days_back` days before `LAST_SHIP_DATE`."""
    return F.col("l_shipdate") <= date_literal(
        LAST_SHIP_DATE - timedelta(days=days_back)
    )


def pricing_summary(wh: Warehouse, *, days_back: int = 90) -> DataFrame:
    """Compute totals and averages of shipped line items by return flag and line status.

    Prices are pre-aggregated by discount and tax rate. There are about a hundred such pairs, so
    the high-precision decimal multiplications run once per pair instead of once per line item.
    """
    totals_by_rate = (
        wh.lineitem.filter(shipped_by_cutoff(days_back))
        .groupBy(*PRICING_GROUP, "l_discount", "l_tax")
        .agg(
            F.sum("l_quantity").alias("l_quantity"),
            F.sum("l_extendedprice").alias("l_extendedprice"),
            F.count("l_quantity").alias("quantities"),
            F.count("l_extendedprice").alias("prices"),
            F.count("*").alias("lines"),
        )
    )
    discount = F.col("l_discount")
    line_count = F.col("lines")
    discount_count = F.when(discount.isNotNull(), line_count)
    return (
        totals_by_rate.groupBy(*PRICING_GROUP)
        .agg(
            exact_sum("l_quantity", 2).alias("sum_qty"),
            exact_sum("l_extendedprice", 2).alias("sum_base_price"),
            exact_sum(revenue(), 4).alias("sum_disc_price"),
            exact_sum(charge(), 6).alias("sum_charge"),
            ratio(F.sum("l_quantity"), F.sum("quantities")).alias("avg_qty"),
            ratio(F.sum("l_extendedprice"), F.sum("prices")).alias("avg_price"),
            ratio(F.sum(discount * line_count), F.sum(discount_count)).alias(
                "avg_disc"
            ),
            F.sum(line_count).alias("count_order"),
        )
        .orderBy(*PRICING_GROUP)
    )


def forecast_revenue(
    wh: Warehouse,
    *,
    start: date = date(1994, 1, 1),
    discount: Decimal = Decimal("0.06"),
    quantity: int = 24,
) -> DataFrame:
    """Compute a year's revenue gain from removing discounts near `discount` on small quantities."""
    lines = wh.in_period(LINEITEM, start, 12)
    return lines.filter(
        F.col("l_discount").between(discount - CENT, discount + CENT)
        & (F.col("l_quantity") < quantity)
    ).agg(exact_sum(F.col("l_extendedprice") * F.col("l_discount"), 4).alias("revenue"))


def promotion_effect(wh: Warehouse, *, start: date = date(1995, 9, 1)) -> DataFrame:
    """Compute the percentage of a month's revenue that came from promotional parts."""
    parts = wh.part.select(
        "p_partkey", F.col("p_type").startswith("PROMO").alias("promoted")
    )
    lines = wh.in_period(LINEITEM, start, 1)
    sales = join_preaggregated(
        lines,
        parts,
        equi_join_condition(l_partkey="p_partkey"),
        ["l_partkey"],
        amount=revenue(),
    )
    return sales.agg(
        (100 * share(F.col("amount"), F.col("promoted"))).alias("promo_revenue")
    )


def small_quantity_revenue(
    wh: Warehouse, *, brand: str = "Brand#23", container: str = "MED BOX"
) -> DataFrame:
    """Compute average yearly revenue from line items below 20% of their part's mean quantity.

    Line items are scanned once and aggregated into a quantity histogram per part. Each window
    partition has one row per distinct quantity, regardless of how often the part was sold.
    """
    parts = filter_parts(
        wh, (F.col("p_brand") == brand) & (F.col("p_container") == container)
    )
    part_lines = join_lines_to_parts(
        wh, wh.lineitem.filter(F.col("l_quantity").isNotNull()), parts
    )
    histogram = regroup(
        part_lines,
        ["l_partkey", "l_quantity"],
        F.count("*").alias("lines"),
        F.sum("l_extendedprice").alias("price"),
    )
    part_window = Window.partitionBy("l_partkey")
    quantity = F.col("l_quantity")
    line_count = F.col("lines")
    is_small = 5 * quantity * F.sum(line_count).over(part_window) < F.sum(
        quantity * line_count
    ).over(part_window)
    return (
        histogram.withColumn("is_small", is_small)
        .filter("is_small")
        .agg(ratio(F.sum("price"), F.lit(YEARS_OF_DATA)).alias("avg_yearly"))
    )


def discounted_revenue(
    wh: Warehouse,
    *,
    brands: Sequence[str] = ("Brand#12", "Brand#23", "Brand#34"),
    quantities: Sequence[int] = (1, 10, 20),
) -> DataFrame:
    """Compute revenue from three product classes shipped by air and delivered in person.

    Each class has its own brand and minimum quantity, and matches quantities from that minimum
    to `QUANTITY_SPAN` above it, inclusive.
    """
    if not len(brands) == len(quantities) == len(PRODUCT_CLASSES):
        raise ValueError(
            "give one brand and one quantity for each of the three product classes"
        )
    class_conditions = [
        (F.col("p_brand") == brand)
        & F.col("p_container").isin(*containers)
        & F.col("p_size").between(1, max_size)
        for brand, (containers, max_size) in zip(brands, PRODUCT_CLASSES)
    ]
    min_quantity = F.coalesce(*map(F.when, class_conditions, quantities)).alias(
        "fewest"
    )
    parts = filter_parts(wh, reduce(or_, class_conditions), min_quantity)
    quantity = F.col("l_quantity")
    air_shipped_lines = (
        wh.lineitem.filter(F.col("l_shipmode").isin(*AIR_MODES))
        .filter(F.col("l_shipinstruct") == "DELIVER IN PERSON")
        .filter(quantity.between(min(quantities), max(quantities) + QUANTITY_SPAN))
    )
    return (
        join_lines_to_parts(wh, air_shipped_lines, parts)
        .filter(quantity.between(F.col("fewest"), F.col("fewest") + QUANTITY_SPAN))
        .agg(exact_sum(revenue(), 4).alias("revenue"))
    )
