"""Business queries evaluated for a whole parameter grid in one pass over the line items."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import CENT, exact_sum, revenue, sum_or_zero
from orderhouse.functions.dates import RollingPeriods, date_literal
from orderhouse.functions.literals import complex_literal
from orderhouse.functions.text import contains_in_order
from orderhouse.generation.standard_lists import (
    REMARK_ADJECTIVES,
    REMARK_NOUNS,
    SEGMENTS,
)
from orderhouse.operators.frames import create_literal_df
from orderhouse.operators.groups import top_n_per_key
from orderhouse.operators.joins import join_preaggregated, equi_join_condition
from orderhouse.plans.customers import get_returned_revenue
from orderhouse.plans.fulfilment import (
    get_supplier_late_lines,
    shipping_priority_ordering,
)
from orderhouse.plans.selections import (
    filter_customers_by_nation,
    join_orders_to_customers,
)
from orderhouse.plans.suppliers import with_supplier
from orderhouse.schema import LINEITEM, ORDERS
from orderhouse.warehouse import Warehouse

FORECAST_YEARS = range(1993, 1998)
FORECAST_DISCOUNTS = tuple(cents * CENT for cents in range(2, 10))
FORECAST_QUANTITIES = (24, 25)
SHIPPING_QUARTERS = RollingPeriods(date(1993, 1, 1), count=58)
RETURN_QUARTERS = RollingPeriods(date(1993, 2, 1), count=24)


def forecast_revenue(
    wh: Warehouse,
    *,
    years: Sequence[int] = FORECAST_YEARS,
    discounts: Sequence[Decimal] = FORECAST_DISCOUNTS,
    quantities: Sequence[int] = FORECAST_QUANTITIES,
) -> DataFrame:
    """Compute the revenue forecast for every combination of year, discount and quantity bound.

    Line items are pre-aggregated into disjoint bins by year, discount and the lowest bound above
    their quantity. The parameter grid is then joined to those bins.
    """
    quantity = F.col("l_quantity")
    discount = F.col("l_discount")
    lowest_bound = F.coalesce(
        *(F.when(quantity < bound, bound) for bound in sorted(quantities))
    )
    bin_totals = (
        wh.dated(LINEITEM, date(min(years), 1, 1), date(max(years), 12, 31))
        .filter(discount.between(min(discounts) - CENT, max(discounts) + CENT))
        .filter(quantity < max(quantities))
        .groupBy(
            F.year("l_shipdate").alias("year"), discount, lowest_bound.alias("bound")
        )
        .agg(F.count("*").alias("lines"), F.sum("l_extendedprice").alias("price"))
    )
    grid = create_literal_df(
        wh.spark,
        sorted(set(product(years, discounts, quantities))),
        "ship_year int, discount decimal(15,2), quantity int",
    )
    join_conditions = [
        *equi_join_condition(ship_year="year"),
        F.abs(discount - F.col("discount")) <= CENT,
        F.col("bound") <= F.col("quantity"),
    ]
    return (
        grid.join(bin_totals, join_conditions, "left")
        .groupBy(*grid.columns)
        .agg(
            sum_or_zero("lines").alias("line_count"),
            exact_sum(F.col("price") * discount, 4).alias("revenue"),
        )
    )


def shipping_priority(
    wh: Warehouse,
    *,
    segments: Sequence[str] = SEGMENTS,
    first_day: date = date(1995, 3, 1),
    last_day: date = date(1995, 3, 31),
    top: int = 10,
) -> DataFrame:
    """Return the top unshipped orders by revenue for each segment and day in a date range.

    The tables are joined once. An order's unshipped revenue changes only when a line item ships,
    so it is computed once per interval between shipments. Each window partition has at most one
    row per day of the range.
    """
    range_start = date_literal(first_day)
    range_end = date_literal(last_day)
    customers = wh.customer.filter(F.col("c_mktsegment").isin(list(segments)))
    placed_orders = wh.dated(ORDERS, last=last_day - timedelta(days=1))
    orders = join_orders_to_customers(wh, placed_orders, customers, "c_mktsegment")
    unshipped_lines = wh.dated(LINEITEM, first=first_day + timedelta(days=1))
    unshipped_revenue = join_preaggregated(
        unshipped_lines.withColumn(
            "until", F.least(F.date_sub("l_shipdate", 1), range_end)
        ),
        orders.select("o_orderkey", "o_orderdate", "c_mktsegment"),
        equi_join_condition(l_orderkey="o_orderkey"),
        ["l_orderkey", "until"],
        amount=revenue(),
    )
    intervals = (
        unshipped_revenue.filter("until > o_orderdate")
        .groupBy("c_mktsegment", "l_orderkey", "o_orderdate", "until")
        .agg(F.sum("amount").alias("amount"))
    )
    latest_first_window = Window.partitionBy("l_orderkey").orderBy(F.desc("until"))
    previous_event_date = F.coalesce(
        F.lead("until").over(latest_first_window), "o_orderdate"
    )
    daily_order_revenue = intervals.withColumns(
        {
            "revenue": F.sum("amount").over(latest_first_window),
            "since": F.greatest(F.date_add(previous_event_date, 1), range_start),
        }
    ).withColumn(
        "cutoff", F.explode(F.sequence(F.unix_date("since"), F.unix_date("until")))
    )
    top_orders = top_n_per_key(
        daily_order_revenue,
        ["cutoff", "c_mktsegment"],
        shipping_priority_ordering(),
        top,
        "rank_no",
    )
    cutoff = F.date_from_unix_date("cutoff").alias("cutoff")
    return top_orders.select(
        "c_mktsegment", cutoff, "rank_no", "l_orderkey", "revenue", "o_orderdate"
    )


def top_supplier(
    wh: Warehouse, *, periods: RollingPeriods = SHIPPING_QUARTERS
) -> DataFrame:
    """Return the supplier with the highest revenue in each period, including ties."""
    lines = wh.in_period(LINEITEM, *periods.extent).withColumn("amount", revenue())
    totals = _sum_revenue_per_period(
        lines, "l_suppkey", "l_shipdate", periods, "total_revenue"
    )
    max_entries = totals.groupBy("period").agg(
        F.struct("period", F.max("total_revenue")).alias("entry")
    )
    max_revenue_by_period = max_entries.agg(
        F.map_from_entries(F.collect_list("entry"))
    ).scalar()
    top_suppliers = totals.filter(
        F.col("total_revenue") == max_revenue_by_period[F.col("period")]
    )
    period_start = periods.start_of("period").alias("period_start")
    return with_supplier(wh, top_suppliers).select(
        period_start, "s_suppkey", "s_name", "total_revenue"
    )


def returned_items(
    wh: Warehouse, *, periods: RollingPeriods = RETURN_QUARTERS, top: int = 20
) -> DataFrame:
    """Return the top customers by revenue lost to returns, for orders placed in each period."""
    returned_revenue = get_returned_revenue(wh, wh.in_period(ORDERS, *periods.extent))
    customer_losses = _sum_revenue_per_period(
        returned_revenue, "o_custkey", "o_orderdate", periods, "revenue"
    ).join(
        filter_customers_by_nation(wh, wh.nation),
        equi_join_condition(o_custkey="c_custkey"),
    )
    top_customers = top_n_per_key(
        customer_losses,
        ["period"],
        [F.desc("revenue"), F.asc("c_custkey")],
        top,
        "rank_no",
    )
    period_start = periods.start_of("period").alias("period_start")
    return top_customers.select(
        period_start, "rank_no", "c_custkey", "c_name", "revenue"
    )


def customer_distribution(
    wh: Warehouse,
    *,
    first_words: Sequence[str] = REMARK_ADJECTIVES,
    second_words: Sequence[str] = REMARK_NOUNS,
) -> DataFrame:
    """Compute the orders-per-customer histogram for each word pair used to exclude orders.

    A customer's counts for all pairs are stored in one array, so there is a single shuffle and join.
    """
    word_pairs = sorted(set(product(first_words, second_words)))
    counts = (
        F.count_if(~contains_in_order(F.col("o_comment"), *pair)) for pair in word_pairs
    )
    counts_by_customer = wh.orders.groupBy("o_custkey").agg(
        F.array(*counts).alias("counts")
    )
    counts_or_zeros = F.coalesce(
        "counts", complex_literal([0] * len(word_pairs), "array<bigint>")
    )
    words = complex_literal(word_pairs, "array<array<string>>")[F.col("pair")]
    return (
        wh.customer.join(
            counts_by_customer, equi_join_condition(c_custkey="o_custkey"), "left"
        )
        .select(F.posexplode(counts_or_zeros).alias("pair", "c_count"))
        .groupBy("pair", "c_count")
        .agg(F.count("*").alias("custdist"))
        .select(
            words[0].alias("first_word"),
            words[1].alias("second_word"),
            "c_count",
            "custdist",
        )
    )


def waiting_suppliers(wh: Warehouse, *, top: int = 100) -> DataFrame:
    """Return each nation's suppliers that were most often the only late supplier on an order."""
    late_counts = (
        get_supplier_late_lines(wh, wh.supplier)
        .join(wh.nation, equi_join_condition(s_nationkey="n_nationkey"))
        .groupBy("n_name", "s_name")
        .agg(F.sum("late_lines").alias("numwait"))
    )
    top_suppliers = top_n_per_key(
        late_counts, ["n_name"], [F.desc("numwait"), F.asc("s_name")], top, "rank_no"
    )
    return top_suppliers.select("n_name", "rank_no", "s_name", "numwait")


def _sum_revenue_per_period(
    df: DataFrame,
    key: str,
    date_column: str,
    periods: RollingPeriods,
    output_column: str,
) -> DataFrame:
    """Sum `amount` by key and period, pre-aggregating by month before exploding into periods."""
    return (
        df.groupBy(key, periods.month_of(date_column).alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("period", F.explode(periods.holding("month")))
        .groupBy("period", key)
        .agg(exact_sum("amount", 4).alias(output_column))
    )
