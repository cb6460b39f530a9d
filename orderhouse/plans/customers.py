"""Customer queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import exact_sum, revenue
from orderhouse.functions.text import contains_in_order
from orderhouse.operators.joins import join_preaggregated, equi_join_condition
from orderhouse.operators.sizing import materialize_for_join
from orderhouse.schema import ORDERS
from orderhouse.warehouse import Warehouse


def get_returned_revenue(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Compute revenue from returned line items as `amount`, with the order's customer and date."""
    return join_preaggregated(
        wh.lineitem.filter(F.col("l_returnflag") == "R"),
        orders.select("o_orderkey", "o_custkey", "o_orderdate"),
        equi_join_condition(l_orderkey="o_orderkey"),
        ["l_orderkey"],
        amount=revenue(),
    )


def returned_items(
    wh: Warehouse, *, start: date = date(1993, 10, 1), top: int = 20
) -> DataFrame:
    """Return the top customers by revenue lost to returns on a quarter's orders."""
    lost_revenue = (
        get_returned_revenue(wh, wh.in_period(ORDERS, start, 3))
        .groupBy("o_custkey")
        .agg(exact_sum("amount", 4).alias("revenue"))
    )
    contact_cols = ("n_name", "c_address", "c_phone", "c_comment")
    return (
        lost_revenue.join(wh.customer, equi_join_condition(o_custkey="c_custkey"))
        .join(wh.nation, equi_join_condition(c_nationkey="n_nationkey"))
        .select("c_custkey", "c_name", "revenue", "c_acctbal", *contact_cols)
        .orderBy(F.desc("revenue"), "c_custkey")
        .limit(top)
    )


def customer_distribution(
    wh: Warehouse, *, first_word: str = "special", second_word: str = "requests"
) -> DataFrame:
    """Count customers by their number of orders, including customers with none.

    Excludes orders whose comment contains `first_word` followed at any point by `second_word`.
    """
    order_counts = (
        wh.orders.filter(
            ~contains_in_order(F.col("o_comment"), first_word, second_word)
        )
        .groupBy("o_custkey")
        .count()
    )
    return (
        wh.customer.join(
            order_counts, equi_join_condition(c_custkey="o_custkey"), "left"
        )
        .groupBy(F.coalesce("count", F.lit(0)).alias("c_count"))
        .agg(F.count("*").alias("custdist"))
        .orderBy(F.desc("custdist"), F.desc("c_count"))
    )


def large_volume_customer(
    wh: Warehouse, *, quantity: int = 300, top: int = 100
) -> DataFrame:
    """Return the highest-value orders with total quantity above `quantity`, and their customers."""
    large_orders = (
        wh.lineitem.groupBy("l_orderkey")
        .agg(exact_sum("l_quantity", 2).alias("sum_qty"))
        .filter(F.col("sum_qty") > quantity)
    )
    return (
        materialize_for_join(large_orders, "large_orders")
        .join(wh.orders, equi_join_condition(l_orderkey="o_orderkey"))
        .join(wh.customer, equi_join_condition(o_custkey="c_custkey"))
        .select(
            "c_name",
            "c_custkey",
            "o_orderkey",
            "o_orderdate",
            "o_totalprice",
            "sum_qty",
        )
        .orderBy(F.desc("o_totalprice"), "o_orderdate", "o_orderkey")
        .limit(top)
    )


def sales_opportunity(
    wh: Warehouse, *, codes: Sequence[str] = ("13", "31", "23", "29", "30", "18", "17")
) -> DataFrame:
    """Summarize customers with no orders and an above-average balance, by phone country code.

    The average covers positive balances only. To keep the comparison exact, the balance is
    multiplied by the count instead of dividing the total.
    """
    balance = F.col("c_acctbal")
    customers = wh.customer.withColumn(
        "cntrycode", F.substring("c_phone", 1, 2)
    ).filter(F.col("cntrycode").isin(list(codes)))
    positive_balance_stats = (
        customers.filter(balance > 0)
        .agg(F.struct(F.sum(balance).alias("total"), F.count("*").alias("customers")))
        .scalar()
    )
    customers_with_orders = wh.orders.select("o_custkey").distinct()
    return (
        customers.filter(
            balance * positive_balance_stats["customers"]
            > positive_balance_stats["total"]
        )
        .join(
            customers_with_orders,
            equi_join_condition(c_custkey="o_custkey"),
            "left_anti",
        )
        .groupBy("cntrycode")
        .agg(F.count("*").alias("numcust"), exact_sum(balance, 2).alias("totacctbal"))
        .orderBy("cntrycode")
    )
