"""Validate orders and line items against the business rules that generated data satisfies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import CENT, truncate_to_cents, exact_sum, revenue
from orderhouse.functions.dates import date_literal
from orderhouse.generation.orders import order_status
from orderhouse.generation.standard_values import CURRENT_DAY, LINE_RANGES
from orderhouse.operators.frames import aggregate_to_rows
from orderhouse.operators.joins import join_salted, equi_join_condition
from orderhouse.schema import LINEITEM
from orderhouse.warehouse import Warehouse


def line_rules() -> dict[str, Column]:
    """Return a predicate per rule for line items joined to their order and part.

    A predicate evaluates to null when a required value is missing.
    """

    def is_valid_rate(column: str) -> Column:
        return F.col(column).between(*(bound * CENT for bound in LINE_RANGES[column]))

    def is_valid_date_offset(column: str, start_column: str) -> Column:
        return F.datediff(column, start_column).between(*LINE_RANGES[column])

    def branch_on_date(column: str, if_past: Column, if_future: Column) -> Column:
        is_past = F.col(column) <= date_literal(CURRENT_DAY)
        return F.when(is_past, if_past).when(~is_past, if_future)

    quantity = F.col("l_quantity")
    status = F.col("l_linestatus")
    flag = F.col("l_returnflag")
    return {
        "quantity": quantity.between(*LINE_RANGES["l_quantity"])
        & (quantity == quantity.cast("decimal(15,0)")),
        "discount": is_valid_rate("l_discount"),
        "tax": is_valid_rate("l_tax"),
        "price": F.col("l_extendedprice") == quantity * F.col("p_retailprice"),
        "ship_date": is_valid_date_offset("l_shipdate", "o_orderdate"),
        "commit_date": is_valid_date_offset("l_commitdate", "o_orderdate"),
        "receipt_date": is_valid_date_offset("l_receiptdate", "l_shipdate"),
        "line_status": branch_on_date("l_shipdate", status == "F", status == "O"),
        "return_flag": branch_on_date(
            "l_receiptdate", flag.isin("R", "A"), flag == "N"
        ),
    }


def audit_line_rules(wh: Warehouse) -> DataFrame:
    """Count the line items that pass, fail or cannot be evaluated for each rule."""
    rules = line_rules()
    order_dates = wh.orders.select("o_orderkey", "o_orderdate")
    part_prices = wh.part.select("p_partkey", "p_retailprice")
    hot_keys = wh.hot_keys(LINEITEM)
    rule_results = (
        join_salted(
            wh.lineitem, order_dates, "l_orderkey", "o_orderkey", "left", hot_keys
        )
        .transform(join_salted, part_prices, "l_partkey", "p_partkey", "left", hot_keys)
        .select(*(predicate.alias(name) for name, predicate in rules.items()))
    )
    metric_exprs = (
        {
            "rule_name": f"'{name}'",
            "passed": f"count_if({name})",
            "failed": f"count({name}) - count_if({name})",
            "undecided": f"count(*) - count({name})",
        }
        for name in rules
    )
    return aggregate_to_rows(rule_results, metric_exprs)


def audit_order_rollups(wh: Warehouse) -> DataFrame:
    """Return orders whose stored total or status does not match their aggregated line items.

    Duplicate line items count once. Each charge is truncated to cents after the discount and again
    after tax. If any line item has a null charge, the order's expected total is null.
    """
    is_shipped = F.col("l_linestatus").eqNullSafe("F").alias("is_shipped")
    charge = truncate_to_cents(F.col("discounted") * (1 + F.col("l_tax")))
    line_count = F.count("*")
    rollups = (
        wh.lineitem.select(
            *LINEITEM.key, "l_extendedprice", "l_discount", "l_tax", is_shipped
        )
        .distinct()
        .withColumn("discounted", truncate_to_cents(revenue()))
        .withColumn("charge", charge)
        .groupBy("l_orderkey")
        .agg(
            line_count.alias("lines"),
            F.when(F.count("charge") == line_count, exact_sum("charge", 2)).alias(
                "expected_total"
            ),
            order_status(F.count_if("is_shipped"), line_count).alias("expected_status"),
        )
    )

    def columns_match(stored: str, expected: str) -> Column:
        return F.coalesce(F.col(stored) == F.col(expected), F.lit(False))

    return (
        wh.orders.join(rollups, equi_join_condition(o_orderkey="l_orderkey"), "left")
        .select(
            "o_orderkey",
            F.coalesce("lines", F.lit(0)).alias("line_count"),
            "o_totalprice",
            "expected_total",
            "o_orderstatus",
            "expected_status",
            columns_match("o_totalprice", "expected_total").alias("total_ok"),
            columns_match("o_orderstatus", "expected_status").alias("status_ok"),
        )
        .filter("NOT (total_ok AND status_ok)")
    )
