"""Order and line item generation. Day values are offsets from `FIRST_DAY`."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import from_cents, integer_divide
from orderhouse.functions.dates import date_literal
from orderhouse.functions.draws import advance_state
from orderhouse.generation.products import retail_price_cents, supplier_in_slot
from orderhouse.generation.recipe import (
    GenerationConfig,
    draw,
    numbered_name,
    state_before_unit,
)
from orderhouse.generation.standard_values import (
    CURRENT_DAY,
    FIRST_DAY,
    LAST_ORDER_DAY,
    LINE_RANGES,
    MAX_LINES_PER_ORDER,
    OFFERS_PER_PART,
)
from orderhouse.schema import DECIMAL, LINEITEM, ORDERS

CURRENT_DAY_OFFSET = (CURRENT_DAY - FIRST_DAY).days


def order_key(order_no: Column, gap: Column | int = 0) -> Column:
    """Compute a sparse order key. Orders use the first 8 of every 32 keys; refreshes fill the three gaps."""
    return 32 * F.shiftright(order_no, 3) + 8 * gap + order_no.bitwiseAND(7)


def order_status(lines_shipped: Column, line_count: Column) -> Column:
    """Return F if all of an order's line items have shipped, O if none have, and P otherwise."""
    return (
        F.when(lines_shipped == line_count, "F")
        .when(lines_shipped == 0, "O")
        .otherwise("P")
    )


def make_orders(units: DataFrame, recipe: GenerationConfig) -> DataFrame:
    """Generate orders, aggregating total price and status from their line items without a shuffle."""
    headers = _order_headers(units)
    customer_count = recipe.scale.customers
    discounted_cents = integer_divide(
        F.col("cents") * (100 - _draw_line_value("l_discount")), 100
    )
    taxed_cents = integer_divide(
        discounted_cents * (100 + _draw_line_value("l_tax")), 100
    )
    order_totals = (
        _explode_lines(headers, recipe)
        .groupBy(*headers.columns)
        .agg(
            F.sum(taxed_cents).alias("total_cents"),
            F.sum("quantity").alias("quantity"),
            F.count_if(F.col("ship_day") <= CURRENT_DAY_OFFSET).alias("lines_shipped"),
        )
        .withColumn("customer", recipe.key("o_custkey", customer_count))
    )
    customer_key = F.col("customer")
    adjacent_key = F.when(customer_key < customer_count, customer_key + 1).otherwise(
        customer_key - 1
    )
    columns = {
        "o_orderkey": F.col("orderkey"),
        # Customers whose key is a multiple of 3 have no orders.
        "o_custkey": F.when(customer_key % 3 == 0, adjacent_key).otherwise(
            customer_key
        ),
        "o_orderstatus": order_status(F.col("lines_shipped"), F.col("line_count")),
        "o_totalprice": from_cents(F.col("total_cents")),
        "o_orderdate": _as_date(F.col("order_day")),
        "o_orderpriority": recipe.code("o_orderpriority"),
        "o_clerk": numbered_name("Clerk", draw("o_clerk", 1, recipe.scale.clerks)),
        "o_shippriority": F.lit(0),
    }
    return recipe.with_comment(order_totals.withColumns(columns), ORDERS)


def make_lines(units: DataFrame, recipe: GenerationConfig) -> DataFrame:
    """Generate the line items of each order.

    Only received lines draw a return flag, so the RNG state depends on how many earlier lines were
    received. To avoid a window function, each order stores them in a bitmask before the explode.
    """
    headers = _order_headers(units).withColumn("received", _received_lines_mask())
    running_received_count = F.expr(
        "bit_count(received & (shiftleft(2, l_linenumber) - 1))"
    )
    lines = _explode_lines(headers, recipe).withColumn(
        "flag_state",
        advance_state("before_lines", running_received_count, MAX_LINES_PER_ORDER),
    )
    ship_day = F.col("ship_day")
    slot = draw("l_suppkey", 0, OFFERS_PER_PART - 1, "line_state")
    return_flag = F.when(draw("l_returnflag", 1, 2, "flag_state") == 1, "R").otherwise(
        "A"
    )
    columns = {
        "l_orderkey": F.col("orderkey"),
        "l_suppkey": supplier_in_slot(F.col("l_partkey"), slot, recipe.scale),
        "l_quantity": F.col("quantity").cast(DECIMAL),
        "l_extendedprice": from_cents(F.col("cents")),
        "l_discount": from_cents(_draw_line_value("l_discount")),
        "l_tax": from_cents(_draw_line_value("l_tax")),
        "l_returnflag": F.when(
            F.bit_get("received", "l_linenumber") == 1, return_flag
        ).otherwise("N"),
        "l_linestatus": F.when(ship_day <= CURRENT_DAY_OFFSET, "F").otherwise("O"),
        "l_shipdate": _as_date(ship_day),
        "l_commitdate": _as_date(F.col("order_day") + _draw_line_value("l_commitdate")),
        "l_receiptdate": _as_date(ship_day + _draw_line_value("l_receiptdate")),
        "l_shipinstruct": recipe.code("l_shipinstruct", "line_state"),
        "l_shipmode": recipe.code("l_shipmode", "line_state"),
    }
    return recipe.with_comment(lines.withColumns(columns), LINEITEM, "l_linenumber")


def _order_headers(units: DataFrame) -> DataFrame:
    """Add the header columns shared by an order and its line items."""
    has_key = "orderkey" in units.columns
    return units.withColumns(
        {
            "orderkey": F.col("orderkey") if has_key else order_key(F.col("unit_no")),
            "order_day": draw("o_orderdate", 0, (LAST_ORDER_DAY - FIRST_DAY).days),
            "line_count": draw("line_count", 1, MAX_LINES_PER_ORDER).cast("int"),
            "before_lines": state_before_unit(MAX_LINES_PER_ORDER),
        }
    )


def _explode_lines(headers: DataFrame, recipe: GenerationConfig) -> DataFrame:
    """Explode headers into one row per line item, with the columns both orders and lineitem need."""
    return (
        headers.withColumn(
            "l_linenumber", F.explode(F.sequence(F.lit(1), "line_count"))
        )
        .withColumn(
            "line_state",
            advance_state("before_lines", F.col("l_linenumber"), MAX_LINES_PER_ORDER),
        )
        .withColumns(
            {
                "l_partkey": recipe.key("l_partkey", recipe.scale.parts, "line_state"),
                "quantity": _draw_line_value("l_quantity"),
                "ship_day": F.col("order_day") + _draw_line_value("l_shipdate"),
            }
        )
        .withColumn("cents", F.col("quantity") * retail_price_cents("l_partkey"))
    )


def _received_lines_mask() -> Column:
    """Build a bitmask in which bit n is set if line n was received on or before `CURRENT_DAY`."""
    bits = []
    for line_no in range(1, MAX_LINES_PER_ORDER + 1):
        ship_day = F.col("order_day") + _draw_line_value(
            "l_shipdate", "before_lines", line_no
        )
        receipt_day = ship_day + _draw_line_value(
            "l_receiptdate", "before_lines", line_no
        )
        bits.append(
            F.when(receipt_day <= CURRENT_DAY_OFFSET, 1 << line_no).otherwise(0)
        )
    return reduce(add, bits)


def _draw_line_value(
    column: str, state_col: str = "line_state", ahead: int = 0
) -> Column:
    return draw(column, *LINE_RANGES[column], state_col, ahead)


def _as_date(day_offset: Column) -> Column:
    return F.date_add(date_literal(FIRST_DAY), day_offset.cast("int"))
