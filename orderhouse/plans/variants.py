"""Spark SQL variants of five of the business queries.

Parameters are bound as values, never interpolated into the SQL text. Table placeholders in braces
are bound to DataFrames for the duration of the call, so runs on different warehouses can share a
session. Line items are pre-aggregated before each join, which reduces hot part, order and supplier
keys to a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.plans.selections import (
    filter_customers_by_nation,
    join_lines_to_parts,
    filter_nations_by_region,
    join_orders_to_customers,
    filter_parts,
)
from orderhouse.schema import LINEITEM, ORDERS, TABLES
from orderhouse.storage.workspace import unique_name
from orderhouse.warehouse import Warehouse

MARKET_SHARE_SQL = """
WITH sold AS (
    SELECT l_orderkey, l_suppkey, sum(l_extendedprice * (1 - l_discount)) AS amount
    FROM {lineitem}
    GROUP BY l_orderkey, l_suppkey
),
purchases AS (
    SELECT year(o_orderdate) AS o_year, l_suppkey, sum(amount) AS amount
    FROM sold
    JOIN {orders} ON o_orderkey = l_orderkey
    GROUP BY o_year, l_suppkey
)
SELECT o_year,
       try_divide(double(sum(decode(n_name, :nation, amount, 0))), double(sum(amount))) AS mkt_share
FROM purchases
JOIN {supplier} ON s_suppkey = l_suppkey
JOIN {nation} ON n_nationkey = s_nationkey
GROUP BY o_year
ORDER BY o_year
"""

SHIPPING_MODES_SQL = """
WITH late AS (
    SELECT l_orderkey, l_shipmode, count(*) AS line_count
    FROM {lineitem}
    WHERE l_shipmode IN (:first_mode, :second_mode)
      AND l_receiptdate >= :start AND l_receiptdate < add_months(:start, 12)
      AND l_shipdate < l_commitdate AND l_receiptdate > l_commitdate
    GROUP BY l_orderkey, l_shipmode
),
urgency AS (
    SELECT o_orderkey, decode(o_orderpriority, '1-URGENT', 1, '2-HIGH', 1, 0) AS high
    FROM {orders}
)
SELECT l_shipmode,
       sum(line_count * high) AS high_line_count,
       sum(line_count * (1 - high)) AS low_line_count
FROM late
JOIN urgency ON o_orderkey = l_orderkey
GROUP BY l_shipmode
ORDER BY l_shipmode
"""

ORDERS_PER_CUSTOMER_SQL = """
WITH counted AS (
    SELECT o_custkey, count(*) AS placed
    FROM {orders}
    WHERE NOT (
        contains(o_comment, :first_word)
        AND contains(
            substr(o_comment, instr(o_comment, :first_word) + length(:first_word)), :second_word
        )
    )
    GROUP BY o_custkey
)
SELECT c_custkey, coalesce(placed, 0) AS ordercount
FROM {customer}
LEFT JOIN counted ON o_custkey = c_custkey
"""

ORDER_COUNT_HISTOGRAM_SQL = """
SELECT ordercount, count(*) AS custdist
FROM IDENTIFIER(:view)
GROUP BY ordercount
ORDER BY custdist DESC, ordercount DESC
"""

PROMOTION_EFFECT_SQL = """
WITH sold AS (
    SELECT l_partkey, sum(l_extendedprice * (1 - l_discount)) AS amount
    FROM {lineitem}
    GROUP BY l_partkey
),
sales AS (
    SELECT left(p_type, 5) AS grade, amount FROM sold JOIN {part} ON p_partkey = l_partkey
)
SELECT 100 * try_divide(double(sum(decode(grade, 'PROMO', amount, 0))), double(sum(amount)))
       AS promo_revenue
FROM sales
"""

TOP_SUPPLIER_SQL = """
WITH totals AS (
    SELECT l_suppkey,
           CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38, 4)) AS total_revenue
    FROM {lineitem}
    GROUP BY l_suppkey
)
SELECT s_suppkey, s_name, s_address, s_phone, total_revenue
FROM totals
JOIN {supplier} ON s_suppkey <=> l_suppkey
WHERE total_revenue = (SELECT max(total_revenue) FROM totals)
ORDER BY s_suppkey
"""


def run_sql(wh: Warehouse, statement: str, /, **parameters: object) -> DataFrame:
    """Run a SQL statement that references tables as `{orders}` and parameters as `:name`."""
    tables = {
        table.name: wh[table] for table in TABLES if f"{{{table.name}}}" in statement
    }
    return wh.spark.sql(statement, args=parameters, **tables)


def market_share(
    wh: Warehouse,
    *,
    nation: str = "CALVETH",
    region: str = "BELMORRA",
    part_type: str = "ECONOMY ANODIZED STEEL",
    start: date = date(1995, 1, 1),
) -> DataFrame:
    """Run the market share query, using `decode` to match the nation.

    Line items are pre-filtered by part type and orders by region with the DataFrame helpers,
    because those check the input size and salt hot part and customer keys.
    """
    lines = join_lines_to_parts(
        wh, wh.lineitem, filter_parts(wh, F.col("p_type") == part_type)
    )
    customers = filter_customers_by_nation(wh, filter_nations_by_region(wh, region))
    orders = join_orders_to_customers(wh, wh.in_period(ORDERS, start, 24), customers)
    return run_sql(
        wh.replacing({LINEITEM: lines, ORDERS: orders}), MARKET_SHARE_SQL, nation=nation
    )


def shipping_modes(
    wh: Warehouse,
    *,
    modes: Sequence[str] = ("MAIL", "SHIP"),
    start: date = date(1994, 1, 1),
) -> DataFrame:
    """Run the shipping modes query for two modes, treating a null order priority as low."""
    first_mode, second_mode = modes
    return run_sql(
        wh,
        SHIPPING_MODES_SQL,
        first_mode=first_mode,
        second_mode=second_mode,
        start=start,
    )


def customer_distribution(
    wh: Warehouse, *, first_word: str = "special", second_word: str = "requests"
) -> DataFrame:
    """Compute the orders-per-customer histogram using a temporary view unique to this call."""
    view_name = unique_name("orders_per_customer")
    order_counts = run_sql(
        wh, ORDERS_PER_CUSTOMER_SQL, first_word=first_word, second_word=second_word
    )
    order_counts.createTempView(view_name)
    try:
        return run_sql(wh, ORDER_COUNT_HISTOGRAM_SQL, view=view_name)
    finally:
        wh.spark.catalog.dropTempView(view_name)


def promotion_effect(wh: Warehouse, *, start: date = date(1995, 9, 1)) -> DataFrame:
    """Run the promotion effect query, matching on the first five characters of the part type."""
    return run_sql(_filter_by_ship_period(wh, start, 1), PROMOTION_EFFECT_SQL)


def top_supplier(wh: Warehouse, *, start: date = date(1996, 1, 1)) -> DataFrame:
    """Run the top supplier query as one statement with a common table expression."""
    return run_sql(_filter_by_ship_period(wh, start, 3), TOP_SUPPLIER_SQL)


def _filter_by_ship_period(wh: Warehouse, start: date, months: int) -> Warehouse:
    return wh.replacing({LINEITEM: wh.in_period(LINEITEM, start, months)})
