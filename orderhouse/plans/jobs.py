"""Entry points that run the queries and reports on a data directory with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.plans import (
    customers,
    fulfilment,
    pricing,
    reports,
    suppliers,
    sweeps,
    trade,
    variants,
)
from orderhouse.warehouse import Warehouse


def q01_pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and averages of shipped line items by return flag and line status."""
    return pricing.pricing_summary(Warehouse.from_folder(spark, data_dir))


def q02_min_cost_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a region's lowest-cost suppliers for parts of a given size and metal."""
    return suppliers.min_cost_supplier(Warehouse.from_folder(spark, data_dir))


def q03_shipping_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a market segment's top 10 unshipped orders by revenue."""
    return fulfilment.shipping_priority(Warehouse.from_folder(spark, data_dir))


def q04_order_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a quarter's orders with at least one late line item, by priority."""
    return fulfilment.order_priority(Warehouse.from_folder(spark, data_dir))


def q05_local_supplier_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute domestic trade revenue for each nation in a region."""
    return trade.local_supplier_volume(Warehouse.from_folder(spark, data_dir))


def q06_forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue lost in a year to mid-range discounts on small quantities."""
    return pricing.forecast_revenue(Warehouse.from_folder(spark, data_dir))


def q07_volume_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual value of goods shipped in each direction between two nations."""
    return trade.volume_shipping(Warehouse.from_folder(spark, data_dir))


def q08_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a nation's annual market share in a region for a given part type."""
    return trade.market_share(Warehouse.from_folder(spark, data_dir))


def q09_product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit on parts of a given colour, by supplier nation and year."""
    return trade.product_profit(Warehouse.from_folder(spark, data_dir))


def q10_returned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by revenue lost to returns in a quarter."""
    return customers.returned_items(Warehouse.from_folder(spark, data_dir))


def q11_important_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the parts that contribute most to the stock value of a nation's suppliers."""
    return suppliers.important_stock(Warehouse.from_folder(spark, data_dir))


def q12_shipping_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items delayed in transit for two ship modes, by order priority."""
    return fulfilment.shipping_modes(Warehouse.from_folder(spark, data_dir))


def q13_customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The histogram of orders per customer, without special requests."""
    return customers.customer_distribution(Warehouse.from_folder(spark, data_dir))


def q14_promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of a month's revenue that comes from promotional parts."""
    return pricing.promotion_effect(Warehouse.from_folder(spark, data_dir))


def q15_top_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the suppliers with the highest revenue in a quarter."""
    return suppliers.top_supplier(Warehouse.from_folder(spark, data_dir))


def q16_part_supplier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suppliers without complaints by part brand, type and size."""
    return suppliers.part_supplier_counts(Warehouse.from_folder(spark, data_dir))


def q17_small_quantity_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual revenue from small-quantity line items for a given brand and container."""
    return pricing.small_quantity_revenue(Warehouse.from_folder(spark, data_dir))


def q18_large_volume_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 large-quantity orders by total price."""
    return customers.large_volume_customer(Warehouse.from_folder(spark, data_dir))


def q19_discounted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue from three part classes shipped by air and delivered in person."""
    return pricing.discounted_revenue(Warehouse.from_folder(spark, data_dir))


def q20_part_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a nation's suppliers with excess stock of parts in a given colour."""
    return suppliers.part_promotion(Warehouse.from_folder(spark, data_dir))


def q21_waiting_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a nation's suppliers that were the sole late supplier on completed orders."""
    return fulfilment.waiting_suppliers(Warehouse.from_folder(spark, data_dir))


def q22_sales_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers with no orders and an above-average balance, by phone country code."""
    return customers.sales_opportunity(Warehouse.from_folder(spark, data_dir))


def q08a_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL variant of the market share query."""
    return variants.market_share(Warehouse.from_folder(spark, data_dir))


def q12a_shipping_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL variant of the ship mode query, which treats a null priority as low."""
    return variants.shipping_modes(Warehouse.from_folder(spark, data_dir))


def q13a_customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL variant of the orders-per-customer histogram, using a temporary view."""
    return variants.customer_distribution(Warehouse.from_folder(spark, data_dir))


def q14a_promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL variant of the promotion effect query."""
    return variants.promotion_effect(Warehouse.from_folder(spark, data_dir))


def q15a_top_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top supplier query as a single SQL statement."""
    return variants.top_supplier(Warehouse.from_folder(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table, with table names in uppercase."""
    counts = reports.row_counts(Warehouse.from_folder(spark, data_dir))
    return counts.withColumn("table_name", F.upper("table_name"))


def customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by region."""
    return reports.customers_by_region(Warehouse.from_folder(spark, data_dir))


def customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and average balance by market segment."""
    return reports.customers_by_segment(Warehouse.from_folder(spark, data_dir))


def suppliers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suppliers by region."""
    return reports.suppliers_by_region(Warehouse.from_folder(spark, data_dir))


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and average order value by status."""
    return reports.order_status_summary(Warehouse.from_folder(spark, data_dir))


def pricing_summary_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line item count, quantity and average price by return flag and line status."""
    return reports.pricing_summary_short(Warehouse.from_folder(spark, data_dir))


def sweep_forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue forecast for all 80 parameter combinations."""
    return sweeps.forecast_revenue(Warehouse.from_folder(spark, data_dir))


def sweep_shipping_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unshipped orders for each segment and each day of March 1995."""
    return sweeps.shipping_priority(Warehouse.from_folder(spark, data_dir))


def sweep_top_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top suppliers for each three-month period from 1993 to 1997."""
    return sweeps.top_supplier(Warehouse.from_folder(spark, data_dir))


def sweep_returned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 customers by returned revenue for 24 three-month periods from Feb 1993."""
    return sweeps.returned_items(Warehouse.from_folder(spark, data_dir))


def sweep_customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of orders per customer for all 16 pairs of exclusion words."""
    return sweeps.customer_distribution(Warehouse.from_folder(spark, data_dir))


def sweep_waiting_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nation's top 100 sole late suppliers on completed orders."""
    return sweeps.waiting_suppliers(Warehouse.from_folder(spark, data_dir))
