"""Jobs that run the approximate aggregations, clustering and models on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.inputs import NAMED_LISTS, read_input
from orderhouse.insights import estimates
from orderhouse.insights.customer_groups import cluster_customers
from orderhouse.insights.frequencies import fit_weights, write_fitted_lists
from orderhouse.insights.late_delivery import score_late_delivery
from orderhouse.insights.pools import find_supplier_pools
from orderhouse.schema import LINEITEM
from orderhouse.storage.workspace import stage, new_work_folder
from orderhouse.warehouse import Warehouse


def approx_pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pricing summary from a 10% sample of line items.

    The sample key includes the row index within the file, so duplicates are sampled independently.
    """
    line_items = Warehouse.from_folder(spark, data_dir).lineitem
    return estimates.sampled_pricing_summary(
        line_items, [*LINEITEM.key, "_metadata.row_index"]
    )


def approx_supplier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct supplier and order counts per brand and ship year."""
    return estimates.suppliers_per_brand(Warehouse.from_folder(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null count and approximate distinct count of every column."""
    return estimates.profile_columns(Warehouse.from_folder(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per status and year."""
    return estimates.order_value_quantiles(Warehouse.from_folder(spark, data_dir))


def supplier_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each supplier to a pool of suppliers connected by shared products."""
    return find_supplier_pools(Warehouse.from_folder(spark, data_dir))


def learn_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late delivery probability of each line item ordered from 1997 onward."""
    return score_late_delivery(Warehouse.from_folder(spark, data_dir))


def learn_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features for customers with orders and assign each to one of five clusters."""
    return cluster_customers(Warehouse.from_folder(spark, data_dir))


def fit_vocabulary_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lists' codes and words in the warehouse, and write lists with those weights."""
    lists = read_input(spark, data_dir, NAMED_LISTS)
    weights = stage(
        fit_weights(Warehouse.from_folder(spark, data_dir), lists), "fitted_weights"
    )
    write_fitted_lists(lists, weights, new_work_folder(spark, "fitted_lists"))
    return weights
