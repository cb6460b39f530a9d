"""Standard reports for post-load validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators.frames import union_all
from orderhouse.plans import pricing, reports
from orderhouse.warehouse import Warehouse

LONG_FORMAT_SCHEMA = {
    "label": "string",
    "sublabel": "string",
    "row_count": "bigint",
    "amount": "decimal(38,6)",
}
# Source columns for each report, in LONG_FORMAT_SCHEMA order.
LONG_FORMAT_SOURCE_COLUMNS = {
    "pricing": ("l_returnflag", "l_linestatus", "count_order", "sum_charge"),
    "row_counts": ("table_name", None, "row_count", None),
    "customers_by_region": ("region", None, "customer_count", None),
    "order_status": ("o_orderstatus", None, "order_count", "avg_price"),
}


def run_reports(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Run the four reports on a database or table directory, failing fast on a missing table."""
    wh = Warehouse.open(spark, location).pinned()
    return {
        "pricing": pricing.pricing_summary(wh),
        "row_counts": reports.row_counts(wh),
        "customers_by_region": reports.customers_by_region(wh),
        "order_status": reports.order_status_summary(wh),
    }


def to_long_format(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the key metrics of the four reports into one long-format DataFrame."""

    def project_column(source: str | None, target: str) -> Column:
        return (
            (F.col(source) if source else F.lit(None))
            .cast(LONG_FORMAT_SCHEMA[target])
            .alias(target)
        )

    return union_all(
        results[report].select(
            F.lit(report).alias("report"),
            *map(project_column, source_columns, LONG_FORMAT_SCHEMA),
        )
        for report, source_columns in LONG_FORMAT_SOURCE_COLUMNS.items()
    )
