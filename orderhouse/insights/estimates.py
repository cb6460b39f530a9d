"""Approximate aggregations using sampling and sketches, with state independent of data size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import revenue, sum_or_zero
from orderhouse.operators.frames import aggregate_to_rows, union_all
from orderhouse.operators.joins import join_salted
from orderhouse.plans.pricing import PRICING_GROUP, shipped_by_cutoff
from orderhouse.schema import TABLES, Table
from orderhouse.warehouse import Warehouse

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
SKETCH_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _approx_distinct_sql(column: str) -> str:
    """Return SQL that estimates an integer column's distinct count with HyperLogLog."""
    return f"least(hll_sketch_estimate(hll_sketch_agg({column}, {SKETCH_BITS})), count({column}))"


def sampled_pricing_summary(
    line_items: DataFrame,
    sample_key: Sequence[Column | str],
    one_in_n: int = 10,
    days_back: int = 90,
) -> DataFrame:
    """Estimate the pricing summary by scaling up a uniform sample of line items.

    Sampling on a hash of `sample_key` is deterministic regardless of partitioning. The key should
    distinguish duplicate rows, or they are all included or excluded together.
    """
    return (
        line_items.filter(
            shipped_by_cutoff(days_back)
            & (F.pmod(F.xxhash64(*sample_key), one_in_n) == 0)
        )
        .groupBy(*PRICING_GROUP)
        .agg(
            (one_in_n * F.count("*")).alias("est_count"),
            (one_in_n * sum_or_zero("l_quantity"))
            .cast("decimal(38,2)")
            .alias("est_qty"),
            (one_in_n * sum_or_zero(revenue()))
            .cast("decimal(38,4)")
            .alias("est_disc_price"),
        )
    )


def suppliers_per_brand(wh: Warehouse) -> DataFrame:
    """Count line items and estimate distinct suppliers and orders per brand and ship year."""
    return (
        wh.lineitem.filter(F.col("l_shipdate").isNotNull())
        .transform(
            join_salted,
            wh.part.select("p_partkey", "p_brand"),
            "l_partkey",
            "p_partkey",
        )
        .groupBy("p_brand", F.year("l_shipdate").alias("ship_year"))
        .agg(
            F.count("*").alias("line_count"),
            F.expr(_approx_distinct_sql("l_suppkey")).alias("est_suppliers"),
            F.expr(_approx_distinct_sql("l_orderkey")).alias("est_orders"),
        )
    )


def profile_columns(wh: Warehouse) -> DataFrame:
    """Return the row count, null count and approximate distinct count of every column."""

    def profile_table(table: Table) -> DataFrame:
        hash_exprs = (
            f"nvl2({name}, xxhash64({name}), NULL) AS {name}" for name in table.columns
        )
        metrics = (
            {
                "table_name": f"'{table.name}'",
                "column_name": f"'{name}'",
                "row_count": "count(*)",
                "null_count": f"count(*) - count({name})",
                "est_distinct": _approx_distinct_sql(name),
            }
            for name in table.columns
        )
        return aggregate_to_rows(wh[table].selectExpr(*hash_exprs), metrics)

    return union_all(map(profile_table, TABLES))


def order_value_quantiles(
    wh: Warehouse, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Count priced orders and estimate their price quantiles per status and year."""
    prices = F.percentile_approx(
        "o_totalprice", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        wh.orders.filter("o_totalprice IS NOT NULL AND o_orderdate IS NOT NULL")
        .groupBy("o_orderstatus", F.year("o_orderdate").alias("o_year"))
        .agg(F.count("*").alias("order_count"), prices.alias("prices"))
        .withColumns(
            {name: F.col("prices")[index] for index, name in enumerate(quantiles)}
        )
        .drop("prices")
    )
