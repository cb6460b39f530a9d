"""Reports on every intermediate state of a refresh, without materializing those states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import revenue
from orderhouse.operators.groups import first_per_key
from orderhouse.operators.joins import mark_present
from orderhouse.operators.membership import join_with_prefilter
from orderhouse.operators.sizing import materialize_for_join
from orderhouse.plans.pricing import PRICING_GROUP, shipped_by_cutoff
from orderhouse.refresh.feed import PRECEDENCE_COLUMNS, get_deletes, get_valid_inserts
from orderhouse.schema import LINEITEM

# Sentinel set number for line items that are already stored. Sorts before every real set.
INITIAL_SET_NO = -(2**63)


def compute_line_lifetimes(
    stored: DataFrame, feed: DataFrame, columns: list[str]
) -> DataFrame:
    """Return `columns`, `added_in` and `removed_in` for every stored or inserted line item.

    A line item is present after each set in the half-open interval [`added_in`, `removed_in`).
    An order's deletes split its history into intervals, and only the first line item per key is
    kept in each. An order's array of deletes has at most one entry per set.
    """
    delete_sets_by_order = (
        get_deletes(feed)
        .groupBy("orderkey")
        .agg(F.collect_set("set_no").alias("deleted_in"))
    )
    deleted_keys = materialize_for_join(
        delete_sets_by_order, "deleted_keys"
    ).withColumnRenamed("orderkey", "l_orderkey")
    first_delete = F.array_min("deleted_in")
    next_delete = F.array_min(
        F.filter("deleted_in", lambda delete_set_no: delete_set_no >= F.col("set_no"))
    )
    candidates = (
        get_valid_inserts(feed, LINEITEM)
        .join(deleted_keys, "l_orderkey", "left")
        .transform(mark_present, stored, LINEITEM.key, "is_stored")
        .filter(~F.col("is_stored") | (first_delete < F.col("set_no")))
        .select(
            *LINEITEM.key,
            *PRECEDENCE_COLUMNS,
            *columns,
            next_delete.alias("removed_in"),
        )
    )
    inserted_lines = first_per_key(
        candidates, [*LINEITEM.key, "removed_in"], PRECEDENCE_COLUMNS
    )
    existing_lines = join_with_prefilter(
        stored, deleted_keys, ["l_orderkey"], "left", salted=True
    ).select(
        *columns,
        F.lit(INITIAL_SET_NO).alias("added_in"),
        first_delete.alias("removed_in"),
    )
    return existing_lines.union(inserted_lines.select(*columns, "set_no", "removed_in"))


def pricing_summary_per_set(
    stored: DataFrame, feed: DataFrame, days_back: int = 90
) -> DataFrame:
    """Compute the pricing summary after each refresh set in the feed.

    A line item contributes a positive delta to its group in the set that inserts it and a negative
    delta in the set that deletes it. Running sums of the deltas give every state in one pass over
    the line items.
    """
    columns = [
        *PRICING_GROUP,
        "l_shipdate",
        "l_quantity",
        "l_extendedprice",
        "l_discount",
    ]
    totals_by_lifetime = (
        compute_line_lifetimes(stored, feed, columns)
        .filter(shipped_by_cutoff(days_back))
        .groupBy(*PRICING_GROUP, "added_in", "removed_in", "l_discount")
        .agg(
            F.count("*").alias("lines"),
            F.count("l_quantity").alias("quantities"),
            F.sum("l_quantity").alias("quantity"),
            F.count("l_extendedprice").alias("prices"),
            F.sum("l_extendedprice").alias("l_extendedprice"),
        )
        .withColumn(
            "revenues", F.when(F.col("l_discount").isNotNull(), F.col("prices"))
        )
        .withColumn("revenue", revenue())
    )
    measures = ("lines", "quantities", "quantity", "revenues", "revenue")
    events = F.expr("stack(2, added_in, 1, bigint(removed_in), -1) AS (since, sign)")
    deltas = (
        totals_by_lifetime.select("*", events)
        .filter(F.col("since").isNotNull())
        .groupBy(*PRICING_GROUP, "since")
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in measures))
    )
    group_window = Window.partitionBy(*PRICING_GROUP).orderBy("since")
    running_totals = deltas.withColumns(
        {
            "until": F.lead("since").over(group_window),
            **{name: F.sum(name).over(group_window) for name in measures},
        }
    )

    def total_or_null(sum_column: str, count_column: str, scale: int) -> Column:
        return F.when(
            F.col(count_column) > 0, F.col(sum_column).cast(f"decimal(38,{scale})")
        )

    return (
        running_totals.withColumn(
            "all_sets", feed.agg(F.collect_set("set_no")).scalar()
        )
        .withColumn("set_no", F.explode("all_sets"))
        .filter("lines > 0 AND since <= set_no AND (set_no < until OR until IS NULL)")
        .select(
            "set_no",
            *PRICING_GROUP,
            F.col("lines").alias("count_order"),
            total_or_null("quantity", "quantities", 2).alias("sum_qty"),
            total_or_null("revenue", "revenues", 4).alias("sum_disc_price"),
        )
    )
