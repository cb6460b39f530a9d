"""Tests for salting and pre-aggregation in joins when a third of line items duplicate one row."""

from __future__ import annotations

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from orderhouse.audits.business_rules import audit_line_rules
from orderhouse.audits.constraints import enforce_constraints
from orderhouse.inputs import REFRESH_FEED
from orderhouse.operators.joins import HotKeys
from orderhouse.plans import customers, fulfilment, pricing, sweeps, trade, variants
from orderhouse.refresh.merge import get_latest_deletes, merge_changes
from orderhouse.schema import LINEITEM
from orderhouse.storage.workspace import stage
from orderhouse.warehouse import Warehouse
from tests.support import (
    LARGE_TABLE_CONF,
    create_df,
    sort_rows,
    physical_plan,
    settings,
)

SALTED_QUERIES = (
    trade.local_supplier_volume,
    trade.volume_shipping,
    trade.market_share,
    trade.product_profit,
    pricing.small_quantity_revenue,
    variants.market_share,
    audit_line_rules,
)
ORDER_AGGREGATED_QUERIES = (
    fulfilment.shipping_priority,
    fulfilment.order_priority,
    fulfilment.shipping_modes,
    fulfilment.waiting_suppliers,
    customers.returned_items,
    sweeps.shipping_priority,
    variants.market_share,
    variants.shipping_modes,
)


@pytest.fixture(scope="module")
def flooded(spark, small_dir):
    wh = Warehouse.from_folder(spark, small_dir)
    line = wh.lineitem.dropna().first()
    values = (F.lit(line[field.name]).cast(field.type) for field in LINEITEM.fields)
    duplicates_df = spark.range(0, wh.lineitem.count() // 2, numPartitions=8).select(
        *values
    )
    return wh.replacing({LINEITEM: stage(wh.lineitem.union(duplicates_df), "flooded")})


def verify_and_explain_without_broadcast(spark, query, wh) -> str:
    """Return the physical plan with broadcast disabled, after asserting the rows are unchanged."""
    with settings(spark, LARGE_TABLE_CONF):
        shuffled_df = query(wh)
        rows = sort_rows(shuffled_df)
    assert rows == sort_rows(query(wh))
    return physical_plan(shuffled_df)


@pytest.mark.parametrize("query", SALTED_QUERIES)
def test_skewed_join_keys_are_salted(spark, flooded, query):
    assert re.search(
        r"hashpartitioning\(.*salt#",
        verify_and_explain_without_broadcast(spark, query, flooded),
    )


@pytest.mark.parametrize("query", ORDER_AGGREGATED_QUERIES)
def test_lineitems_are_aggregated_before_shuffle(spark, flooded, query):
    plan = verify_and_explain_without_broadcast(spark, query, flooded).splitlines()
    shuffle_inputs = [
        child for node, child in pairwise(plan) if "hashpartitioning(l_orderkey" in node
    ]
    assert shuffle_inputs and all("HashAggregate" in node for node in shuffle_inputs)


def test_promotion_query_preaggregates_lineitems_by_part(spark, flooded):
    plan = verify_and_explain_without_broadcast(
        spark, variants.promotion_effect, flooded
    ).splitlines()
    shuffle_inputs = [
        child for node, child in pairwise(plan) if "hashpartitioning(l_partkey" in node
    ]
    assert shuffle_inputs and all("HashAggregate" in node for node in shuffle_inputs)


def test_lineitems_are_sampled_once_per_warehouse(spark, small_dir, monkeypatch):
    sampled_dfs, original_sample = [], HotKeys._sample
    monkeypatch.setattr(
        HotKeys,
        "_sample",
        lambda hot_keys: sampled_dfs.append(hot_keys.rows) or original_sample(hot_keys),
    )
    wh = Warehouse.from_folder(spark, small_dir)
    with settings(spark, LARGE_TABLE_CONF):
        for query in (*SALTED_QUERIES, pricing.discounted_revenue):
            query(wh)
    assert [df.columns for df in sampled_dfs].count(LINEITEM.columns) == 1


def test_deleting_skewed_order_salts_its_lineitems(spark, flooded):
    hot_order_key = min(flooded.hot_keys(LINEITEM)["l_orderkey"])
    delete_record = {
        "record_id": 1,
        "set_no": 1,
        "kind": "delete",
        "orderkey": hot_order_key,
    }
    feed_df = create_df(spark, REFRESH_FEED, [delete_record])

    def count_remaining_lineitems(wh):
        return merge_changes(
            wh.lineitem, LINEITEM, feed_df, get_latest_deletes(feed_df)
        ).agg(F.count("*"))

    assert re.search(
        r"hashpartitioning\(.*salt#",
        verify_and_explain_without_broadcast(spark, count_remaining_lineitems, flooded),
    )


def test_skewed_orphans_are_rejected_identically_without_broadcast(
    spark, tiny_dir, tmp_path
):
    wh = Warehouse.from_folder(spark, tiny_dir)
    line_numbers = F.explode(F.sequence(F.lit(1), F.lit(5000)))
    orphans_df = wh.lineitem.dropna().limit(1).withColumn("l_linenumber", line_numbers)
    lineitem_df = wh.lineitem.union(orphans_df.withColumn("l_orderkey", F.lit(-5)))
    wh = wh.replacing({LINEITEM: stage(lineitem_df, "flooded")})
    expected = enforce_constraints(wh, f"{tmp_path}/small")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = enforce_constraints(wh, f"{tmp_path}/large")
    for name in expected.tables:
        assert sort_rows(actual[name]) == sort_rows(expected[name])
