"""Test approximate aggregates against exact results, and models against held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderhouse.generation.scale import Scale
from orderhouse.generation.tables import WarehouseGenerator
from orderhouse.generation.vocabulary import Vocabulary
from orderhouse.inputs import NAMED_LISTS, read_input
from orderhouse.insights import jobs
from orderhouse.insights.customer_groups import cluster_customers
from orderhouse.insights.frequencies import fit_weights, write_fitted_lists
from orderhouse.insights.late_delivery import score_late_delivery
from orderhouse.insights.pools import find_supplier_pools
from orderhouse.schema import CUSTOMER, LINEITEM, ORDERS, PART, TABLES
from orderhouse.warehouse import Warehouse, table_path
from tests.support import (
    LARGE_TABLE_CONF,
    sort_rows,
    settings,
    read_parquet_rows,
    collect_tuples,
    warehouse,
)


@pytest.fixture(params=["small_dir", "hostile_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_table_rows(data_dir, table):
    return read_parquet_rows(table_path(data_dir, table))


def group_rows(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return dict(groups)


def approx_distinct_count(values):
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=3)


def test_approx_pricing_summary_is_within_tolerance_and_deterministic(spark, data_dir):
    lines = (line for line in read_table_rows(data_dir, LINEITEM) if line["l_shipdate"])
    shipped_lines = (line for line in lines if line["l_shipdate"] <= date(1998, 9, 2))
    groups = group_rows(
        shipped_lines, lambda line: (line["l_returnflag"], line["l_linestatus"])
    )
    summary = sort_rows(jobs.approx_pricing_summary(spark, data_dir))
    assert {key for key, rows in groups.items() if len(rows) >= 200} <= {
        r[:2] for r in summary
    }
    for flag, status, *estimates in summary:
        quantity, price, discount = (
            np.array([line[name] for line in groups[flag, status]], dtype=float)
            for name in ("l_quantity", "l_extendedprice", "l_discount")
        )
        terms = np.nan_to_num([np.ones_like(price), quantity, price * (1 - discount)])
        error = np.array(estimates, dtype=float) - terms.sum(axis=1)
        assert (abs(error) <= 20 * np.linalg.norm(terms, axis=1)).all()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        assert sort_rows(jobs.approx_pricing_summary(spark, data_dir)) == summary


def test_approx_supplier_and_order_counts_per_brand_are_within_tolerance(
    spark, data_dir
):
    brands = {
        part["p_partkey"]: part["p_brand"] for part in read_table_rows(data_dir, PART)
    }
    lines = (
        r
        for r in read_table_rows(data_dir, LINEITEM)
        if r["l_shipdate"] and r["l_partkey"] in brands
    )
    groups = group_rows(
        lines, lambda line: (brands[line["l_partkey"]], line["l_shipdate"].year)
    )
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(jobs.approx_supplier_counts(spark, data_dir))
    } == {
        key: (
            len(rows),
            *(
                approx_distinct_count(r[c] for r in rows)
                for c in ("l_suppkey", "l_orderkey")
            ),
        )
        for key, rows in groups.items()
    }


def test_approx_column_profile_is_within_tolerance(spark, data_dir):
    expected = {}
    for table in TABLES:
        rows = read_table_rows(data_dir, table)
        for name in table.columns:
            values = [row[name] for row in rows]
            expected[table.name, name] = (
                len(values),
                values.count(None),
                approx_distinct_count(values),
            )
    profile = collect_tuples(jobs.approx_column_profile(spark, data_dir))
    assert {row[:2]: row[2:] for row in profile} == expected
    assert all(distinct <= total - nulls for *_, total, nulls, distinct in profile)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    dated_orders = (
        order for order in read_table_rows(data_dir, ORDERS) if order["o_orderdate"]
    )
    priced_orders = (
        order for order in dated_orders if order["o_totalprice"] is not None
    )
    groups = group_rows(
        priced_orders, lambda order: (order["o_orderstatus"], order["o_orderdate"].year)
    )
    result = collect_tuples(jobs.approx_order_value_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(rows) for key, rows in groups.items()
    }
    for status, year, count, *estimates in result:
        prices = sorted(o["o_totalprice"] for o in groups[status, year])
        tolerance = 0.005 * count + 1
        for quantile, price in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_supplier_pools_are_unchanged_without_broadcast_joins(spark, tiny_dir):
    wh = Warehouse.from_folder(spark, tiny_dir)
    with settings(spark, LARGE_TABLE_CONF):
        shuffle_result = sort_rows(find_supplier_pools(wh))
    assert shuffle_result == sort_rows(find_supplier_pools(wh))


@pytest.mark.parametrize("sample", ["tiny_dir", "small_dir"])
def test_late_delivery_model_outperforms_base_rate(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    order_dates = {
        order["o_orderkey"]: order["o_orderdate"]
        for order in read_table_rows(data_dir, ORDERS)
    }
    labels = {
        (line["l_orderkey"], line["l_linenumber"]): line["l_receiptdate"]
        > line["l_commitdate"]
        for line in read_table_rows(data_dir, LINEITEM)
        if line["l_receiptdate"]
        and line["l_commitdate"]
        and order_dates.get(line["l_orderkey"])
    }
    splits = group_rows(labels, lambda key: order_dates[key[0]].year < 1997)
    predictions = collect_tuples(jobs.learn_late_delivery(spark, data_dir))
    assert sorted(row[:3] for row in predictions) == sorted(
        (*k, labels[k]) for k in splits[False]
    )

    is_late, p_late = np.array([row[2:] for row in predictions], dtype=float).T
    base_rate = np.mean([labels[key] for key in splits[True]])
    assert np.mean((p_late - is_late) ** 2) <= 0.85 * np.mean(
        (base_rate - is_late) ** 2
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, hostile_dir):
    wh = Warehouse.from_folder(spark, hostile_dir)
    held_out_keys = [
        row.o_orderkey
        for row in wh.orders.filter("o_orderdate >= '1997-01-01'").collect()
    ]
    delay = F.when(F.col("l_orderkey").isin(held_out_keys), 500).otherwise(0)
    delayed_df = wh.lineitem.withColumn(
        "l_receiptdate", F.date_add("l_receiptdate", delay)
    )
    before, after = (
        sort_rows(score_late_delivery(state).drop("is_late"))
        for state in (wh, wh.replacing({LINEITEM: delayed_df}))
    )
    assert before == after and all(0 <= p_late <= 1 for *_, p_late in before)


@pytest.mark.parametrize(
    ("earlier_receipts", "low", "high"),
    [([], 0.5, 0.5), (["1996-01-01"], 0, 0.5), (["1999-01-01"], 0.5, 1)],
    ids=["no training", "never late", "always late"],
)
def test_degenerate_training_data_yields_valid_probabilities(
    spark, earlier_receipts, low, high
):
    receipts = [(2, "1997-01-01"), *((1, day) for day in earlier_receipts)]
    wh = warehouse(
        spark,
        orders=[
            {"o_orderkey": key, "o_orderdate": f"{1995 + key}-01-01"} for key in (1, 2)
        ],
        lineitem=[
            {
                "l_orderkey": key,
                "l_suppkey": 1,
                "l_commitdate": "1997-02-01",
                "l_receiptdate": day,
            }
            for key, day in receipts
        ],
    )
    (prediction,) = score_late_delivery(wh).collect()
    assert low <= prediction.p_late <= high


def test_customer_clusters_have_low_within_cluster_variance(spark, data_dir):
    customer_keys = {
        customer["c_custkey"] for customer in read_table_rows(data_dir, CUSTOMER)
    }
    orders = (
        o
        for o in read_table_rows(data_dir, ORDERS)
        if o["o_orderdate"] and o["o_custkey"] in customer_keys
    )
    orders_by_customer = group_rows(
        (o for o in orders if (o["o_totalprice"] or 0) > 0), lambda o: o["o_custkey"]
    )
    latest_dates = {
        key: max(order["o_orderdate"] for order in rows)
        for key, rows in orders_by_customer.items()
    }
    recency_days = {
        key: (max(latest_dates.values()) - day).days
        for key, day in latest_dates.items()
    }
    result = sorted(collect_tuples(jobs.learn_customer_groups(spark, data_dir)))
    assert [row[:4] for row in result] == sorted(
        (
            key,
            len(rows),
            sum(order["o_totalprice"] for order in rows),
            recency_days[key],
        )
        for key, rows in orders_by_customer.items()
    )
    if not result:
        return
    features = np.log(np.array([row[1:4] for row in result], dtype=float) + [0, 0, 1])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= (features**2).sum() / 2


def test_identical_customers_are_assigned_to_same_cluster(spark):
    order = {"o_totalprice": "0.10", "o_orderdate": "1995-01-01"}
    wh = warehouse(
        spark,
        customer=[{"c_custkey": key} for key in range(7)],
        orders=[order | {"o_custkey": key} for key in range(7)],
    )
    assert len({row.group_no for row in cluster_customers(wh).collect()}) == 1


def test_generator_respects_fitted_weights_exceeding_32_bits(spark, tiny_dir, tmp_path):
    segments = ["BUILDING"] * 3 + ["MACHINERY", "building", None]
    wh = warehouse(spark, customer=[{"c_mktsegment": segment} for segment in segments])
    lists_df = read_input(spark, tiny_dir, NAMED_LISTS)
    fitted_df = fit_weights(wh, lists_df).filter("list_name = 'segments'")
    scaled_df = fitted_df.withColumn("fitted_weight", F.col("fitted_weight") * 10**11)
    write_fitted_lists(lists_df, scaled_df, str(tmp_path))

    generator = WarehouseGenerator(
        spark, Scale(200), Vocabulary.from_folder(spark, str(tmp_path)), True
    )
    counts = dict(generator.table(CUSTOMER).groupBy("c_mktsegment").count().collect())
    assert counts == pytest.approx({"BUILDING": 2250, "MACHINERY": 750}, abs=90)
