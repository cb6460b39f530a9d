"""Test business queries with handcrafted edge cases and non-default parameters."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from orderhouse.plans import customers, fulfilment, pricing, suppliers, trade, variants
from orderhouse.plans.catalogue import validate_parameters, parse_parameter
from orderhouse.schema import PART
from orderhouse.storage.workspace import stage
from orderhouse.warehouse import Warehouse
from tests.support import physical_plan, settings, collect_tuples, warehouse

# Query number -> (parameter overrides, text replacements that produce the equivalent SQL).
ALTERNATE_PARAMETERS = {
    1: ({"days_back": 700}, {"1998-09-02": "1996-12-31"}),
    2: (
        {"region": "BELMORRA", "top": 7},
        {"CORVASSE": "BELMORRA", "LIMIT 100": "LIMIT 7"},
    ),
    3: (
        {"segment": "MACHINERY", "day": date(1995, 3, 31)},
        {"BUILDING": "MACHINERY", "03-15": "03-31"},
    ),
    4: (
        {"start": date(1995, 12, 1)},
        {"1993-07-01": "1995-12-01", "1993-09-30": "1996-02-29"},
    ),
    5: (
        {"region": "BELMORRA", "start": date(1996, 1, 1)},
        {"CORVASSE": "BELMORRA", "1994": "1996"},
    ),
    6: (
        {"discount": Decimal("0.09"), "quantity": 25},
        {"0.05, 0.06, 0.07": "0.08, 0.09, 0.10", "< 24": "< 25"},
    ),
    7: ({"nation": "CALVETH"}, {"GORVANTH": "CALVETH"}),
    8: (
        {"nation": "HESPAVON", "region": "CORVASSE"},
        {"CALVETH": "HESPAVON", "BELMORRA": "CORVASSE"},
    ),
    9: ({"colour": "e c"}, {"green": "e c"}),
    10: ({"start": date(1994, 10, 1)}, {"1993": "1994"}),
    11: ({"fraction": Decimal("0.008")}, {"(SELECT count(*) FROM wh_supplier)": "125"}),
    12: ({"modes": ["AIR", "FOB"]}, {"'MAIL', 'SHIP'": "'AIR', 'FOB'"}),
    13: ({"first_word": "s", "second_word": "s."}, {"special.*requests": "s.*s[.]"}),
    14: (
        {"start": date(1996, 2, 1)},
        {"1995-09-01": "1996-02-01", "1995-09-30": "1996-02-29"},
    ),
    15: ({"start": date(1993, 1, 1)}, {"1996": "1993"}),
    16: (
        {"other_than_type": "PROMO", "sizes": [9]},
        {"MEDIUM POLISHED": "PROMO", "3, 9, 14, 19, 23, 36, 45, 49": "9"},
    ),
    17: (
        {"brand": "Brand#12", "container": "SM BOX"},
        {"#23": "#12", "MED BOX": "SM BOX"},
    ),
    18: ({"quantity": 250}, {"300": "250"}),
    19: (
        {"quantities": (9, 20, 30)},
        {"5, 1)": "5, 9)", "10, 10)": "10, 20)", "15, 20)": "15, 30)"},
    ),
    20: ({"colour": "c", "nation": "CALVETH"}, {"forest": "c", "HESPAVON": "CALVETH"}),
    21: ({"nation": "CALVETH"}, {"UPPER VELDRA": "CALVETH"}),
    22: (
        {"codes": ["12", "16"]},
        {"'13', '17', '18', '23', '29', '30', '31'": "'12', '16'"},
    ),
}
HOME = {
    "region": [{"r_regionkey": 0, "r_name": "HERE"}],
    "nation": [{"n_nationkey": 0, "n_name": "HOME", "n_regionkey": 0}],
    "supplier": [
        {"s_suppkey": key, "s_name": f"s{key}", "s_nationkey": 0} for key in (1, 2, 3)
    ],
}


@pytest.mark.parametrize(
    ("query_no", "parameters"),
    [
        (1, {"days_back": "90"}),
        (1, {"days_back": True}),
        (1, {"delta": 90}),
        (4, {"start": datetime(1993, 7, 1)}),
        (6, {"discount": 0.06}),
        (22, {"codes": "13"}),
        (22, {"codes": [13]}),
    ],
)
def test_invalid_parameters_raise_type_error(query_no, parameters):
    with pytest.raises(TypeError):
        validate_parameters(query_no, parameters)


def test_parameters_are_parsed_by_their_declared_type():
    assert parse_parameter(3, "day", "1995-03-02") == date(1995, 3, 2)
    assert parse_parameter(11, "fraction", "0.0001") == Decimal("0.0001")
    assert parse_parameter(16, "sizes", "1,2") == [1, 2]


def test_min_cost_supplier_preserves_ties_and_duplicates(spark):
    costs = [(1, "5.00"), (2, "5.00"), (2, "5.00"), (3, "5.01"), (3, None)]
    wh = warehouse(
        spark,
        **HOME,
        part=[{"p_partkey": 1, "p_size": 15, "p_type": "SMALL BRASS"}],
        partsupp=[
            {"ps_partkey": 1, "ps_suppkey": s, "ps_supplycost": cost}
            for s, cost in costs
        ],
    )
    result_df = suppliers.min_cost_supplier(wh, region="HERE")
    assert [row.s_name for row in result_df.collect()] == ["s1", "s2", "s2"]


def test_forecast_revenue_includes_discount_bounds_and_excludes_next_year(spark):
    cases = [("0.04", "1994-06-01"), ("0.05", "1994-01-01"), ("0.07", "1994-12-31")]
    cases += [("0.08", "1994-06-01"), ("0.06", "1995-01-01")]
    lines = [
        {
            "l_discount": discount,
            "l_shipdate": day,
            "l_quantity": 0,
            "l_extendedprice": 100,
        }
        for discount, day in cases
    ]
    assert collect_tuples(
        pricing.forecast_revenue(warehouse(spark, lineitem=lines))
    ) == [(12,)]


def test_product_profit_counts_line_item_once_per_non_null_supply_cost(spark):
    line = {"l_orderkey": 1, "l_partkey": 1, "l_suppkey": 1}
    line |= {"l_extendedprice": 100, "l_discount": 0}
    wh = warehouse(
        spark,
        **HOME,
        part=[{"p_partkey": 1, "p_name": "evergreen"}],
        orders=[{"o_orderkey": 1}],
        partsupp=[
            {"ps_partkey": 1, "ps_suppkey": 1, "ps_supplycost": c}
            for c in (10, 30, None)
        ],
        lineitem=[line | {"l_quantity": quantity} for quantity in (2, 2, None)],
    )
    assert collect_tuples(trade.product_profit(wh)) == [("HOME", None, 2 * (80 + 40))]


@pytest.mark.parametrize("module", [customers, variants])
def test_customers_without_qualifying_orders_have_zero_count(spark, module):
    comments = [(2, "special\nrequests"), (2, None), (3, "requests, special"), (4, "")]
    wh = warehouse(
        spark,
        customer=[{"c_custkey": key} for key in (1, 2, 3)],
        orders=[{"o_custkey": key, "o_comment": comment} for key, comment in comments],
    )
    views_before = collect_tuples(spark.sql("SHOW VIEWS"))
    assert collect_tuples(module.customer_distribution(wh)) == [(0, 2), (1, 1)]
    assert collect_tuples(spark.sql("SHOW VIEWS")) == views_before


def test_sql_parameters_are_bound_as_literals(spark):
    wh = warehouse(
        spark, customer=[{"c_custkey": 1}], orders=[{"o_custkey": 1, "o_comment": "a"}]
    )
    result_df = variants.customer_distribution(
        wh, first_word="%", second_word="') OR ('1' = '1"
    )
    assert collect_tuples(result_df) == [(1, 1)]


@pytest.mark.parametrize("module", [suppliers, variants])
@pytest.mark.parametrize(("rival", "winners"), [(5, [1, 2]), (9, [1, 2]), (10, [])])
def test_top_supplier_preserves_ties_and_includes_null_key_in_max_revenue(
    spark, module, rival, winners
):
    lines = [
        {
            "l_suppkey": key,
            "l_extendedprice": price,
            "l_discount": 0,
            "l_shipdate": "1996-03-31",
        }
        for key, price in [(1, 9), (2, 9), (3, 8), (None, rival)]
    ]
    result_df = module.top_supplier(warehouse(spark, **HOME, lineitem=lines))
    assert [row.s_suppkey for row in result_df.collect()] == winners


def test_part_promotion_excludes_stock_without_shipments(spark):
    shipments = [(2, 20), (3, 19)]
    wh = warehouse(
        spark,
        **HOME,
        part=[{"p_partkey": 1, "p_name": "forest oak"}],
        partsupp=[
            {"ps_partkey": 1, "ps_suppkey": key, "ps_availqty": 10} for key in (1, 2, 3)
        ],
        lineitem=[
            {
                "l_partkey": 1,
                "l_suppkey": key,
                "l_quantity": quantity,
                "l_shipdate": "1994-05-05",
            }
            for key, quantity in shipments
        ],
    )
    assert collect_tuples(suppliers.part_promotion(wh, nation="HOME")) == [("s3", None)]


def test_waiting_suppliers_counts_only_sole_late_supplier_of_multi_supplier_order(
    spark,
):
    late, on_time = "1995-01-02", "1995-01-01"
    lines_by_order = {
        1: [(1, late), (None, on_time)],
        2: [(1, late), (2, late)],
        3: [(2, late), (2, late), (99, on_time), (None, late)],
        4: [(3, late), (1, None)],
    }
    wh = warehouse(
        spark,
        **HOME,
        orders=[{"o_orderkey": key, "o_orderstatus": "F"} for key in lines_by_order],
        lineitem=[
            {
                "l_orderkey": key,
                "l_suppkey": supplier_key,
                "l_commitdate": on_time,
                "l_receiptdate": day,
            }
            for key, lines in lines_by_order.items()
            for supplier_key, day in lines
        ],
    )
    assert collect_tuples(fulfilment.waiting_suppliers(wh, nation="HOME")) == [
        ("s2", 2),
        ("s3", 1),
    ]


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(
            pricing.forecast_revenue(Warehouse.from_folder(spark, small_dir))
        )
    assert "GreaterThanOrEqual(l_shipdate,1994-01-01)" in plan
    assert "LessThanOrEqual(l_shipdate,1994-12-31)" in plan
    assert "GreaterThanOrEqual(l_discount,0.05)" in plan
    assert "LessThan(l_quantity,24.00)" in plan
    assert "l_comment" not in plan


def test_filtered_parts_are_broadcast_to_avoid_shuffling_line_items(spark, small_dir):
    wh = Warehouse.from_folder(spark, small_dir)
    padding_df = spark.range(-300_000, 0).select(F.col("id").alias("p_partkey"))
    large_part_df = stage(
        wh.part.unionByName(padding_df, allowMissingColumns=True), "parts"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        result_df = pricing.small_quantity_revenue(wh.replacing({PART: large_part_df}))
        assert "SortMergeJoin" not in physical_plan(result_df)
    assert collect_tuples(result_df) == collect_tuples(
        pricing.small_quantity_revenue(wh)
    )
