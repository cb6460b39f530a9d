"""Test reading query requests from a table and running each against its requested snapshot."""

from __future__ import annotations

from datetime import date

import pytest

from orderhouse.cli import main
from orderhouse.inputs import REFRESH_FEED, SESSION_REQUESTS, input_path, read_input
from orderhouse.operators.differences import fingerprint
from orderhouse.plans.catalogue import QUERIES
from orderhouse.refresh.merge import apply_sets
from orderhouse.warehouse import Warehouse
from orderhouse.workflows.concurrent_sessions import serve_requests
from orderhouse.workflows.requests import (
    PARAMETER_COLUMNS,
    REQUIRED_COLUMNS,
    parse_query_parameters,
    read_requests,
)
from tests.support import collect_tuples, warehouse


def create_requests_df(spark, *rows):
    """Create a DataFrame from (request_id, session_no, query_no, after_set, extra columns dict) tuples."""
    records = [dict(zip(REQUIRED_COLUMNS, row)) | row[-1] for row in rows]
    return spark.createDataFrame(records, SESSION_REQUESTS.ddl).coalesce(1)


def test_sample_requests_cover_all_query_parameters(spark, tiny_dir):
    requests = read_requests(read_input(spark, tiny_dir, SESSION_REQUESTS))
    covered_parameters = {
        (request.query_no, name) for request in requests for name in request.parameters
    }
    assert covered_parameters == {
        (query_no, name) for query_no in QUERIES for name in PARAMETER_COLUMNS[query_no]
    }


def test_request_columns_are_parsed_into_query_parameters():
    assert parse_query_parameters(1, {"day": date(1998, 9, 2), "region": "unused"}) == {
        "days_back": 90
    }
    assert parse_query_parameters(3, {"day": None, "segment": ""}) == {"segment": ""}
    assert parse_query_parameters(16, {"sizes": [9, None, 3, 9]}) == {"sizes": [3, 9]}
    assert parse_query_parameters(19, {"brand2": "B", "quantity3": 0}) == {
        "brands": ["Brand#12", "B", "Brand#34"],
        "quantities": [1, 10, 0],
    }


@pytest.mark.parametrize("row", [(1, 1, 23, 0, {}), (1, None, 6, 0, {})])
def test_invalid_request_is_rejected(spark, row):
    with pytest.raises(ValueError, match="no query 23|no session_no"):
        read_requests(create_requests_df(spark, row))


def test_trade_volume_excludes_domestic_shipments(spark):
    line = {
        "l_orderkey": 1,
        "l_shipdate": "1995-06-01",
        "l_extendedprice": 10,
        "l_discount": 0,
    }
    wh = warehouse(
        spark,
        nation=[
            {"n_nationkey": 1, "n_name": "HOME"},
            {"n_nationkey": 2, "n_name": "AWAY"},
        ],
        supplier=[{"s_suppkey": key, "s_nationkey": key} for key in (1, 2)],
        customer=[{"c_custkey": 1, "c_nationkey": 1}],
        orders=[{"o_orderkey": 1, "o_custkey": 1}],
        lineitem=[line | {"l_suppkey": key} for key in (1, 2)],
    )
    assert collect_tuples(QUERIES[7](wh, nation="HOME", partner="AWAY")) == [
        ("AWAY", "HOME", 1995, 10)
    ]
    assert QUERIES[7](wh, nation="HOME", partner="HOME").isEmpty()


def test_empty_request_list_writes_no_output(spark, tiny_dir, tmp_path):
    wh = Warehouse.from_folder(spark, tiny_dir)
    feed = read_input(spark, tiny_dir, REFRESH_FEED)
    assert serve_requests(wh, feed, str(tmp_path), []).isEmpty()
    assert not any(tmp_path.iterdir())


def test_request_replay_matches_serial_execution(spark, tiny_dir, tmp_path):
    create_requests_df(
        spark,
        (30, 1, 1, 0, {}),
        (10, 1, 1, 99, {}),
        (20, 1, 1, 2, {}),
        (40, 7, 1, 2, {"day": date(1995, 12, 1)}),
        (50, 7, 12, 0, {"modes": [None]}),
    ).write.parquet(f"{tmp_path}/asked")
    feed_path = input_path(tiny_dir, REFRESH_FEED)
    command = (
        f"sessions {tiny_dir} {feed_path} {tmp_path}/live --requests {tmp_path}/asked"
    )
    assert main(command.split()) == 0
    log = spark.read.parquet(f"{tmp_path}/live/log").orderBy("request_id").collect()
    actual = [(entry.session_no, entry.position, entry.last_set) for entry in log]
    assert actual == [(1, 1, 6), (1, 2, 2), (1, 3, None), (7, 1, 2), (7, 2, None)]
    assert log[-1].row_count == 0

    wh = Warehouse.from_folder(spark, tiny_dir)
    feed = read_input(spark, tiny_dir, REFRESH_FEED)
    snapshots = {None: wh}
    for set_no in (2, 6):
        snapshots[set_no] = wh.with_snapshot(
            apply_sets(wh, feed, f"{tmp_path}/{set_no}", last_set=set_no)
        )
    for entry, days_back in zip(log, (90, 90, 90, 1096)):
        expected_df = QUERIES[1](snapshots[entry.last_set], days_back=days_back)
        assert (
            expected_df.agg(fingerprint(expected_df.columns)).first()[0]
            == entry.fingerprint
        )
    assert len({entry.fingerprint for entry in log}) == len(log)
