"""Test the single-pass refresh against a record-by-record Python reference implementation."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from orderhouse.audits.business_rules import audit_order_rollups
from orderhouse.generation.refresh_sets import (
    deleted_keys,
    generate_insert_rows,
    write_refresh_sets,
)
from orderhouse.generation.scale import Scale
from orderhouse.generation.tables import WarehouseGenerator
from orderhouse.inputs import REFRESH_FEED, input_path, read_input
from orderhouse.operators.differences import diff_rows
from orderhouse.operators.joins import HotKeys
from orderhouse.refresh.accounts import account_for_deletes, account_for_inserts
from orderhouse.refresh.feed import build_feed_from_files
from orderhouse.refresh.history import pricing_summary_per_set
from orderhouse.refresh.merge import apply_sets, get_latest_deletes, merge_changes
from orderhouse.refresh.segments import write_scripts, write_segmented
from orderhouse.schema import LINEITEM, ORDERS
from orderhouse.sources import insert_script
from orderhouse.sources.database import Database
from orderhouse.sources.lines import read_lines
from orderhouse.sources.refresh_files import import_changes, read_set_lines
from orderhouse.storage.workspace import stage
from orderhouse.warehouse import Warehouse, table_path
from orderhouse.workflows.provisioning import provision_directly
from orderhouse.workflows.refresh_cycle import run_refresh_cycle
from tests.generation_model import ReferenceGenerator
from tests.support import (
    LARGE_TABLE_CONF,
    create_df,
    sort_rows,
    physical_plan,
    settings,
    read_parquet_rows,
    read_text_lines,
    collect_tuples,
    warehouse,
)


def compute_expected_snapshots(data_dir, table, insert_kind):
    """Return the table's expected rows after each refresh set in the feed, keyed by set number."""
    rows, snapshots = read_parquet_rows(table_path(data_dir, table)), {}
    feed = read_parquet_rows(input_path(data_dir, REFRESH_FEED))
    for record in sorted(
        feed, key=lambda r: (r["set_no"], r["kind"] == "delete", r["record_id"])
    ):
        new_row = {name: record.get(name, record["orderkey"]) for name in table.columns}
        key = [new_row[name] for name in table.key]
        if record["kind"] == "delete":
            rows = [row for row in rows if row[table.key[0]] != record["orderkey"]]
        elif record["kind"] == insert_kind and None not in key:
            if all([row[name] for name in table.key] != key for row in rows):
                rows = [*rows, new_row]
        snapshots[record["set_no"]] = rows
    return snapshots


@pytest.fixture(scope="module")
def states(hostile_dir):
    return {
        ORDERS: compute_expected_snapshots(hostile_dir, ORDERS, "order"),
        LINEITEM: compute_expected_snapshots(hostile_dir, LINEITEM, "line"),
    }


@pytest.fixture
def wh(spark, hostile_dir):
    return Warehouse.from_folder(spark, hostile_dir)


@pytest.fixture
def feed(spark, hostile_dir):
    return read_input(spark, hostile_dir, REFRESH_FEED)


@pytest.mark.parametrize("instalments", [[40], [0, 3, 40]])
def test_refresh_result_is_independent_of_batching(
    spark, wh, feed, states, tmp_path, instalments
):
    refreshed_wh = wh
    for last_set in instalments:
        apply_sets(refreshed_wh, feed, str(tmp_path), last_set=last_set)
        refreshed_wh = Warehouse.open(spark, str(tmp_path))
        for table, snapshots in states.items():
            expected = (tuple(row.values()) for row in snapshots[last_set])
            assert sort_rows(refreshed_wh[table]) == sort_rows(expected)
    assert refreshed_wh.customer.count() == wh.customer.count()


def test_incremental_refresh_rewrites_only_files_with_deleted_keys(spark, tmp_path):
    generator = WarehouseGenerator(spark, Scale(40))
    warehouse_dir = str(tmp_path / "data base")
    initial_wh = provision_directly(
        generator, Database(spark, "refreshed_in_place", warehouse_dir)
    )
    changes = [("delete", 1), ("order", 9), ("order", 24_000)]
    records = [
        {"set_no": 1, "record_id": key, "kind": k, "orderkey": key}
        for k, key in changes
    ]
    apply_sets(initial_wh, create_df(spark, REFRESH_FEED, records), warehouse_dir)

    refreshed_wh = Warehouse.open(spark, warehouse_dir)
    for table in (ORDERS, LINEITEM):
        files_before, files_after = (
            set(state[table].inputFiles()) for state in (initial_wh, refreshed_wh)
        )
        assert len(files_before) > 1 and len(files_before - files_after) == 1
    diff_df = diff_rows(initial_wh.orders, refreshed_wh.orders).select(
        "o_orderkey", "surplus"
    )
    assert sorted(collect_tuples(diff_df)) == [(1, -1), (9, 1)]


@pytest.fixture
def numbered(spark):
    """Return a warehouse with orders 0 to 59, two line items each, in one file per table."""
    lines = [
        {"l_orderkey": key, "l_linenumber": line_no}
        for key in range(60)
        for line_no in (1, 2)
    ]
    wh = warehouse(
        spark, orders=[{"o_orderkey": key} for key in range(60)], lineitem=lines
    )
    return wh.replacing(
        {t: stage(wh[t].coalesce(1), t.name) for t in (ORDERS, LINEITEM)}
    )


def create_change_feed(spark, *changes):
    """Create a feed from (set_no, kind, orderkey) tuples, with every line number set to 1."""
    columns = ("record_id", "set_no", "kind", "orderkey", "l_linenumber")
    records = (dict(zip(columns, (i, *change, 1))) for i, change in enumerate(changes))
    return create_df(spark, REFRESH_FEED, records).coalesce(1)


@pytest.mark.parametrize("session_settings", [{}, LARGE_TABLE_CONF])
def test_incremental_batches_write_each_existing_row_once(
    spark, numbered, tmp_path, session_settings
):
    delete_set_by_key = {5: 1, 55: 1, 6: 2, 56: 2, 7: 3, 57: 3}
    changes = [(set_no, "delete", key) for key, set_no in delete_set_by_key.items()]
    feed = create_change_feed(spark, *changes, (3, "delete", 5))
    warehouse_dir = str(tmp_path / "live state")
    with settings(spark, session_settings):
        snapshots = {
            set_no: apply_sets(numbered, feed, warehouse_dir, last_set=set_no)
            for set_no in (1, 2, 3)
        }
    for table, rows_per_order in ((ORDERS, 1), (LINEITEM, 2)):
        for set_no, snapshot in snapshots.items():
            expected = [
                (key,) for key in range(60) if delete_set_by_key.get(key, 4) > set_no
            ] * rows_per_order
            assert sorted(
                collect_tuples(snapshot[table.name].select(table.key[0]))
            ) == sorted(expected)
        files = tmp_path.glob(f"*/tables/{table.name}_*/**/*.parquet")
        assert (
            sum(len(read_parquet_rows(path)) for path in files) == 58 * rows_per_order
        )


def test_pending_delete_is_not_applied_if_removed_from_feed(spark, numbered, tmp_path):
    first_delete = (1, "delete", 1)
    apply_sets(
        numbered,
        create_change_feed(spark, first_delete, (2, "delete", 2)),
        str(tmp_path),
        last_set=1,
    )
    corrected_feed = create_change_feed(
        spark, first_delete, (2, "delete", 3), (2, "order", 2)
    )
    orders_df = apply_sets(numbered, corrected_feed, str(tmp_path))[ORDERS.name]
    expected = [(key, None) for key in range(60) if key not in (1, 3)]
    assert sort_rows(orders_df.select("o_orderkey", "source_set")) == sort_rows(
        expected
    )


def test_merge_shuffles_only_existing_keys_of_inserted_orders(spark, numbered):
    feed = create_change_feed(spark, (1, "line", 5), (1, "line", 99))
    with settings(spark, LARGE_TABLE_CONF):
        merged_df = merge_changes(
            numbered.lineitem, LINEITEM, feed, get_latest_deletes(feed)
        )
        assert "xxhash64(l_orderkey" in physical_plan(merged_df)
    assert collect_tuples(merged_df.filter("source_set = 1").select("l_orderkey")) == [
        (99,)
    ]


def test_merge_pushes_down_changed_key_ranges(spark, numbered, monkeypatch):
    sampled_dfs, original_sample = [], HotKeys._sample
    monkeypatch.setattr(
        HotKeys,
        "_sample",
        lambda self: sampled_dfs.append(self.rows) or original_sample(self),
    )
    feed = create_change_feed(
        spark, (1, "line", 50), (1, "line", 99), (1, "delete", 7), (1, "delete", 9)
    )
    with settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.maxMetadataStringLength": 1000}
    ):
        merged_df = merge_changes(
            numbered.lineitem, LINEITEM, feed, get_latest_deletes(feed)
        )
        plans = [physical_plan(merged_df), "".join(map(physical_plan, sampled_dfs))]
    for min_key, max_key in ((50, 99), (7, 9)):
        pushed_filters = f"GreaterThanOrEqual(l_orderkey,{min_key}),LessThanOrEqual(l_orderkey,{max_key})"
        assert all(pushed_filters in plan for plan in plans)
    assert merged_df.count() == 117


@pytest.mark.parametrize("session_settings", [{}, LARGE_TABLE_CONF])
def test_insert_conflicts_only_on_full_composite_key_match(spark, session_settings):
    keys = (
        [(5, 1)] * 300
        + [(6, line_no) for line_no in range(2, 300)]
        + [(7, None), (None, 1), (8, 1)]
    )
    existing_df = create_df(
        spark, LINEITEM, (dict(zip(LINEITEM.key, key)) for key in keys)
    )
    feed = create_change_feed(
        spark, *((1, "line", order_key) for order_key in (5, 6, 6, 7, None, 9))
    )
    with settings(spark, session_settings):
        merged_df = merge_changes(
            stage(existing_df, "lines"), LINEITEM, feed, get_latest_deletes(feed)
        )
        actual = sort_rows(merged_df.select(*LINEITEM.key))
    assert actual == sort_rows([*keys, (6, 1), (7, 1), (None, 1), (9, 1)])


def test_apply_sets_is_idempotent_and_rejects_out_of_order_sets(wh, feed, tmp_path):
    snapshot = apply_sets(wh, feed, str(tmp_path), first_set=2, last_set=3)
    assert snapshot.notes["applied_sets"] == [2, 3]
    assert apply_sets(wh, feed, str(tmp_path), first_set=2, last_set=3) == snapshot
    with pytest.raises(ValueError, match="set 1 cannot follow set 3"):
        apply_sets(wh, feed, str(tmp_path), first_set=1)

    invalid_condition = "kind NOT IN ('order', 'line', 'delete') OR kind = 'line' AND l_linenumber IS NULL"
    expected = sort_rows(feed.filter("set_no IN (2, 3)").filter(invalid_condition))
    assert expected and sort_rows(snapshot["quarantine_1"].drop("reason")) == expected


@pytest.mark.parametrize(
    ("kinds", "account", "effect"),
    [
        ("kind != 'delete'", account_for_inserts, "inserted > 0"),
        ("kind = 'delete'", account_for_deletes, "orders_removed + lines_removed > 0"),
    ],
)
def test_replaying_applied_changes_is_noop(wh, feed, tmp_path, kinds, account, effect):
    refreshed_wh = wh.with_snapshot(apply_sets(wh, feed.filter(kinds), str(tmp_path)))
    assert not account(wh, feed).filter(effect).isEmpty()
    assert account(refreshed_wh, feed).filter(effect).isEmpty()


def test_pricing_summary_per_set_matches_snapshot_line_counts(wh, feed, states):
    expected = Counter(
        (set_no, line["l_returnflag"], line["l_linestatus"])
        for set_no, lines in states[LINEITEM].items()
        for line in lines
        if line["l_shipdate"] and line["l_shipdate"] <= date(1998, 9, 2)
    )
    summary = collect_tuples(pricing_summary_per_set(wh.lineitem, feed))
    assert {row[:3]: row[3] for row in summary} == expected


def test_overwriting_one_set_partition_preserves_other_sets(spark, tmp_path):
    def write_records(*records):
        rows = [record | {"record_id": i} for i, record in enumerate(records)]
        write_segmented(create_df(spark, REFRESH_FEED, rows), str(tmp_path), 1, 2)

    order = {"set_no": 1, "kind": "order", "orderkey": 9}
    deletes = ({"set_no": 2, "kind": "delete", "orderkey": key} for key in (1, 2, 3))
    write_records(
        order | {"o_comment": "a|b\r\n"}, order | {"o_comment": "resent"}, *deletes
    )
    assert read_text_lines(tmp_path / "set_no=2/file=delete.u2.2") == ["3|"]
    write_records({"set_no": 2, "kind": "delete", "orderkey": 5})
    assert read_text_lines(tmp_path) == ["9||||||||a b  |", "5|"]


def test_generated_refresh_files_apply_to_generated_warehouse(spark, tmp_path):
    generator = WarehouseGenerator(spark, Scale(40))
    refresh_dir = str(tmp_path / "files")
    write_refresh_sets(
        generator, refresh_dir, [1, 2], insert_segments=4, delete_segments=3
    )
    write_refresh_sets(generator, refresh_dir, [2], insert_segments=2)
    feed = build_feed_from_files(
        import_changes(read_lines(spark, refresh_dir), str(tmp_path / "changes"))
    )
    initial_wh = generator.warehouse()
    refreshed_wh = initial_wh.with_snapshot(
        apply_sets(initial_wh, feed, str(tmp_path / "refreshed"))
    )

    deleted_order_keys = {
        row.orderkey for row in deleted_keys(generator, [1, 2]).collect()
    }
    expected = [
        order
        for order in collect_tuples(initial_wh.orders)
        if order[0] not in deleted_order_keys
    ]
    expected += collect_tuples(
        generate_insert_rows(generator, ORDERS, [1, 2]).select(ORDERS.columns)
    )
    assert len(expected) == generator.scale.orders
    assert sort_rows(refreshed_wh.orders) == sort_rows(expected)
    assert audit_order_rollups(refreshed_wh).isEmpty()


def test_late_arriving_records_for_applied_set_are_rejected(wh, feed, tmp_path):
    apply_sets(wh, feed.filter("record_id % 2 = 0"), str(tmp_path))
    with pytest.raises(ValueError, match="applied with other records"):
        apply_sets(wh, feed, str(tmp_path))


def test_rows_excluded_by_prefilter_bypass_large_delete_join(spark, wh, feed, states):
    with settings(spark, LARGE_TABLE_CONF):
        merged_df = merge_changes(
            wh.lineitem, LINEITEM, feed, get_latest_deletes(feed)
        ).select(LINEITEM.columns)
        assert "xxhash64(l_orderkey" in physical_plan(merged_df)
    expected = (tuple(row.values()) for row in states[LINEITEM][40])
    assert sort_rows(merged_df) == sort_rows(expected)


def test_insert_scripts_round_trip_and_quarantine_rows_with_newlines(spark, tmp_path):
    line = {
        "set_no": 1,
        "kind": "line",
        "orderkey": 9,
        "l_linenumber": 1,
        "l_quantity": 3,
    }
    records = [
        line | {"l_comment": "it's|\\"},
        line,
        line | {"set_no": 2, "l_comment": "a\nb"},
    ]
    feed = create_df(
        spark, REFRESH_FEED, [row | {"record_id": i} for i, row in enumerate(records)]
    )
    script_lines = read_set_lines(spark, write_scripts(feed, str(tmp_path), 2))
    (parsed,) = insert_script.parse(script_lines, LINEITEM).collect()
    assert (
        parsed.l_comment == "it's|\\"
        and "VALUES (9, NULL, NULL, 1, 3, NULL" in parsed.line
    )
    assert [
        row["l_comment"] for row in read_parquet_rows(tmp_path / "quarantine/set_no=2")
    ] == ["a\nb"]


def test_file_based_refresh_cycle_reports_lifecycle_of_every_order(spark, tmp_path):
    generator = WarehouseGenerator(spark, Scale(10))
    reference = ReferenceGenerator(10, generator.vocabulary)

    def build_expected_row(order_no, gap, unit, insert_set, delete_set):
        quantities = (
            [] if delete_set else [line[4] for line in reference.lineitem(unit)]
        )
        key = 32 * (order_no // 8) + 8 * gap + order_no % 8
        return key, insert_set, delete_set, len(quantities), sum(quantities) or None

    expected = [
        build_expected_row(n, 0, n, None, (n + 1) // 2 if n <= 6 else None)
        for n in range(1, 1501)
    ]
    expected += [
        build_expected_row(n, 1, 1500 + n, (n + 1) // 2, None) for n in range(1, 7)
    ]
    lifecycle_df = run_refresh_cycle(
        generator, 3, str(tmp_path), "whole_cycle", final_pipe=False
    )
    assert sorted(collect_tuples(lifecycle_df)) == sorted(expected)
    assert read_text_lines(tmp_path / "sets/set_no=1/file=delete.u1.1") == ["1", "2"]
