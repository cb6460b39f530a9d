"""Tests that stream results are independent of batching, arrival order, restarts and replays."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderhouse.inputs import LANDING_LINES, REFRESH_FEED, input_path, read_input
from orderhouse.refresh.merge import apply_sets
from orderhouse.schema import LINEITEM
from orderhouse.storage.snapshots import SnapshotFolder
from orderhouse.storage.workspace import stage
from orderhouse.streaming import jobs, orders
from orderhouse.streaming.assembly import read_current_assembly, maintain_assembly
from orderhouse.streaming.loading import load_continuously, read_loaded_lines
from orderhouse.streaming.orders import read_current_orders, maintain_orders
from orderhouse.streaming.pricing import read_current_summary, maintain_summary
from orderhouse.streaming.running import ROCKSDB_STATE_SETTINGS, catch_up, read_stream
from orderhouse.warehouse import Warehouse, table_path
from tests.support import create_arrow_table, create_df, sort_rows

DELIVERIES = ([0, 1], [2], [], [3])


def run_incremental_stream(
    spark, source, table, workspace: Path, make_writer, run=catch_up
) -> str:
    """Stream a table as four interleaved files, one per batch, restarting between deliveries."""
    rows = pq.read_table(source)
    input_dir = workspace / "in"
    output_dir = str(workspace / "out")
    input_dir.mkdir()
    for file_indices in DELIVERIES:
        for i in file_indices:
            pq.write_table(
                rows.take(list(range(i, len(rows), 4))), input_dir / f"{i}.parquet"
            )
        stream_df = read_stream(spark, str(input_dir), table, bytes_per_batch=1)
        run(make_writer(stream_df, folder=output_dir))
    return output_dir


@pytest.fixture
def with_crashes(monkeypatch):
    """Yield a runner that crashes and restarts before publishing batch ID 1 and after ID 2."""
    original_publish = SnapshotFolder.publish
    pending_crashes = {(1, "before"), (2, "after")}

    def maybe_crash(crash_point):
        if crash_point in pending_crashes:
            pending_crashes.remove(crash_point)
            raise SystemError("planned crash")

    def publish_with_crashes(self, tables, after, **metadata):
        maybe_crash((metadata.get("batch_id"), "before"))
        snapshot = original_publish(self, tables, after, **metadata)
        maybe_crash((metadata.get("batch_id"), "after"))
        return snapshot

    def run_with_restart(writer):
        try:
            catch_up(writer)
        except StreamingQueryException as error:
            assert "planned crash" in str(error)
            catch_up(writer)

    monkeypatch.setattr(SnapshotFolder, "publish", publish_with_crashes)
    yield run_with_restart
    assert not pending_crashes


def test_each_input_line_is_loaded_or_quarantined_exactly_once(
    spark, hostile_dir, tmp_path
):
    source = input_path(hostile_dir, LANDING_LINES)
    make_writer = partial(load_continuously, table=LINEITEM)
    output_dir = run_incremental_stream(
        spark, source, LANDING_LINES, tmp_path, make_writer
    )
    loaded_df = read_loaded_lines(spark, LINEITEM, output_dir)
    key_columns = LANDING_LINES.key
    assert sort_rows(loaded_df.select(*key_columns)) == sort_rows(
        spark.read.parquet(source).select(*key_columns)
    )
    outcomes_df = loaded_df.selectExpr(
        "outcome", "reason IS NULL", "line IS NULL"
    ).distinct()
    assert sort_rows(outcomes_df) == [
        ("accepted", True, True),
        ("quarantined", False, False),
    ]


def test_summary_deduplicates_line_items_across_batches(
    spark, hostile_dir, tmp_path, with_crashes
):
    source = table_path(hostile_dir, LINEITEM)
    output_dir = run_incremental_stream(
        spark, source, LINEITEM, tmp_path, maintain_summary, with_crashes
    )
    assert SnapshotFolder(spark, output_dir).latest().number == 4
    expected_df = jobs.stream_pricing_summary(spark, hostile_dir)
    assert sort_rows(read_current_summary(spark, output_dir)) == sort_rows(expected_df)
    assert all(spark.conf.get(name, None) is None for name in ROCKSDB_STATE_SETTINGS)


def test_skew_handling_applies_only_to_hot_keys_and_counts_line_items_once(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()

    def process_batch(name, line_items):
        """Process (order key, line number, quantity) rows and return sorted state update counts."""
        columns = ("l_shipdate", *LINEITEM.key, "l_quantity")
        rows = [dict(zip(columns, ("1995-01-02", *item))) for item in line_items]
        pq.write_table(
            create_arrow_table(LINEITEM, rows), input_dir / f"{name}.parquet"
        )
        stream_df = read_stream(spark, str(input_dir), LINEITEM)
        writer = maintain_summary(
            stream_df, output_dir, backlog=create_df(spark, LINEITEM, rows)
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return sorted(
            state.numRowsUpdated for state in query.lastProgress.stateOperators
        )

    regular_rows = [(order_key, 1, 1) for order_key in range(500)]
    edge_case_rows = [(3, None, 1), (3, None, 1), (4, 1, 2), (5, 1, None)]
    hot_key_rows = [(7, 1, 1), (None, 1, 1)] * 5000
    assert process_batch("empty", []) == [0, 0]
    assert process_batch("plain", regular_rows + edge_case_rows) == [0, 503]
    assert process_batch("flooded", regular_rows + hot_key_rows) == [1, 2]
    assert process_batch("late", [*edge_case_rows, *hot_key_rows[:2], (600, 1, 1)]) == [
        0,
        1,
    ]
    totals_df = read_current_summary(spark, output_dir).select("count_order", "sum_qty")
    assert sort_rows(totals_df) == [(505, 505)]


def test_streamed_orders_match_batch_refresh(
    spark, hostile_dir, tmp_path, with_crashes, monkeypatch
):
    source = input_path(hostile_dir, REFRESH_FEED)
    wh = Warehouse.from_folder(spark, hostile_dir)
    monkeypatch.setattr(orders, "MOST_LOGS", 2)
    make_writer = partial(maintain_orders, stored=wh.orders)
    output_dir = run_incremental_stream(
        spark, source, REFRESH_FEED, tmp_path, make_writer, with_crashes
    )
    batch = apply_sets(
        wh, read_input(spark, hostile_dir, REFRESH_FEED), str(tmp_path / "batch")
    )
    assert sort_rows(read_current_orders(wh.orders, output_dir)) == sort_rows(
        batch["orders"]
    )


def test_order_assembly_is_independent_of_arrival_order(
    spark, hostile_dir, tmp_path, with_crashes
):
    source = input_path(hostile_dir, REFRESH_FEED)
    output_dir = run_incremental_stream(
        spark, source, REFRESH_FEED, tmp_path, maintain_assembly, with_crashes
    )
    expected_df = jobs.stream_order_assembly(spark, hostile_dir)
    assert sort_rows(read_current_assembly(spark, output_dir)) == sort_rows(expected_df)


def test_batch_rewrites_only_affected_partitions(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()

    def process_batch(record_id, *set_nos):
        records = [
            {"set_no": n, "record_id": record_id, "kind": "order"} for n in set_nos
        ]
        pq.write_table(
            create_arrow_table(REFRESH_FEED, records),
            input_dir / f"{record_id}.parquet",
        )
        catch_up(
            maintain_assembly(
                read_stream(spark, str(input_dir), REFRESH_FEED), output_dir
            )
        )
        return SnapshotFolder(spark, output_dir).latest().tables

    before = process_batch(7, 1, 2)
    after = process_batch(3, 2)
    assert {name for name in after if after[name] != before[name]} == {"part=2"}
    assert read_current_assembly(spark, output_dir).count() == 2


def test_orders_are_readable_between_batches_and_reuse_unchanged_files(
    spark, tiny_dir, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    base_df = stage(
        Warehouse.from_folder(spark, tiny_dir).orders.repartition(6), "orders"
    )
    files_by_batch = []
    for i, order in enumerate(base_df.take(2), start=1):
        record = {
            "set_no": 1,
            "record_id": i,
            "kind": "delete",
            "orderkey": order.o_orderkey,
        }
        pq.write_table(
            create_arrow_table(REFRESH_FEED, [record]), input_dir / f"{i}.parquet"
        )
        catch_up(
            maintain_orders(
                read_stream(spark, str(input_dir), REFRESH_FEED), base_df, output_dir
            )
        )
        current_df = Warehouse.open(spark, output_dir).orders
        assert current_df.count() == base_df.count() - i
        files_by_batch.append(set(current_df.inputFiles()))
    assert (
        len(files_by_batch[0]) > 2 and len(files_by_batch[0] - files_by_batch[1]) == 1
    )
