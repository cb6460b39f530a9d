"""Tests for the audit and export outputs consumed by users and downstream programs."""

from __future__ import annotations

from collections import Counter

from orderhouse.audits.columns import audit_columns
from orderhouse.audits.foreign_keys import audit_foreign_keys
from orderhouse.audits.primary_keys import audit_primary_keys
from orderhouse.audits.violations import FINDINGS, offenders_name, save_violations
from orderhouse.schema import LINEITEM, TABLES
from orderhouse.sources.answer_sets import write_answer_set
from orderhouse.sources.bulk_export import (
    MANIFEST_FILE,
    summarize_export,
    export_tables,
)
from orderhouse.warehouse import Warehouse
from tests.support import read_text_lines


def test_saved_violation_counts_match_audits(spark, hostile_dir, tmp_path):
    wh = Warehouse.from_folder(spark, hostile_dir)
    expected = Counter()
    actual = Counter()
    for row in audit_columns(wh).collect():
        expected[row.table_name, "null", row.column_name] = row.null_violations
        expected[row.table_name, "size", row.column_name] = row.size_violations
    for row in audit_primary_keys(wh).collect():
        duplicate_key_row_count = row.repeated_keys + row.surplus_rows
        expected[row.table_name, "repeated_key", "primary_key"] = (
            duplicate_key_row_count
        )
    for row in audit_foreign_keys(wh).collect():
        expected[row.child_table, "orphan", row.parent_table] = row.orphan_rows

    saved = save_violations(wh, str(tmp_path))
    for row in saved[FINDINGS].collect():
        actual[row.table_name, row.rule_name, row.subject] += row.row_count
    assert actual == +expected and len({rule for _, rule, _ in actual}) == 4
    assert saved[offenders_name(LINEITEM)].columns == [
        *LINEITEM.columns,
        "rule_name",
        "subject",
    ]


def test_reexport_manifest_lists_each_file_once_in_load_order(
    spark, hostile_dir, tmp_path
):
    wh = Warehouse.from_folder(spark, hostile_dir)
    export_tables(wh, str(tmp_path), final_pipe=False)
    export_tables(wh, str(tmp_path))
    entries = [
        line.split("|") for line in (tmp_path / MANIFEST_FILE).read_text().splitlines()
    ]
    assert list(dict(entries)) == [table.name for table in TABLES]
    for totals in summarize_export(spark, str(tmp_path)).collect():
        files = [tmp_path / file for name, file in entries if name == totals.table_name]
        assert totals.byte_count == sum(file.stat().st_size for file in files)
        assert (
            totals.row_count + totals.set_aside
            == wh[TABLES[totals.load_order - 1]].count()
        )


def test_doubles_round_trip_through_answer_file(spark, tmp_path):
    values = [0.16104512345678901, 1 / 3e4, -2e8 / 3, 100.0, 0.0, 1e300, 5e-324]
    write_answer_set(
        spark.createDataFrame(list(zip(values)), "share double"), str(tmp_path), "a"
    )
    assert list(map(float, read_text_lines(tmp_path)[1:])) == values
