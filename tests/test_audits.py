"""Tests that audits detect injected violations and enforcement removes exactly the invalid rows."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from orderhouse.audits import jobs
from orderhouse.audits.business_rules import audit_order_rollups
from orderhouse.audits.columns import audit_columns
from orderhouse.audits.constraints import describe_enforcement, enforce_constraints
from orderhouse.audits.control_copies import verify_copies
from orderhouse.audits.foreign_keys import audit_foreign_keys, orphan_rows
from orderhouse.audits.primary_keys import audit_primary_keys, repeated_keys
from orderhouse.crosscheck import expected_sql
from orderhouse.schema import FOREIGN_KEYS, LINEITEM, PART, PARTSUPP, TABLES
from orderhouse.sources import delimited
from orderhouse.sources.lines import read_lines
from orderhouse.storage.quarantine import quarantine_name
from orderhouse.warehouse import Warehouse
from tests.support import assert_matches_sql, settings, collect_tuples, warehouse


def test_duplicate_keys_conflict_only_if_rows_differ(spark):
    comments_by_key = {
        1: [None, None],
        2: [None, ""],
        3: ["a", "a", "a "],
        4: ["alone"],
    }
    partsupp_rows = [
        {"ps_partkey": 7, "ps_suppkey": key, "ps_comment": comment}
        for key, comments in comments_by_key.items()
        for comment in comments
    ]
    wh = warehouse(spark, partsupp=partsupp_rows)
    duplicates = {
        table: sorted(collect_tuples(keys_df))
        for table, keys_df in repeated_keys(wh).items()
    }
    assert duplicates == {PARTSUPP: [(7, 1, 2), (7, 2, 2), (7, 3, 3)]}
    assert ("partsupp", 8, 4, 3, 2, 4) in collect_tuples(audit_primary_keys(wh))


def test_lineitem_is_orphan_if_composite_key_is_missing_from_partsupp(spark):
    key_pairs = [(1, 1), (1, 2), (1, 2), (None, 2), (1, None)]
    wh = warehouse(
        spark,
        partsupp=[{"ps_partkey": key, "ps_suppkey": key} for key in (1, 1, 2)],
        lineitem=[
            {"l_partkey": part, "l_suppkey": supplier} for part, supplier in key_pairs
        ],
    )
    (foreign_key,) = (fk for fk in FOREIGN_KEYS if fk.parent == PARTSUPP)
    assert collect_tuples(
        orphan_rows(wh, foreign_key).select(*foreign_key.columns)
    ) == [(1, 2), (1, 2)]


def test_column_audit_checks_code_point_length_and_decimal_overflow(spark):
    wh = warehouse(spark, part=[{"p_brand": "😀" * length} for length in (10, 11)])
    overflow_price = F.lit(Decimal("-10000000000000.00"))
    overflow_wh = wh.replacing(
        {PART: wh.part.withColumn("p_retailprice", overflow_price)}
    )
    findings = set(
        collect_tuples(audit_columns(overflow_wh).filter("size_violations > 0"))
    )
    assert findings == {
        ("part", "p_brand", 0, 1, 11),
        ("part", "p_retailprice", 0, 2, None),
    }


def test_negative_charge_is_truncated_toward_zero_twice(spark):
    line = {
        "l_orderkey": 1,
        "l_extendedprice": "-10.99",
        "l_discount": "0.05",
        "l_tax": "0.08",
    }
    wh = warehouse(spark, orders=[{"o_orderkey": 1}], lineitem=[line, line])
    (finding,) = audit_order_rollups(wh).collect()
    assert (finding.line_count, finding.expected_total) == (1, Decimal("-11.27"))


def test_export_matches_source_table(spark, hostile_dir, tmp_path):
    source_df = Warehouse.from_folder(spark, hostile_dir).lineitem.distinct()
    delimited.export(source_df, LINEITEM, str(tmp_path))
    verdicts_df = verify_copies(
        read_lines(spark, str(tmp_path), "lineitem"), source_df, LINEITEM
    )
    assert collect_tuples(verdicts_df.select("verdict", "differing").distinct()) == [
        ("equal", None)
    ]


def test_enforcement_is_lossless_and_idempotent(spark, hostile_dir, tmp_path):
    original_wh = Warehouse.from_folder(spark, hostile_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        published = enforce_constraints(original_wh, str(tmp_path))
    summary_df = describe_enforcement(published)
    assert_matches_sql(summary_df, expected_sql(jobs.enforce_constraints), hostile_dir)
    for table in TABLES:
        row_counts = Counter(collect_tuples(published[table.name]))
        for *row, _, copies in collect_tuples(published[quarantine_name(table.name)]):
            row_counts[tuple(row)] += copies
        assert row_counts == Counter(collect_tuples(original_wh[table]))

    cleaned_wh = Warehouse.open(spark, str(tmp_path))
    assert not cleaned_wh.lineitem.isEmpty()
    assert (
        audit_foreign_keys(cleaned_wh).filter("orphan_rows + null_rows > 0").isEmpty()
    )
    rerun_summary_df = describe_enforcement(
        enforce_constraints(cleaned_wh, str(tmp_path))
    )
    assert all(row.rows_in == row.row_count for row in rerun_summary_df.collect())
