"""Audit and comparison jobs that run on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.audits import constraints
from orderhouse.audits.business_rules import audit_line_rules, audit_order_rollups
from orderhouse.audits.columns import audit_columns
from orderhouse.audits.comparison import all_pairs, compare
from orderhouse.audits.control_copies import verify_copies
from orderhouse.audits.foreign_keys import (
    audit_foreign_keys,
    audit_unreferenced_parents,
)
from orderhouse.audits.primary_keys import audit_primary_keys
from orderhouse.audits.tolerance import classes_from_lists
from orderhouse.audits.violations import FINDINGS, save_violations
from orderhouse.inputs import LANDING_LINES, NAMED_LISTS, RESULT_LINES, read_input
from orderhouse.schema import ORDERS
from orderhouse.sources.lines import filter_table_lines
from orderhouse.storage.workspace import new_work_folder
from orderhouse.warehouse import Warehouse


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting primary keys per table."""
    return audit_primary_keys(Warehouse.from_folder(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows per foreign key."""
    return audit_foreign_keys(Warehouse.from_folder(spark, data_dir))


def check_unreferenced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreferenced customers, orders, parts and suppliers per foreign key."""
    return audit_unreferenced_parents(Warehouse.from_folder(spark, data_dir))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NOT NULL and size violations per column."""
    return audit_columns(Warehouse.from_folder(spark, data_dir))


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all rows that violate a constraint and return violations by key, rule and subject."""
    wh = Warehouse.from_folder(spark, data_dir)
    return save_violations(wh, new_work_folder(spark, "violations"))[FINDINGS]


def check_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items by validation result for each range, price, date and flag rule."""
    return audit_line_rules(Warehouse.from_folder(spark, data_dir))


def check_order_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total or status does not match their line items."""
    return audit_order_rollups(Warehouse.from_folder(spark, data_dir))


def check_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivered control copy against the stored orders."""
    control_lines = filter_table_lines(
        read_input(spark, data_dir, LANDING_LINES), "sample", ORDERS
    )
    return verify_copies(
        control_lines, Warehouse.from_folder(spark, data_dir).orders, ORDERS
    )


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a warehouse that satisfies its constraints and summarize the removed rows."""
    wh = Warehouse.from_folder(spark, data_dir)
    folder = new_work_folder(spark, "enforced")
    return constraints.describe_enforcement(constraints.enforce_constraints(wh, folder))


def compare_results(
    spark: SparkSession, data_dir: str, expected: str = "alder", actual: str = "birch"
) -> DataFrame:
    """Return all differences between two systems' results and save counts alongside the logs."""
    lines = read_input(spark, data_dir, RESULT_LINES)
    folder = new_work_folder(spark, "comparison")
    classes = classes_from_lists(read_input(spark, data_dir, NAMED_LISTS))
    comparison = compare(lines, classes, [(expected, actual)], folder)
    comparison.tally().write.parquet(f"{folder}/tally")
    return comparison.findings.drop("system_a", "system_b")


def compare_all_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count differences per query for every pair of systems."""
    lines = read_input(spark, data_dir, RESULT_LINES)
    folder = new_work_folder(spark, "comparison")
    classes = classes_from_lists(read_input(spark, data_dir, NAMED_LISTS))
    systems = [name for (name,) in lines.select("system_name").distinct().collect()]
    return (
        compare(lines, classes, all_pairs(systems), folder).tally().drop("unacceptable")
    )
