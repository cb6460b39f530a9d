"""Workflow jobs for a data directory. Output files and databases go to the shared workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.audits.tolerance import classes_from_lists
from orderhouse.generation.tables import WarehouseGenerator
from orderhouse.generation.vocabulary import Vocabulary
from orderhouse.inputs import NAMED_LISTS, REFRESH_FEED, SESSION_REQUESTS, read_input
from orderhouse.plans.pricing import PRICING_GROUP, pricing_summary
from orderhouse.sources.database import Database
from orderhouse.storage.workspace import unique_name, new_work_folder
from orderhouse.warehouse import Warehouse
from orderhouse.workflows.concurrent_sessions import run_sessions, serve_requests
from orderhouse.workflows.provisioning import provision_through_files
from orderhouse.workflows.qualification import qualify
from orderhouse.workflows.query_suite import run_queries
from orderhouse.workflows.refresh_cycle import run_refresh_cycle
from orderhouse.workflows.report_suite import to_long_format, run_reports
from orderhouse.workflows.requests import read_requests


def run_query_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the results of all 22 business queries and return the size of each."""
    return run_queries(
        Warehouse.from_folder(spark, data_dir), new_work_folder(spark, "answers")
    )


def run_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four post-load reports and return their key metrics."""
    return to_long_format(run_reports(spark, f"{data_dir}/"))


def generate_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate files, load them into a new database, and report pricing totals from it."""
    database = Database.in_workspace(spark, "generated")
    folder = new_work_folder(spark, "files")
    provision_through_files(
        WarehouseGenerator.mirroring(spark, data_dir), folder, database
    )
    summary = pricing_summary(database.warehouse())
    return summary.select(*PRICING_GROUP, "count_order", "sum_qty", "sum_base_price")


def generate_load_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate, load and apply 150 refresh sets via files, and return each order's final state."""
    generator = WarehouseGenerator.mirroring(spark, data_dir)
    folder = new_work_folder(spark, "cycle")
    return run_refresh_cycle(
        generator, 150, folder, unique_name("cycle"), final_pipe=False
    )


def qualify_against_published_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scale factor 1 from the input lists and validate it against the published answers."""
    lists = read_input(spark, data_dir, NAMED_LISTS)
    database = Database.in_workspace(spark, "qualification")
    folder = new_work_folder(spark, "answers")
    return qualify(
        database, folder, classes_from_lists(lists), Vocabulary.from_table(lists)
    )


def run_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 22 queries in three concurrent sessions during refreshes and return the query log."""
    wh = Warehouse.from_folder(spark, data_dir)
    feed = read_input(spark, data_dir, REFRESH_FEED)
    return run_sessions(wh, feed, new_work_folder(spark, "sessions")).drop("seconds")


def replay_session_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored session requests during refreshes, each against the snapshot it specifies."""
    wh = Warehouse.from_folder(spark, data_dir)
    feed = read_input(spark, data_dir, REFRESH_FEED)
    requests = read_requests(read_input(spark, data_dir, SESSION_REQUESTS))
    return serve_requests(wh, feed, new_work_folder(spark, "sessions"), requests).drop(
        "seconds"
    )
