"""CLI command handlers. Each handler's docstring is also its help text."""

from __future__ import annotations

from argparse import Namespace
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession

from orderhouse.audits.business_rules import audit_line_rules, audit_order_rollups
from orderhouse.audits.columns import audit_columns
from orderhouse.audits.comparison import compare_folders
from orderhouse.audits.constraints import describe_enforcement, enforce_constraints
from orderhouse.audits.foreign_keys import audit_foreign_keys
from orderhouse.audits.primary_keys import audit_primary_keys
from orderhouse.audits.tolerance import standard_classes
from orderhouse.audits.violations import save_violations
from orderhouse.generation.files import write_files
from orderhouse.generation.refresh_sets import write_refresh_sets
from orderhouse.generation.tables import WarehouseGenerator
from orderhouse.generation.vocabulary import Vocabulary
from orderhouse.inputs import REFRESH_FEED, SESSION_REQUESTS
from orderhouse.plans.catalogue import STANDARD_GEO_PARAMETERS
from orderhouse.plans.pricing import pricing_summary
from orderhouse.refresh.merge import apply_files, apply_sets
from orderhouse.registry import discover_jobs
from orderhouse.sources import (
    clustered,
    columns,
    delimited,
    insert_script,
    jdbc,
    loading,
)
from orderhouse.sources.answer_sets import write_answer_set
from orderhouse.sources.bulk_export import export_tables
from orderhouse.sources.database import Database
from orderhouse.sources.formats import DELIMITED, INSERT
from orderhouse.sources.lines import read_lines
from orderhouse.storage.drafts import StagedOutput
from orderhouse.storage.workspace import stage
from orderhouse.warehouse import Warehouse
from orderhouse.workflows import qualification
from orderhouse.workflows.concurrent_sessions import run_sessions, serve_requests
from orderhouse.workflows.provisioning import provision_through_files
from orderhouse.workflows.query_suite import run_queries
from orderhouse.workflows.random_parameters import ParameterChoices, sample_parameters
from orderhouse.workflows.report_suite import run_reports
from orderhouse.workflows.requests import read_requests

MAX_PRINTED_ROWS = 200
PARSERS = {DELIMITED: delimited.parse, INSERT: insert_script.parse}
OTHER_EXPORTS = {INSERT: insert_script.export, "columns": columns.split_columns}
# Audit name -> (audit function, SQL predicate that selects failing result rows).
AUDITS = {
    "primary-keys": (audit_primary_keys, "repeated_keys > 0"),
    "foreign-keys": (audit_foreign_keys, "orphan_rows > 0"),
    "columns": (audit_columns, "null_violations + size_violations > 0"),
    "line-rules": (audit_line_rules, "failed > 0"),
    "order-totals": (audit_order_rollups, "true"),
}


def _show(df: DataFrame, title: str | None = None) -> None:
    if title:
        print(title)
    df.show(MAX_PRINTED_ROWS, truncate=False)


def _show_check(
    results_df: DataFrame, failure_condition: str, title: str | None = None
) -> int:
    """Print check results and return 1 if any row matches `failure_condition`, otherwise 0."""
    results_df = stage(results_df, "check")
    _show(results_df.orderBy(*results_df.columns), title)
    return int(not results_df.filter(failure_condition).isEmpty())


def _save_result(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Save the full result to `<output_dir>/<name>` and read it back; printing truncates it."""
    staging = StagedOutput(df.sparkSession, output_dir)
    df.write.parquet(staging / name)
    return df.sparkSession.read.schema(df.schema).parquet(staging.publish(name))


def _build_generator(spark: SparkSession, args: Namespace) -> WarehouseGenerator:
    vocabulary = Vocabulary.standard()
    if args.lists:
        vocabulary = vocabulary.taking(
            Vocabulary.from_table(spark.read.parquet(args.lists))
        )
    return WarehouseGenerator(
        spark, args.scale, vocabulary, args.weighted, args.wide_keys
    )


def generate(spark: SparkSession, args: Namespace) -> None:
    """Generate tables as chunked text files."""
    options = (args.tables, args.chunks, args.chunk, args.format, args.force)
    for paths in write_files(
        _build_generator(spark, args), args.output, *options
    ).values():
        print(*paths, sep="\n")


def generate_refresh(spark: SparkSession, args: Namespace) -> None:
    """Generate refresh sets as segmented text files."""
    segments = (args.insert_segments, args.delete_segments)
    write_refresh_sets(
        _build_generator(spark, args), args.output, args.sets, *segments, args.format
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load text files into the eight tables of a database."""
    parse = PARSERS[args.format]
    _show(
        loading.load_folder(
            spark, args.files, args.database, args.output, parse
        ).report()
    )


def reload(spark: SparkSession, args: Namespace) -> None:
    """Empty a database and load regions, nations and suppliers by the forgiving rules."""
    source = loading.source_from_folder(spark, args.files)
    database = Database(spark, args.database, args.output)
    load_result = loading.reload_leniently(
        source, database, strict=args.strict, limit=args.limit
    )
    _show(load_result.report())


def provision(spark: SparkSession, args: Namespace) -> None:
    """Generate files, load them into <output>/tables and print the pricing summary."""
    database = Database(spark, args.database, f"{args.output}/tables")
    _show(
        provision_through_files(
            _build_generator(spark, args), f"{args.output}/files", database
        )
    )
    _show(pricing_summary(database.warehouse()))


def export(spark: SparkSession, args: Namespace) -> None:
    """Write tables as text files, or as one output per column."""
    wh = Warehouse.open(spark, args.warehouse)
    if args.format in OTHER_EXPORTS:
        for table in args.tables:
            print(OTHER_EXPORTS[args.format](wh[table], table, args.output))
    else:
        print(
            export_tables(
                wh, args.output, args.tables, final_pipe=args.format == DELIMITED
            )
        )


def export_jdbc(spark: SparkSession, args: Namespace) -> None:
    """Copy the tables to the database in the setting spark.orderhouse.jdbc.url."""
    if spark.conf.get(jdbc.URL_SETTING, None) is None:
        raise ValueError(f"name the database in the setting {jdbc.URL_SETTING}")
    wh = Warehouse.open(spark, args.warehouse)
    _show(jdbc.copy_warehouse(wh, jdbc.JdbcTarget.from_session(spark)))


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the tables for date-range reads and key lookups."""
    database = Database(spark, args.database, args.output)
    clustered.cluster(
        Warehouse.open(spark, args.warehouse), database, buckets=args.buckets
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run business queries and save their answer sets."""
    wh = Warehouse.open(spark, args.warehouse)
    defaults = STANDARD_GEO_PARAMETERS if args.standard_places else {}
    if args.seed is not None:
        defaults = sample_parameters(
            Random(args.seed), ParameterChoices.drawn_from(wh, args.seed)
        )
    parameters = {query_no: dict(values) for query_no, values in defaults.items()}
    for query_no, name, value in args.set:
        parameters.setdefault(query_no, {})[name] = value
    _show(
        run_queries(wh, args.output, args.queries, parameters, args.force).orderBy(
            "query_no"
        )
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Print the four standard reports."""
    for title, df in run_reports(spark, args.warehouse).items():
        _show(df, title)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a query of your own on the eight tables."""
    Warehouse.open(spark, args.warehouse).create_views()
    result_df = spark.sql(args.statement)
    if args.output:
        print(write_answer_set(result_df, args.output, "result.out"))
    else:
        _show(result_df)


def audit(spark: SparkSession, args: Namespace) -> int:
    """Check keys, columns and business rules."""
    wh = Warehouse.open(spark, args.warehouse).pinned()
    results = {name: AUDITS[name][0](wh) for name in args.checks}
    if args.output:
        results = {
            name: _save_result(df, args.output, name) for name, df in results.items()
        }
        save_violations(wh, f"{args.output}/violations")
    return max(_show_check(df, AUDITS[name][1], name) for name, df in results.items())


def enforce(spark: SparkSession, args: Namespace) -> None:
    """Publish the tables without the rows that break a constraint."""
    snapshot = enforce_constraints(Warehouse.open(spark, args.warehouse), args.output)
    _show(describe_enforcement(snapshot))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply refresh sets and publish the refreshed tables."""
    wh = Warehouse.open(spark, args.warehouse)
    set_range = {"first_set": args.first_set, "last_set": args.last_set}
    if args.files:
        snapshot = apply_files(
            wh, read_lines(spark, args.changes), args.output, **set_range
        )
    else:
        feed_df = spark.read.schema(REFRESH_FEED.ddl).parquet(args.changes)
        snapshot = apply_sets(wh, feed_df, args.output, **set_range)
    print(f"snapshot {snapshot.number} has the sets {snapshot.notes['applied_sets']}")


def compare(spark: SparkSession, args: Namespace) -> int:
    """Compare the answer sets of two or more systems."""
    answer_dirs = dict(args.systems)
    if len(answer_dirs) < 2:
        raise ValueError("name at least two systems")
    pairs = list(combinations(answer_dirs, 2))
    comparison = compare_folders(
        spark, answer_dirs, standard_classes(spark), args.output, pairs
    )
    return _show_check(comparison.tally(), "unacceptable > 0")


def qualify(spark: SparkSession, args: Namespace) -> int:
    """Build scale factor 1 and judge its answers by the published ones."""
    database = Database(spark, "orderhouse_qualification", f"{args.output}/tables")
    results_df = qualification.qualify(
        database,
        f"{args.output}/answers",
        standard_classes(spark),
        published_folder=args.published,
    )
    return _show_check(results_df, "verdict = 'failed'")


def sessions(spark: SparkSession, args: Namespace) -> None:
    """Time several users' queries while refresh sets are being applied."""
    feed_df = spark.read.schema(REFRESH_FEED.ddl).parquet(args.feed)
    wh = Warehouse.open(spark, args.warehouse)
    if args.requests:
        requests = read_requests(
            spark.read.schema(SESSION_REQUESTS.ddl).parquet(args.requests)
        )
        log_df = serve_requests(wh, feed_df, args.output, requests)
    else:
        log_df = run_sessions(wh, feed_df, args.output, args.users, args.refreshes)
    _show(_save_result(log_df, args.output, "log").drop("fingerprint"))


def job(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job on a data folder."""
    jobs = discover_jobs()
    if args.name not in jobs:
        raise ValueError(f"unknown job {args.name!r}; choose from {', '.join(jobs)}")
    result_df = jobs[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)
