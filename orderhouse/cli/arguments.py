"""The commands' arguments."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from typing import Any

from orderhouse.cli import commands
from orderhouse.generation.scale import Scale
from orderhouse.plans.catalogue import QUERIES, parse_parameter
from orderhouse.schema import TABLES, table_named
from orderhouse.sources.formats import DELIMITED, RENDERERS


def setting(text: str) -> tuple[str, str]:
    """`name=value` as a pair."""
    name, value = text.split("=", 1)
    return name, value


def scale_factor(text: str) -> Scale:
    """A scale from its factor, such as `0.1`."""
    return Scale.of_factor(float(text))


def query_parameter(text: str) -> tuple[int, str, Any]:
    """`<query number>.<name>=<value>`, with the value in the parameter's type."""
    target, value = setting(text)
    query_no, name = target.split(".")
    try:
        return int(query_no), name, parse_parameter(int(query_no), name, value)
    except (ArithmeticError, TypeError, ValueError) as error:
        raise ArgumentTypeError(f"{text}: {error}") from error


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="orderhouse", description="An order warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf", type=setting, action="append", default=[], metavar="NAME=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *parents: ArgumentParser) -> Callable:
        name = run.__name__.replace("_", "-")
        summary = run.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    warehouse, generator, output, tables, text = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "warehouse", help="a database name, or a folder's path with a slash"
    )
    generator.add_argument(
        "--scale", type=scale_factor, required=True, help="1 is about 1 GB"
    )
    generator.add_argument(
        "--lists", help="a Parquet table of lists to replace the built-in ones"
    )
    generator.add_argument(
        "--weighted", action="store_true", help="draw codes by their weights"
    )
    generator.add_argument(
        "--wide-keys", action="store_true", help="draw keys with 64 bits"
    )
    output.add_argument("output", help="the folder to write to")
    tables.add_argument("--tables", type=table_named, nargs="+", default=TABLES)
    text.add_argument("--format", choices=RENDERERS, default=DELIMITED)

    option = command(commands.generate, generator, output, tables, text)
    option(
        "--chunks",
        type=int,
        default=1,
        help="the number of chunks of each growing table",
    )
    option("--chunk", type=int, help="make only this chunk")
    option("--force", action="store_true", help="replace finished chunks")

    option = command(commands.generate_refresh, generator, output, text)
    option("--sets", type=int, nargs="+", default=[1])
    option("--insert-segments", type=int, default=1)
    option("--delete-segments", type=int, default=1)

    option = command(commands.load)
    option("--format", choices=commands.PARSERS, default=DELIMITED)
    option("files", help="a folder of <table>.tbl files")
    option("output", help="the folder of the database's tables")
    option("--database", default="orderhouse")

    option = command(commands.reload)
    option("files", help="a folder of <table>.tbl files")
    option("output", help="the folder of the database's tables")
    option("--database", default="orderhouse")
    option("--strict", action="store_true", help="fail on a bad number")
    option("--limit", type=int, help="load only the first accepted rows of each table")

    option = command(commands.provision, generator, output)
    option("--database", default="orderhouse")

    option = command(commands.export, warehouse, output, tables)
    option("--format", choices=[*RENDERERS, "columns"], default=DELIMITED)

    command(commands.export_jdbc, warehouse)

    option = command(commands.cluster, warehouse, output)
    option("--database", default="orderhouse_clustered")
    option("--buckets", type=int)

    option = command(commands.query, warehouse, output)
    option(
        "--queries",
        type=int,
        nargs="+",
        choices=QUERIES,
        default=QUERIES,
        metavar="NUMBER",
    )
    option(
        "--set",
        type=query_parameter,
        action="append",
        default=[],
        metavar="NUMBER.NAME=VALUE",
    )
    option(
        "--standard-places",
        action="store_true",
        help="ask about the built-in lists' places",
    )
    option(
        "--seed",
        type=int,
        help="draw all parameters at random from their allowed ranges",
    )
    option("--force", action="store_true", help="replace finished answer sets")

    command(commands.report, warehouse)

    option = command(commands.sql, warehouse)
    option("statement", help="a Spark SQL query on region, nation, orders and so on")
    option(
        "--output",
        help="write the result to <output>/result.out instead of printing it",
    )

    option = command(commands.audit, warehouse)
    option("--checks", nargs="+", choices=commands.AUDITS, default=commands.AUDITS)
    option(
        "--output", help="also save all results and all offending rows in this folder"
    )

    command(commands.enforce, warehouse, output)

    option = command(commands.refresh, warehouse)
    option("changes", help="a Parquet feed, or with --files a folder of refresh files")
    option("output", help="the folder of the refreshed snapshots")
    option("--files", action="store_true")
    option("--first-set", type=int)
    option("--last-set", type=int)

    option = command(commands.compare, output)
    option(
        "systems",
        type=setting,
        nargs="+",
        metavar="NAME=FOLDER",
        help="expected ones first",
    )

    option = command(commands.qualify, output)
    option("--published", help="a folder of answer sets to use instead of the built-in")

    option = command(commands.sessions, warehouse)
    option("feed", help="a Parquet feed of refresh records")
    option("output", help="a new folder for the refreshed snapshots and the log")
    option(
        "--requests",
        help="a Parquet table of requests to replay, in place of drawn ones",
    )
    option("--users", type=int, default=3)
    option("--refreshes", type=int, default=2)

    option = command(commands.job)
    option("name")
    option("data_dir")
    option(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    return parser
