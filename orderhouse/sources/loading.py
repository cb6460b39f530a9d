"""Load source text files into the eight tables of a database."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import sum_or_zero
from orderhouse.operators.frames import aggregate_each
from orderhouse.operators.joins import join_summary
from orderhouse.operators.membership import join_with_prefilter
from orderhouse.operators.sizing import repartition_if_small
from orderhouse.schema import NATION, REGION, SUPPLIER, TABLES, Table
from orderhouse.session import run_in_parallel
from orderhouse.sources import delimited
from orderhouse.sources.database import Database
from orderhouse.sources.lines import (
    MALFORMED,
    ORIGIN_COLUMNS,
    ORIGIN_DDL,
    REJECTS_DDL,
    file_stem,
    filter_table_lines,
    read_lines,
    clear_valid_raw_text,
)
from orderhouse.storage.files import Folder
from orderhouse.storage.quarantine import (
    OutcomePaths,
    quarantine_name,
    write_with_quarantine,
)
from orderhouse.storage.snapshots import Snapshot, StoredTable
from orderhouse.storage.workspace import stage
from orderhouse.warehouse import Warehouse

LineSource = Callable[[Table], DataFrame]
Parser = Callable[[DataFrame, Table], DataFrame]

DUPLICATE_KEY = "repeated key"

log = logging.getLogger(__name__)


class BadLineError(ValueError):
    """Raised in strict mode when a field cannot be parsed as its declared type."""


@dataclass(frozen=True)
class LoadResult:
    """The loaded warehouse and the snapshot that contains its quarantine tables."""

    warehouse: Warehouse
    snapshot: Snapshot

    def rejects(self, table: Table) -> DataFrame:
        """Return a table's rejected lines with their file name, line number and reason."""
        return self.snapshot[quarantine_name(table.name)]

    def report(self) -> DataFrame:
        """Return per-table load statistics, computed from the written tables."""
        reason = F.col("reason")
        return aggregate_each(
            {table.name: self._outcomes(table) for table in TABLES},
            "table_name",
            lines_read=F.count("*"),
            rejected=F.count_if(reason != DUPLICATE_KEY),
            repeated=F.count_if(reason == DUPLICATE_KEY),
            row_count=F.count_if(reason.isNull()),
            comment_chars=sum_or_zero("chars"),
        )

    def _outcomes(self, table: Table) -> DataFrame:
        loaded = self.warehouse[table].select(
            F.lit(None).cast("string").alias("reason"),
            F.length(table.comment_column).alias("chars"),
        )
        if quarantine_name(table.name) not in self.snapshot.tables:
            return loaded
        return loaded.unionByName(
            self.rejects(table).select("reason"), allowMissingColumns=True
        )


class ParseResult(NamedTuple):
    """Typed rows and rejected lines, each with a file and line number. Rejects add a reason."""

    rows: DataFrame
    rejects: DataFrame


def split_valid_and_rejected(parsed: DataFrame, table: Table, path: str) -> ParseResult:
    """Write valid and rejected rows separately under a new `path`, without deduplicating."""
    accepted_path, quarantine_path = write_with_quarantine(
        clear_valid_raw_text(parsed), path
    )
    spark = parsed.sparkSession
    return ParseResult(
        spark.read.schema(f"{ORIGIN_DDL}, {table.ddl}").parquet(accepted_path),
        spark.read.schema(REJECTS_DDL).parquet(quarantine_path),
    )


def source_from_folder(spark: SparkSession, folder: str) -> LineSource:
    """Return a source that reads the `<table>.tbl*` files in `folder`."""
    return lambda table: read_lines(spark, folder, file_stem(table))


def source_from_landed(landing_lines: DataFrame, folder: str) -> LineSource:
    """Return a source that selects the lines of `<folder>/<table>.tbl*` from a landing table."""
    return lambda table: repartition_if_small(
        filter_table_lines(landing_lines, folder, table)
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    table: Table,
    path: str,
    parse: Parser = delimited.parse,
) -> ParseResult:
    """Read one table's text files from `folder`, storing rows and rejects under a new `path`."""
    return split_valid_and_rejected(
        parse(source_from_folder(spark, folder)(table), table), table, path
    )


def load_folder(
    spark: SparkSession,
    folder: str,
    database: str,
    location: str | None = None,
    parse: Parser = delimited.parse,
) -> LoadResult:
    """Reload a database from a folder of text files. Pass `insert_script.parse` for a SQL dump."""
    return load(
        source_from_folder(spark, folder), Database(spark, database, location), parse
    )


def load(
    source: LineSource, database: Database, parse: Parser = delimited.parse
) -> LoadResult:
    """Replace the contents of all eight tables.

    Rows are deduplicated by primary key, keeping the first valid line by file name and line
    number. Tables are written in parallel and published, parents before children, only after all
    writes complete.
    """

    def write(table: Table) -> OutcomePaths:
        return _write_table(source(table), parse, table, database.new_path(table))

    return _publish_load(
        database, dict(zip(TABLES, run_in_parallel(database.spark, write, TABLES)))
    )


def reload_leniently(
    source: LineSource,
    database: Database,
    tables: Sequence[Table] = (REGION, NATION, SUPPLIER),
    strict: bool = False,
    limit: int | None = None,
) -> LoadResult:
    """Truncate all eight tables, then load `tables` from hand-edited delimited files.

    Lines with too few fields are skipped and extra fields are ignored. A line with an invalid
    number is quarantined; in `strict` mode it raises `BadLineError` instead, leaving that table
    and all later ones empty. `limit` caps the accepted rows per table, in file and line order.
    """
    database.clear()

    def write(table: Table) -> OutcomePaths:
        path = database.new_path(table)
        accepted_path, quarantine_path = _write_table(
            source(table), delimited.parse_lenient, table, path
        )
        if limit is not None:
            accepted_rows = database.spark.read.schema(
                f"{ORIGIN_DDL}, {table.ddl}"
            ).parquet(accepted_path)
            accepted_path = database.new_path(table)
            accepted_rows.orderBy(*ORIGIN_COLUMNS).limit(limit).write.parquet(
                accepted_path
            )
        return OutcomePaths(accepted_path, quarantine_path)

    tables = sorted(tables, key=TABLES.index)
    paths_by_table = {}
    for table, paths in zip(tables, run_in_parallel(database.spark, write, tables)):
        if strict and (
            bad_line := _find_first_bad_field(database.spark, paths.quarantined)
        ):
            _publish_load(database, paths_by_table)
            raise BadLineError(
                f"{bad_line.file_name}, line {bad_line.line_no}: {bad_line.reason}"
            )
        paths_by_table[table] = paths
    return _publish_load(database, paths_by_table)


def _publish_load(
    database: Database, paths_by_table: Mapping[Table, OutcomePaths]
) -> LoadResult:
    quarantine_tables = {
        quarantine_name(table.name): StoredTable(paths.quarantined, REJECTS_DDL)
        for table, paths in paths_by_table.items()
    }
    accepted_paths = {table: paths.accepted for table, paths in paths_by_table.items()}
    snapshot = database.attach(accepted_paths, **quarantine_tables)
    log.info("%s has the tables %s", database.name, ", ".join(database.table_names()))
    return LoadResult(database.warehouse(), snapshot)


def _write_table(
    lines: DataFrame, parse: Parser, table: Table, path: str
) -> OutcomePaths:
    """Parse lines once into a new `path`, then quarantine all but the first valid line per key.

    Duplicates are detected from the written keys and source positions. Only the Parquet files
    that contain a duplicate are rewritten.
    """
    spark = lines.sparkSession
    parsed = clear_valid_raw_text(parse(lines, table))
    paths = write_with_quarantine(parsed, path)
    reader = spark.read.schema(parsed.schema)
    rows = reader.parquet(paths.accepted)
    duplicate_keys = stage(
        rows.groupBy(*table.key).count().filter("count > 1"), "repeated_keys"
    )
    if duplicate_keys.isEmpty():
        return paths
    duplicates = stage(_repeats(rows, duplicate_keys, table), "repeated_lines")
    affected_files = [
        name for (name,) in duplicates.select("file").distinct().collect()
    ]
    if affected_files:
        tagged_lines = lines.withColumn("reason", F.lit(DUPLICATE_KEY))
        join_with_prefilter(
            tagged_lines, duplicates, ORIGIN_COLUMNS, "left_semi"
        ).write.parquet(paths.quarantined, "append")
        accepted_folder = Folder(spark, paths.accepted)
        affected_rows = reader.parquet(
            *(accepted_folder / name for name in affected_files)
        )
        join_with_prefilter(
            affected_rows, duplicates, ORIGIN_COLUMNS, "left_anti"
        ).write.parquet(accepted_folder.path, "append")
        for name in affected_files:
            accepted_folder.move(name, f"_replaced/{name}")
    return paths


def _repeats(rows: DataFrame, repeated: DataFrame, table: Table) -> DataFrame:
    """Return the source position and Parquet `file` of all but the first row per `repeated` key."""
    origin = F.struct(*ORIGIN_COLUMNS)
    keys = rows.select(
        *table.key, *ORIGIN_COLUMNS, F.col("_metadata.file_name").alias("file")
    )
    candidates = join_with_prefilter(
        keys, repeated, table.key, "left_semi", salted=True
    )
    first_occurrences = candidates.groupBy(*table.key).agg(F.min(origin).alias("first"))
    duplicates = join_summary(candidates, first_occurrences, table.key).filter(
        origin > F.col("first")
    )
    return duplicates.select(*ORIGIN_COLUMNS, "file")


def _find_first_bad_field(spark: SparkSession, quarantine: str) -> Row | None:
    rejects = StoredTable(quarantine, REJECTS_DDL).read(spark)
    return (
        rejects.filter(~F.col("reason").isin(MALFORMED, DUPLICATE_KEY))
        .orderBy(*ORIGIN_COLUMNS)
        .first()
    )
