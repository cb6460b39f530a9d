"""Storage-independent access to one version of the eight warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta
from operator import ge, le
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse import schema
from orderhouse.functions.dates import add_months, date_literal
from orderhouse.operators.differences import fingerprint
from orderhouse.operators.joins import HotKeys
from orderhouse.schema import TABLES, YEAR_PARTITIONS, Table
from orderhouse.storage.files import Folder
from orderhouse.storage.snapshots import Snapshot, SnapshotFolder

_NOT_FOUND_ERRORS = {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"}


class MissingTableError(LookupError):
    """Raised when a warehouse table does not exist at the expected location."""


class Warehouse:
    """The eight warehouse tables as DataFrames, each opened lazily on first access."""

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[Table], DataFrame],
        location: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self._open_table = open_table
        self._opened: dict[Table, DataFrame] = {}
        self._hot_keys: dict[Table, HotKeys] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Open Parquet tables named `wh_<table>.parquet` using their declared schemas."""

        def open_table(table: Table) -> DataFrame:
            return spark.read.schema(table.ddl).parquet(table_path(folder, table))

        return cls(spark, open_table, f"{folder.rstrip('/')}/")

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> Warehouse:
        """Open the tables of a database in the session's catalog."""

        def open_table(table: Table) -> DataFrame:
            return _select_declared_columns(
                spark.table(f"{database}.{table.name}"), table
            )

        return cls(spark, open_table, database)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open a database or, if `location` contains a slash, a folder of tables or snapshots.

        Tables missing from a partial snapshot are read from the `base` location in its metadata.
        """
        if "/" not in location:
            return cls.from_database(spark, location)
        folder = Folder(spark, location).path
        latest = SnapshotFolder(spark, folder).latest()
        if latest is None:
            return cls.from_folder(spark, folder)
        has_all_tables = all(table.name in latest.tables for table in TABLES)
        base = None if has_all_tables else latest.notes.get("base")
        has_external_base = base is not None and Folder(spark, base).path != folder
        base_wh = (
            cls.open(spark, base)
            if has_external_base
            else cls.from_folder(spark, folder)
        )
        return cls(spark, base_wh.with_snapshot(latest)._stored, folder)

    def __getitem__(self, table: Table) -> DataFrame:
        df = self._stored(table)
        year_columns = _year_partition_columns(df, table)
        return df.drop(*year_columns) if year_columns else df

    def dated(
        self, table: Table, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Return orders placed, or line items shipped, between `first` and `last` inclusive.

        If the table is partitioned by year, partitions outside the range are pruned.
        """
        df = self._stored(table)
        date_column = F.col(YEAR_PARTITIONS[table][1])
        year_columns = _year_partition_columns(df, table)
        for bound, compare in ((first, ge), (last, le)):
            if bound is not None:
                df = df.filter(compare(date_column, date_literal(bound)))
                for year_column in year_columns:
                    df = df.filter(compare(F.col(year_column), bound.year))
        return df.drop(*year_columns) if year_columns else df

    def in_period(self, table: Table, start: date, months: int) -> DataFrame:
        """Return orders placed, or line items shipped, in the `months` months from `start`."""
        return self.dated(table, start, add_months(start, months) - timedelta(days=1))

    def _stored(self, table: Table) -> DataFrame:
        if table not in self._opened:
            try:
                self._opened[table] = self._open_table(table)
            except AnalysisException as error:
                if error.getCondition() not in _NOT_FOUND_ERRORS:
                    raise
                raise MissingTableError(
                    f"the warehouse has no table {table.name!r}"
                ) from error
        return self._opened[table]

    def hot_keys(self, table: Table) -> HotKeys:
        """Return the hot keys per key column. All queries on this instance share one sample."""
        key_columns = (name for name in table.columns if name.endswith("key"))
        return self._hot_keys.setdefault(table, HotKeys(self[table], *key_columns))

    def identity(self) -> str:
        """Return a fingerprint of the tables' file paths, sizes and modification times."""
        files = {table: self[table].inputFiles() for table in TABLES}
        hashes = [
            str(self[table].semanticHash()) for table in TABLES if not files[table]
        ]
        if paths := [unquote(uri) for uris in files.values() for uri in uris]:
            listing = self.spark.read.format("binaryFile").load(paths)
            hashes += listing.agg(
                fingerprint(["path", "length", "modificationTime"])
            ).first()
        return " ".join(hashes)

    def pinned(self) -> Warehouse:
        """Open all tables eagerly to fail fast if one is missing."""
        for table in TABLES:
            self._stored(table)
        return self

    def replacing(self, tables: Mapping[Table, DataFrame]) -> Warehouse:
        """Return a copy of this warehouse with the given tables replaced."""

        def open_table(table: Table) -> DataFrame:
            return tables[table] if table in tables else self._stored(table)

        updated = Warehouse(self.spark, open_table, self.location)
        updated._hot_keys = {
            t: keys for t, keys in self._hot_keys.copy().items() if t not in tables
        }
        return updated

    def with_snapshot(self, snapshot: Snapshot) -> Warehouse:
        """Return a copy of this warehouse overlaid with the tables in `snapshot`."""
        tables = (table for table in TABLES if table.name in snapshot.tables)
        return self.replacing(
            {t: _select_declared_columns(snapshot[t.name], t) for t in tables}
        )

    def create_views(self) -> None:
        """Register each table as a temporary view under its unqualified name."""
        for table in TABLES:
            self[table].createOrReplaceTempView(table.name)

    region = property(lambda self: self[schema.REGION])
    nation = property(lambda self: self[schema.NATION])
    supplier = property(lambda self: self[schema.SUPPLIER])
    part = property(lambda self: self[schema.PART])
    partsupp = property(lambda self: self[schema.PARTSUPP])
    customer = property(lambda self: self[schema.CUSTOMER])
    orders = property(lambda self: self[schema.ORDERS])
    lineitem = property(lambda self: self[schema.LINEITEM])


def _year_partition_columns(df: DataFrame, table: Table) -> list[str]:
    """Return a list with the table's year partition column, or an empty list if `df` lacks it."""
    return [name for name in YEAR_PARTITIONS.get(table, ())[:1] if name in df.columns]


def _select_declared_columns(df: DataFrame, table: Table) -> DataFrame:
    return df.select(*table.columns, *_year_partition_columns(df, table))


def table_path(folder: str, table: Table) -> str:
    """Return the Parquet path of `table` in a warehouse folder."""
    return f"{folder}/wh_{table.name}.parquet"
