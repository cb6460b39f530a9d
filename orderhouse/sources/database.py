"""Manage the warehouse as a database in the Spark catalog."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderhouse.operators.frames import create_literal_df
from orderhouse.schema import TABLES, Table
from orderhouse.storage.files import Folder
from orderhouse.storage.snapshots import Layout, Snapshot, SnapshotFolder, StoredTable
from orderhouse.storage.workspace import unique_name, new_work_folder
from orderhouse.warehouse import Warehouse

LISTING_DDL = "table_name string, definition string, row_count bigint"


class Database:
    """A database of external Parquet tables, created if it does not exist.

    New data is written to a new folder and the table is then pointed at it. An interrupted load
    therefore never leaves a partially written table, and replacing a table deletes no files. Every
    change is also published as a snapshot at the database's location, for readers without access
    to the catalog.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a plain database name")
        self.spark, self.name = spark, name
        create_sql = f"CREATE DATABASE IF NOT EXISTS {name}"
        if location is None:
            spark.sql(create_sql)
            location = spark.catalog.getDatabase(name).locationUri
        else:
            spark.sql(
                f"{create_sql} LOCATION :location",
                {"location": Folder(spark, location).path},
            )
        self._snapshots = SnapshotFolder(spark, location)

    @classmethod
    def in_workspace(cls, spark: SparkSession, label: str) -> Database:
        """Create a uniquely named database in the shared workspace."""
        return cls(spark, unique_name(label), new_work_folder(spark, label))

    def warehouse(self) -> Warehouse:
        """Return the current tables as a `Warehouse`."""
        return Warehouse.from_database(self.spark, self.name)

    def table_names(self) -> list[str]:
        catalog_rows = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return sorted(row.tableName for row in catalog_rows if not row.isTemporary)

    def describe(self) -> DataFrame:
        """Return the name, schema and row count of each catalog table in the database."""

        def describe_table(name: str) -> DataFrame:
            df = self.spark.table(f"{self.name}.{name}")
            schema_ddl = ", ".join(" ".join(column) for column in df.dtypes)
            return df.agg(F.lit(name), F.lit(schema_ddl), F.count("*"))

        empty_df = create_literal_df(self.spark, [], LISTING_DDL)
        return reduce(
            DataFrame.union, map(describe_table, self.table_names()), empty_df
        )

    def new_path(self, table: Table) -> str:
        """Return an unused path for a new version of `table`."""
        return self._snapshots.new_path(table.name)

    def attach(
        self, paths: Mapping[Table, str], **extra_tables: StoredTable
    ) -> Snapshot:
        """Register existing Parquet data as tables with their declared schemas, in the given order.

        `extra_tables`, such as quarantine tables, are added to the snapshot but not to the catalog.
        """
        for table, path in paths.items():
            self._detach(table)
            schema = StructType.fromDDL(table.ddl)
            self.spark.catalog.createTable(
                self._qualified(table), path, "parquet", schema
            )
        stored_tables = {
            table.name: StoredTable(path, table.ddl) for table, path in paths.items()
        }
        return self._publish(stored_tables | extra_tables)

    def save(
        self, tables: Mapping[Table, DataFrame], layouts: Mapping[Table, Layout]
    ) -> Snapshot:
        """Overwrite tables, recording their layouts in both the catalog and the snapshot."""
        stored_tables = self._snapshots.write(
            {table.name: df for table, df in tables.items()},
            {table.name: layout for table, layout in layouts.items()},
        )
        for table in tables:
            self._detach(table)
            stored_tables[table.name].declare(self.spark, self._qualified(table))
        return self._publish(stored_tables)

    def clear(self) -> Snapshot:
        """Create or replace all eight tables as empty tables, children before parents."""
        folders = {
            table: Folder(self.spark, self.new_path(table))
            for table in reversed(TABLES)
        }
        return self.attach(
            {table: folder.make("") for table, folder in folders.items()}
        )

    def _qualified(self, table: Table) -> str:
        return f"{self.name}.{table.name}"

    def _detach(self, table: Table) -> None:
        """Drop an external table from the catalog without deleting its files."""
        name = self._qualified(table)
        if not self.spark.catalog.tableExists(name):
            return
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; replacing it would delete data"
            )
        self.spark.sql(f"DROP TABLE {name}")

    def _publish(self, changed_tables: Mapping[str, StoredTable]) -> Snapshot:
        latest = self._snapshots.latest()
        previous_tables = latest.tables if latest else {}
        retained_tables = {
            table.name: previous_tables[table.name]
            for table in TABLES
            if table.name in previous_tables
        }
        return self._snapshots.publish(
            {**retained_tables, **changed_tables}, after=latest
        )
