"""Publish multiple tables atomically as a snapshot.

Tables are written to new paths and then committed in a numbered manifest. Readers start from the
latest manifest, so they see all tables either before or after a change. Earlier snapshots remain
readable, so running queries can finish against the snapshot they started with.
"""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from orderhouse.session import run_in_parallel
from orderhouse.storage.files import Folder
from orderhouse.storage.workspace import unique_name

# Spark reads bucketing metadata only from the catalog, so bucketed tables are registered here.
LAYOUTS_DATABASE = "orderhouse_layouts"

_catalog_lock = threading.Lock()


class Layout(NamedTuple):
    """The bucketing, sorting and partitioning of a table's files."""

    buckets: int
    bucket_by: Sequence[str]
    sort_by: Sequence[str]
    partition_by: Sequence[str] = ()

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a bucketed writer that shuffles each output file's rows to one task.

        The rebalance hint lets Spark split skewed buckets.
        """
        bucketed = df.withColumn(
            "bucket", F.pmod(F.hash(*self.bucket_by), self.buckets)
        )
        writer = (
            bucketed.hint("rebalance", *self.partition_by, "bucket")
            .drop("bucket")
            .write
        )
        writer = writer.bucketBy(self.buckets, *self.bucket_by).sortBy(*self.sort_by)
        return writer.partitionBy(*self.partition_by).format("parquet")

    def clauses(self) -> str:
        """Return the CREATE TABLE clauses for this layout."""
        bucket_by, sort_by, partition_by = map(", ".join, self[1:])
        bucket_clause = f"CLUSTERED BY ({bucket_by}) SORTED BY ({sort_by}) INTO {self.buckets} BUCKETS"
        return (
            f"PARTITIONED BY ({partition_by}) {bucket_clause}"
            if partition_by
            else bucket_clause
        )


class StoredTable(NamedTuple):
    """A folder of Parquet files, its schema, and the files it shares with an earlier version."""

    path: str
    ddl: str
    shared_files: tuple[str, ...] = ()
    layout: Layout | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.layout is None:
            return spark.read.schema(self.ddl).parquet(self.path, *self.shared_files)
        name = self._name_in_catalog(spark)
        with _catalog_lock:
            if not spark.catalog.tableExists(name):
                self.declare(spark, name)
        return spark.table(name)

    def declare(self, spark: SparkSession, name: str) -> None:
        """Register the files in the catalog as an external table."""
        layout_clauses = self.layout.clauses() if self.layout else ""
        statement = f"CREATE TABLE {name} ({self.ddl}) USING parquet {layout_clauses} LOCATION :path"
        spark.sql(statement, {"path": self.path})
        if self.layout and self.layout.partition_by:
            spark.catalog.recoverPartitions(name)

    def write(self, df: DataFrame) -> None:
        """Write `df` as Parquet to a new folder at `path`, applying the layout if there is one."""
        if self.layout is None:
            df.write.parquet(self.path)
        else:
            writer = self.layout.writer(df).option("path", self.path)
            writer.saveAsTable(self._name_in_catalog(df.sparkSession))

    def _name_in_catalog(self, spark: SparkSession) -> str:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {LAYOUTS_DATABASE}")
        return f"{LAYOUTS_DATABASE}.files_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"


@dataclass(frozen=True)
class Snapshot:
    """A published version of the tables. `notes` holds metadata such as applied refresh sets."""

    spark: SparkSession
    number: int
    tables: Mapping[str, StoredTable]
    notes: Mapping[str, Any]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name].read(self.spark)


class SnapshotFolder:
    """A folder that holds a series of snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._tables = Folder(spark, f"{path}/tables")
        self._manifests = Folder(spark, f"{path}/manifests")

    def latest(self) -> Snapshot | None:
        """Return the latest snapshot, or None if none has been published."""
        names = self._manifests.names()
        if not names:
            return None
        manifest = json.loads(self._manifests.read_text(names[-1]))
        tables = {
            name: _parse_stored_table(*entry)
            for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, manifest["number"], tables, manifest["notes"])

    def new_path(self, name: str) -> str:
        """Return a unique output path for a table."""
        return self._tables / unique_name(name)

    def write(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, Layout] | None = None,
    ) -> dict[str, StoredTable]:
        """Write tables in parallel. They are not visible to readers until published."""

        def write_table(name: str) -> StoredTable:
            layout = layouts.get(name) if layouts else None
            stored_table = StoredTable(
                self.new_path(name), tables[name].schema.toDDL(), layout=layout
            )
            stored_table.write(tables[name])
            return stored_table

        return dict(zip(tables, run_in_parallel(self.spark, write_table, tables)))

    def publish(
        self, tables: Mapping[str, StoredTable], after: Snapshot | None, **notes: Any
    ) -> Snapshot:
        """Commit `tables` as the snapshot following `after`. Fail if another writer already has."""
        number = after.number + 1 if after else 1
        temp_name = unique_name("_manifest")
        manifest = {"number": number, "tables": dict(tables), "notes": notes}
        self._manifests.write_text(temp_name, json.dumps(manifest, indent=1))
        self._manifests.move(temp_name, f"{number:010d}.json")
        return Snapshot(self.spark, number, tables, notes)


def _parse_stored_table(
    path: str, ddl: str, shared_files: list, layout: list | None = None
) -> StoredTable:
    return StoredTable(path, ddl, tuple(shared_files), layout and Layout(*layout))
