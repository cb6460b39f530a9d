"""Publish a warehouse that satisfies its NOT NULL, primary key and foreign key constraints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from graphlib import TopologicalSorter
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.audits.foreign_keys import parent_join_condition
from orderhouse.audits.primary_keys import repeated_keys, versions
from orderhouse.functions.arithmetic import sum_or_zero
from orderhouse.operators.frames import aggregate_each
from orderhouse.operators.joins import join_summary, join_summary_salted
from orderhouse.operators.membership import join_with_prefilter
from orderhouse.operators.sizing import fits_broadcast, materialize_for_join
from orderhouse.schema import FOREIGN_KEYS, TABLES, ForeignKey, Table
from orderhouse.session import run_in_parallel
from orderhouse.storage.quarantine import quarantine_name, write_with_quarantine
from orderhouse.storage.snapshots import Snapshot, SnapshotFolder, StoredTable
from orderhouse.storage.workspace import stage
from orderhouse.warehouse import Warehouse

NULL = "null"
DUPLICATE = "duplicate"
ORPHAN = "orphan"


def enforce_constraints(wh: Warehouse, folder: str) -> Snapshot:
    """Quarantine invalid rows and publish all eight tables as one snapshot in `folder`.

    Rows that violate NOT NULL are removed first. Identical rows are then deduplicated, and
    conflicting rows that share a primary key are all removed. Rows without a valid parent are
    removed last, so removals cascade to child tables. `<table>_quarantine` holds each removed row
    with its `reason` and the number of `copies` removed.
    """
    snapshots = SnapshotFolder(wh.spark, folder)
    duplicate_keys = repeated_keys(wh)
    stored_tables: dict[str, StoredTable] = {}

    def clean_table(table: Table) -> None:
        flagged = _flag_nulls_and_duplicates(
            wh[table], table, duplicate_keys.get(table)
        )
        for fk in _enforced_foreign_keys(table):
            valid_parents = stored_tables[fk.parent.name].read(wh.spark)
            flagged = _flag_orphans(flagged, wh[table], fk, valid_parents)
        valid, quarantined = write_with_quarantine(
            flagged, snapshots.new_path(table.name)
        )
        stored_tables[table.name] = StoredTable(valid, table.ddl)
        stored_tables[quarantine_name(table.name)] = StoredTable(
            quarantined, flagged.schema.toDDL()
        )

    for level in _tables_in_dependency_order():
        run_in_parallel(wh.spark, clean_table, level)
    return snapshots.publish(stored_tables, after=snapshots.latest())


def describe_enforcement(snapshot: Snapshot) -> DataFrame:
    """Count each table's input rows, rows removed by each check and published rows."""

    def get_outcomes(table: Table) -> DataFrame:
        valid = snapshot[table.name].select(
            F.lit(None).alias("reason"), F.lit(1).alias("copies")
        )
        return (
            snapshot[quarantine_name(table.name)]
            .select("reason", "copies")
            .unionByName(valid)
        )

    reason = F.col("reason")
    removed_counts = {
        f"{name}_rows": sum_or_zero(F.when(reason == name, F.col("copies")))
        for name in (NULL, DUPLICATE, ORPHAN)
    }
    return aggregate_each(
        {table.name: get_outcomes(table) for table in TABLES},
        "table_name",
        rows_in=sum_or_zero("copies"),
        **removed_counts,
        row_count=F.count_if(reason.isNull()),
    )


def _enforced_foreign_keys(table: Table) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == table and not fk.implied]


def _tables_in_dependency_order() -> Iterator[tuple[Table, ...]]:
    """Yield groups of tables in topological order; each depends only on earlier groups."""
    sorter = TopologicalSorter(
        {table: [fk.parent for fk in _enforced_foreign_keys(table)] for table in TABLES}
    )
    sorter.prepare()
    while level := sorter.get_ready():
        yield level
        sorter.done(*level)


def _flag_nulls_and_duplicates(
    df: DataFrame, table: Table, duplicate_keys: DataFrame | None
) -> DataFrame:
    """Flag null and duplicate violations by adding `reason` and `copies` columns.

    Only rows with duplicate keys are grouped.
    """
    key = list(table.key)
    has_null = reduce(
        or_, (F.col(f.name).isNull() for f in table.fields if not f.nullable)
    )
    flag_columns = {"reason": F.when(has_null, NULL), "copies": F.lit(1).cast("bigint")}
    if duplicate_keys is None:
        return df.withColumns(flag_columns)

    row_versions = stage(versions(df, table, duplicate_keys), "contested_rows")
    version_counts = row_versions.groupBy(*key).agg(
        F.count_if(~has_null).alias("rivals")
    )
    retained_count = (~has_null & (F.col("rivals") == 1)).cast("bigint")
    outcomes = F.array(
        F.struct(
            F.lit(None).cast("string").alias("reason"), retained_count.alias("copies")
        ),
        F.struct(
            F.when(has_null, NULL).otherwise(DUPLICATE).alias("reason"),
            (F.col("copies") - retained_count).alias("copies"),
        ),
    )
    resolved_rows = join_summary(row_versions, version_counts, key).select(
        *table.columns, F.inline(outcomes)
    )
    unique_rows = join_with_prefilter(
        df, duplicate_keys, key, "left_anti", salted=True
    ).withColumns(flag_columns)
    return resolved_rows.filter("copies > 0").unionByName(unique_rows)


def _flag_orphans(
    flagged: DataFrame, source: DataFrame, fk: ForeignKey, parents: DataFrame
) -> DataFrame:
    """Flag rows with no matching parent as orphans, preserving any existing `reason`.

    If the parent keys are too large to broadcast, missing keys are first computed from just the key
    columns of `source`. This avoids shuffling the wide rows as long as few keys are missing.
    """
    key = list(fk.parent.key)
    parent_keys = parents.select(key)
    if fits_broadcast(parent_keys):
        joined = flagged.join(parent_keys, parent_join_condition(fk), "left")
        joined = joined.withColumn("is_orphan", F.col(key[0]).isNull())
    else:
        missing_keys = (
            source.select(*fk.columns)
            .toDF(*key)
            .distinct()
            .join(parent_keys, key, "left_anti")
        )
        missing_keys = missing_keys.toDF(*fk.columns).withColumn(
            "is_orphan", F.lit(True)
        )
        missing_keys = materialize_for_join(missing_keys, "missing_keys")
        joined = join_summary_salted(flagged, missing_keys, fk.columns, "left", source)
    reason = F.coalesce("reason", F.when(F.col("is_orphan"), ORPHAN))
    return joined.withColumn("reason", reason).select(flagged.columns)
