"""Merge refresh sets into `orders` and `lineitem` and publish both in one snapshot."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.operators.groups import first_per_key
from orderhouse.operators.joins import mark_present
from orderhouse.operators.membership import join_with_prefilter
from orderhouse.operators.sizing import materialize_for_join
from orderhouse.refresh.feed import (
    INSERT_KINDS,
    PRECEDENCE_COLUMNS,
    rejection_reason,
    get_deletes,
    build_feed_from_files,
    get_valid_inserts,
    set_digests,
)
from orderhouse.schema import Table
from orderhouse.sources.refresh_files import import_changes
from orderhouse.storage.snapshots import Snapshot, SnapshotFolder, StoredTable
from orderhouse.warehouse import Warehouse


def apply_sets(
    wh: Warehouse,
    feed: DataFrame,
    folder: str,
    first_set: int | None = None,
    last_set: int | None = None,
) -> Snapshot:
    """Apply a range of refresh sets and publish `orders` and `lineitem` to `folder`.

    The first snapshot is a full copy, so `wh` is not modified. Later snapshots rewrite only the
    files that contain a deleted key. Sets recorded in the snapshot's `applied_sets` are skipped,
    which makes the call idempotent. Invalid records go to `quarantine_<snapshot number>`.

    Rows that a set after `last_set` will delete are written to separate files. That set can then
    drop whole files, so applying a feed incrementally copies the tables only once.

    Raises ValueError if an applied set is redelivered with different records, for example due to
    a late-arriving file. In that case, apply the whole feed to `wh` in a new folder, or use the
    streaming refresh, which accepts late records.
    """
    snapshots = SnapshotFolder(wh.spark, folder)
    latest = snapshots.latest()
    applied_sets = latest.notes.get("applied_sets", []) if latest else []
    if first_set is not None:
        feed = feed.filter(F.col("set_no") >= first_set)
    pending_deletes = None
    if last_set is not None:
        pending_deletes = _get_pending_deletes(
            feed.filter(~F.col("set_no").isin(applied_sets)), last_set
        )
        feed = feed.filter(F.col("set_no") <= last_set)
    digests = set_digests(feed)
    stored_digests = dict(latest.notes.get("set_digests", ())) if latest else {}
    if changed_sets := sorted(
        set_no
        for set_no, digest in digests.items()
        if stored_digests.get(set_no, digest) != digest
    ):
        raise ValueError(
            f"the sets {changed_sets} were applied with other records than they have now"
        )
    feed = feed.filter(~F.col("set_no").isin(applied_sets))
    pending_sets = sorted(digests.keys() - applied_sets)
    if latest and not pending_sets:
        return latest
    if applied_sets and pending_sets[0] < applied_sets[-1]:
        raise ValueError(
            f"set {pending_sets[0]} cannot follow set {applied_sets[-1]}, which is applied"
        )
    written_tables = _write_next_tables(wh, feed, pending_deletes, snapshots, latest)
    base_location = latest.notes.get("base") if latest else wh.location
    digest_pairs = sorted(map(list, (stored_digests | digests).items()))
    metadata = {
        "base": base_location,
        "applied_sets": applied_sets + pending_sets,
        "set_digests": digest_pairs,
    }
    return snapshots.publish(written_tables, after=latest, **metadata)


def apply_files(
    wh: Warehouse, lines: DataFrame, folder: str, **set_range: int | None
) -> Snapshot:
    """Like `apply_sets`, but for raw refresh file lines. Bad lines stay in `<folder>/imports`."""
    feed = build_feed_from_files(import_changes(lines, f"{folder}/imports"))
    return apply_sets(wh, feed, folder, **set_range)


def get_latest_deletes(feed: DataFrame) -> DataFrame:
    """Return each deleted `orderkey` with the latest set that deletes it, as `deleted_in`."""
    latest_deletes = (
        get_deletes(feed).groupBy("orderkey").agg(F.max("set_no").alias("deleted_in"))
    )
    return materialize_for_join(latest_deletes, "deleted_keys")


def _get_pending_deletes(feed: DataFrame, last_set: int) -> DataFrame:
    """Return each `orderkey` first deleted by a set after `last_set`, with that set as `due_in`."""
    earliest_deletes = (
        get_deletes(feed).groupBy("orderkey").agg(F.min("set_no").alias("due_in"))
    )
    return earliest_deletes.filter(F.col("due_in") > last_set)


def merge_changes(
    stored: DataFrame,
    table: Table,
    feed: DataFrame,
    latest_deletes: DataFrame,
    rows_to_rewrite: DataFrame | None = None,
    excluded_keys: DataFrame | None = None,
) -> DataFrame:
    """Merge all sets of a feed into orders or line items, given its `get_latest_deletes` result.

    A stored row is retained if its order is never deleted. For each key, the first insert after
    the latest delete is applied, unless it conflicts with a retained row. Inserted rows have the
    lineage columns `source_set` and `source_record` set. If `rows_to_rewrite` is given, only that
    subset of `stored` is copied to the result. Stored rows whose `orderkey` is in `excluded_keys`
    are omitted, and the caller is responsible for writing them.
    """
    join_keys = [table.key[0]]
    latest_deletes = latest_deletes.withColumnRenamed("orderkey", *join_keys)
    can_insert = F.coalesce(F.col("set_no") > F.col("deleted_in"), ~F.col("is_stored"))
    valid_inserts = get_valid_inserts(feed, table)
    insert_keys = materialize_for_join(
        valid_inserts.select(*join_keys).distinct(), "inserted_keys"
    )
    existing_keys = join_with_prefilter(
        stored.select(*table.key), insert_keys, join_keys, "left_semi", salted=True
    )
    candidates = (
        valid_inserts.join(latest_deletes, join_keys, "left")
        .transform(mark_present, existing_keys, table.key, "is_stored")
        .filter(can_insert)
        .select(*table.columns, *PRECEDENCE_COLUMNS)
    )
    inserted_rows = first_per_key(candidates, table.key, PRECEDENCE_COLUMNS).toDF(
        *table.columns, "source_set", "source_record"
    )
    base_rows = stored if rows_to_rewrite is None else rows_to_rewrite
    keys_to_drop = latest_deletes.select(*join_keys)
    if excluded_keys is not None:
        keys_to_drop = keys_to_drop.union(excluded_keys.select("orderkey"))
    retained_rows = join_with_prefilter(
        base_rows, keys_to_drop, join_keys, "left_anti", salted=True
    )
    return retained_rows.unionByName(inserted_rows, allowMissingColumns=True).select(
        inserted_rows.columns
    )


def _write_next_tables(
    wh: Warehouse,
    feed: DataFrame,
    pending_deletes: DataFrame | None,
    snapshots: SnapshotFolder,
    latest: Snapshot | None,
) -> dict[str, StoredTable]:
    latest_deletes = get_latest_deletes(feed)
    previous_tables = latest.tables if latest else {}
    pending_deletes = (
        None
        if pending_deletes is None or pending_deletes.isEmpty()
        else materialize_for_join(pending_deletes, "due_keys")
    )
    rejected_rows = feed.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )
    tables = {f"quarantine_{latest.number + 1 if latest else 1}": rejected_rows}
    shared_files: dict[str, list[str]] = {}
    for table in INSERT_KINDS:
        if table.name in previous_tables:
            stored = latest[table.name]
            delete_keys = latest_deletes.select(F.col("orderkey").alias(table.key[0]))
            rows_to_rewrite, unchanged_files = split_files_by_keys(stored, delete_keys)
        else:
            stored = wh[table]
            rows_to_rewrite = wh[table]
            unchanged_files = []
        tables[table.name] = merge_changes(
            stored, table, feed, latest_deletes, rows_to_rewrite, pending_deletes
        )
        pending_delete_files = (
            []
            if pending_deletes is None
            else _write_pending_delete_rows(
                rows_to_rewrite, table, pending_deletes, snapshots
            )
        )
        shared_files[table.name] = unchanged_files + pending_delete_files
    written_tables = snapshots.write(tables)
    for name, files in shared_files.items():
        written_tables[name] = written_tables[name]._replace(shared_files=tuple(files))
    return {**previous_tables, **written_tables}


def _write_pending_delete_rows(
    df: DataFrame, table: Table, pending_deletes: DataFrame, snapshots: SnapshotFolder
) -> list[str]:
    """Write the rows that later sets delete, partitioned by set, and return the file paths."""
    join_keys = [table.key[0]]
    path = snapshots.new_path(f"{table.name}_due")
    delete_keys = pending_deletes.withColumnRenamed("orderkey", *join_keys)
    matched_rows = join_with_prefilter(df, delete_keys, join_keys, "inner", salted=True)
    matched_rows.hint("rebalance", "due_in").write.partitionBy("due_in").parquet(path)
    written_rows = df.sparkSession.read.schema(matched_rows.schema).parquet(path)
    return sorted(unquote(uri) for uri in written_rows.inputFiles())


def split_files_by_keys(
    stored: DataFrame, keys: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return all rows of the files that contain any of `keys`, and the paths of the other files."""
    keys_with_file = stored.select(
        *keys.columns, F.col("_metadata.file_path").alias("file")
    )
    matched_keys = join_with_prefilter(
        keys_with_file, keys, keys.columns, "left_semi", salted=True
    )
    matched_paths = {
        urlsplit(uri).path
        for (uri,) in matched_keys.select("file").distinct().collect()
    }
    matched_files, unmatched_files = [], []
    for uri in sorted(stored.inputFiles()):
        (
            matched_files if urlsplit(uri).path in matched_paths else unmatched_files
        ).append(unquote(uri))
    reader = stored.sparkSession.read.schema(stored.schema)
    return (
        reader.parquet(*matched_files) if matched_files else stored.limit(0)
    ), unmatched_files
