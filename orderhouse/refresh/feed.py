"""Helpers for a refresh feed's change records: order inserts, line item inserts and deletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.operators.differences import fingerprint
from orderhouse.operators.frames import union_all
from orderhouse.schema import LINEITEM, ORDERS, Table
from orderhouse.sources.refresh_files import TABLES_BY_KIND
from orderhouse.storage.snapshots import Snapshot

INSERT_KINDS = {ORDERS: "order", LINEITEM: "line"}
DELETE = "delete"
# The order in which records with the same key are applied.
PRECEDENCE_COLUMNS = ("set_no", "record_id")
LINE_NO_BITS = 33


def rejection_reason() -> Column:
    """Return the reason a record is rejected, or null if it is valid."""
    kind = F.col("kind")
    return F.when(~kind.isin(*INSERT_KINDS.values(), DELETE), "unknown kind").when(
        (kind == INSERT_KINDS[LINEITEM]) & F.col("l_linenumber").isNull(),
        "no line number",
    )


def get_valid_inserts(feed: DataFrame, table: Table) -> DataFrame:
    """Return the valid inserts for `table`, with `set_no`, `record_id` and the table's columns."""
    return (
        feed.filter(
            (F.col("kind") == INSERT_KINDS[table]) & rejection_reason().isNull()
        )
        .withColumnRenamed("orderkey", table.key[0])
        .select(*PRECEDENCE_COLUMNS, *table.columns)
    )


def get_deletes(feed: DataFrame) -> DataFrame:
    """Return the `kind`, `set_no` and `orderkey` of every delete."""
    return feed.filter(F.col("kind") == DELETE).select("kind", "set_no", "orderkey")


def build_feed_from_files(snapshot: Snapshot) -> DataFrame:
    """Build a feed from imported refresh files.

    Within a set, `record_id` increases with the segment and then the line number.
    """
    record_id = F.shiftleft(F.col("segment").cast("bigint"), LINE_NO_BITS) + F.col(
        "line_no"
    )
    record_dfs = (
        snapshot[kind]
        .withColumnRenamed(table.key[0], "orderkey")
        .withColumns({"kind": F.lit(kind), "record_id": record_id})
        for kind, table in TABLES_BY_KIND.items()
    )
    return union_all(record_dfs, fill=True)


def list_set_numbers(feed: DataFrame) -> list[int]:
    """Return the feed's distinct set numbers in ascending order."""
    return sorted(set_no for (set_no,) in feed.select("set_no").distinct().collect())


def set_digests(feed: DataFrame) -> dict[int, str]:
    """Return a content digest for each refresh set, independent of record order."""
    content_columns = ["kind", "orderkey", *ORDERS.columns[1:], *LINEITEM.columns[1:]]
    return dict(feed.groupBy("set_no").agg(fingerprint(content_columns)).collect())
