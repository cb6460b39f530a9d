"""Split a refresh feed into file segments that can be applied in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.text import contains_any_char
from orderhouse.operators.frames import union_all
from orderhouse.operators.groups import first_per_key
from orderhouse.operators.joins import join_summary
from orderhouse.operators.positions import with_row_numbers
from orderhouse.refresh.feed import (
    DELETE,
    INSERT_KINDS,
    rejection_reason,
    get_valid_inserts,
    list_set_numbers,
)
from orderhouse.sources import insert_script
from orderhouse.sources.delimited import replace_reserved_chars
from orderhouse.sources.formats import INSERT
from orderhouse.sources.lines import UNWRITABLE
from orderhouse.sources.refresh_files import delete_segment, insert_segment, write_sets
from orderhouse.storage.drafts import StagedOutput


def write_segmented(
    feed: DataFrame, folder: str, insert_segments: int, delete_segments: int
) -> None:
    """Write the feed's valid records as refresh files, keeping the first per set and key.

    Segments are order key ranges, so line items are in the same segment as their order. Pipes and
    line breaks in string columns are replaced with spaces. Existing sets in `folder` that are not
    in the feed are left unchanged.
    """
    changes = _segment_changes(feed, insert_segments, delete_segments)
    sanitized_inserts = {
        kind: replace_reserved_chars(changes[kind], table)
        for table, kind in INSERT_KINDS.items()
    }
    write_sets(changes | sanitized_inserts, folder)


def write_scripts(feed: DataFrame, folder: str, segments: int) -> str:
    """Like `write_segmented`, but write only the inserts, as SQL scripts, and return their folder.

    Records with a line break in a string column go to `<folder>/quarantine`, which is also
    partitioned and replaced by set.
    """
    changes = _segment_changes(feed, segments, segments)
    writable_inserts = {}
    rejected_inserts = []
    for table, kind in INSERT_KINDS.items():
        has_line_break = contains_any_char(
            table.text_columns, insert_script.RESERVED_CHARS
        )
        writable_inserts[kind] = changes[kind].filter(~has_line_break)
        rejected_inserts.append(
            changes[kind].filter(has_line_break).withColumn("kind", F.lit(kind))
        )
    staging = StagedOutput(feed.sparkSession, f"{folder}/quarantine")
    quarantined_rows = union_all(rejected_inserts, fill=True).withColumn(
        "reason", F.lit(UNWRITABLE)
    )
    quarantined_rows.write.partitionBy("set_no").parquet(staging / "sets")
    for set_no in list_set_numbers(feed):
        staging.publish(f"sets/set_no={set_no}", f"set_no={set_no}")
    write_sets(writable_inserts, f"{folder}/scripts", INSERT)
    return f"{folder}/scripts"


def _segment_changes(
    feed: DataFrame, insert_segments: int, delete_segments: int
) -> dict[str, DataFrame]:
    key_segments = _assign_key_segments(feed, insert_segments, delete_segments)
    changes = {DELETE: key_segments.filter("is_delete")}
    for table, kind in INSERT_KINDS.items():
        deduplicated_inserts = first_per_key(
            get_valid_inserts(feed, table), ["set_no", *table.key], ["record_id"]
        )
        segments = key_segments.filter("NOT is_delete").withColumnRenamed(
            "orderkey", table.key[0]
        )
        changes[kind] = deduplicated_inserts.join(
            segments.drop("is_delete"), ["set_no", table.key[0]]
        )
    return changes


def _assign_key_segments(
    feed: DataFrame, insert_segments: int, delete_segments: int
) -> DataFrame:
    """Assign each set's insert and delete keys to segments by rank, using one distributed sort."""
    group_columns = ["set_no", "is_delete"]
    keys = (
        feed.filter(rejection_reason().isNull())
        .select("set_no", (F.col("kind") == DELETE).alias("is_delete"), "orderkey")
        .distinct()
    )
    numbered_keys = with_row_numbers(
        keys.orderBy(*group_columns, "orderkey"), "position"
    )
    group_stats = numbered_keys.groupBy(*group_columns).agg(
        F.min("position").alias("start"), F.count("*").alias("keys")
    )
    rank = F.col("position") - F.col("start")
    key_count = F.col("keys")
    segment = F.when(
        F.col("is_delete"), delete_segment(rank, key_count, delete_segments)
    ).otherwise(insert_segment(rank, key_count, insert_segments))
    return join_summary(numbered_keys, group_stats, group_columns).select(
        *group_columns, "orderkey", segment.alias("segment")
    )
