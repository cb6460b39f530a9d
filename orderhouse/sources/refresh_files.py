"""Read and write refresh files: new orders, new line items and delete keys, segmented per set."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import integer_divide
from orderhouse.operators.frames import (
    range_partition_and_sort,
    create_literal_df,
    union_all,
)
from orderhouse.schema import BIGINT, LINEITEM, ORDERS, Field, Table
from orderhouse.session import run_in_parallel
from orderhouse.sources import delimited
from orderhouse.sources.formats import DELIMITED, INSERT, get_renderer
from orderhouse.sources.lines import ORIGIN_DDL, REJECTS_DDL, clear_valid_raw_text
from orderhouse.storage.drafts import StagedOutput
from orderhouse.storage.files import Folder
from orderhouse.storage.quarantine import quarantine_name, write_with_quarantine
from orderhouse.storage.snapshots import Snapshot, SnapshotFolder, StoredTable

DELETE_KEYS = Table("delete", key=("orderkey",), fields=(Field("orderkey", BIGINT),))

# Schema and file name prefix (the part before ".u<set>.<segment>") for each kind of change.
TABLES_BY_KIND = {"order": ORDERS, "line": LINEITEM, "delete": DELETE_KEYS}
FILE_STEMS = {"order": "orders.tbl", "line": "lineitem.tbl", "delete": "delete"}

_SET_SEGMENT_DDL = "set_no int, segment int"


def insert_segment(rank: Column, keys: Column, segments: int) -> Column:
    """Map an order's zero-based `rank` to a segment of size `ceil(keys / segments)`."""
    return (
        1 + integer_divide(rank, _keys_per_segment(keys + (segments - 1), segments))
    ).cast("int")


def delete_segment(rank: Column, keys: Column, segments: int) -> Column:
    """Map a delete key's zero-based `rank` to a segment of size `keys // segments + 1`."""
    return (1 + integer_divide(rank, _keys_per_segment(keys, segments) + 1)).cast("int")


def _keys_per_segment(keys: Column, segments: int) -> Column:
    if segments < 1:
        raise ValueError("there must be at least one segment")
    return integer_divide(keys, segments)


def parse_changes(lines: DataFrame, kind: str) -> DataFrame:
    """Parse the files for one kind of change, deriving `set_no` and `segment` from file names."""
    name_pattern = (
        rf"(?:\A|[/=]){re.escape(FILE_STEMS[kind])}\.u([0-9]{{1,9}})\.([0-9]{{1,9}})\z"
    )
    matching_lines = lines.filter(F.col("file_name").rlike(name_pattern)).withColumns(
        {
            "set_no": F.regexp_extract("file_name", name_pattern, 1).cast("int"),
            "segment": F.regexp_extract("file_name", name_pattern, 2).cast("int"),
        }
    )
    return delimited.parse(matching_lines, TABLES_BY_KIND[kind])


def import_changes(lines: DataFrame, folder: str) -> Snapshot:
    """Parse refresh file lines into typed tables and publish them as one snapshot in `folder`.

    The snapshot contains `order`, `line` and `delete`, plus a `<kind>_quarantine` table for each.
    """
    snapshots = SnapshotFolder(lines.sparkSession, folder)

    def write(kind: str) -> dict[str, StoredTable]:
        parsed = clear_valid_raw_text(parse_changes(lines, kind))
        accepted_path, quarantine_path = write_with_quarantine(
            parsed, snapshots.new_path(kind)
        )
        return {
            kind: StoredTable(
                accepted_path,
                f"{ORIGIN_DDL}, {_SET_SEGMENT_DDL}, {TABLES_BY_KIND[kind].ddl}",
            ),
            quarantine_name(kind): StoredTable(
                quarantine_path, f"{REJECTS_DDL}, {_SET_SEGMENT_DDL}"
            ),
        }

    results = run_in_parallel(lines.sparkSession, write, TABLES_BY_KIND)
    tables = {name: table for result in results for name, table in result.items()}
    return snapshots.publish(tables, after=snapshots.latest())


def summarize_import(snapshot: Snapshot) -> DataFrame:
    """Return accepted and rejected line counts and order key statistics for each imported file."""
    file_columns = ("file_name", "set_no", "segment")

    def select_keys(table: str, kind: str, orderkey: Column) -> DataFrame:
        return snapshot[table].select(
            *file_columns, F.lit(kind).alias("kind"), orderkey.alias("orderkey")
        )

    accepted = [
        select_keys(kind, kind, F.col(schema.key[0]))
        for kind, schema in TABLES_BY_KIND.items()
    ]
    rejected = [
        select_keys(quarantine_name(kind), kind, F.lit(None).cast("bigint"))
        for kind in TABLES_BY_KIND
    ]
    return (
        union_all(accepted + rejected)
        .groupBy(*file_columns, "kind")
        .agg(
            F.count("orderkey").alias("accepted"),
            F.count_if(F.col("orderkey").isNull()).alias("rejected"),
            F.count_distinct("orderkey").alias("order_keys"),
            F.min("orderkey").alias("first_key"),
            F.max("orderkey").alias("last_key"),
        )
    )


def write_sets(
    changes: Mapping[str, DataFrame],
    folder: str,
    file_format: str = DELIMITED,
    gather: bool = True,
) -> None:
    """Write each kind of change as text files. Rows must have `set_no` and `segment` columns.

    Each logical file is a folder, `set_no=<set>/file=<name>.u<set>.<segment>`, so multiple tasks
    can write a large one. Each written set is fully overwritten; other sets are left unchanged.
    Pass `gather=False` to skip the shuffle when rows are already in file order.
    Delete keys are written in the delimited format even when `file_format` is INSERT.
    """
    renderers = dict.fromkeys(TABLES_BY_KIND, get_renderer(file_format))
    if file_format == INSERT:
        renderers["delete"] = delimited.render
    lines = union_all(
        df.select(
            "set_no",
            F.concat(
                F.lit(f"{FILE_STEMS[kind]}.u"), "set_no", F.lit("."), "segment"
            ).alias("file"),
            renderers[kind](TABLES_BY_KIND[kind]).alias("line"),
        )
        for kind, df in changes.items()
    )
    if gather:
        lines = range_partition_and_sort(lines, "set_no", "file", "line")
    staging = StagedOutput(lines.sparkSession, folder)
    lines.write.partitionBy("set_no", "file").text(staging / "sets")
    for name in Folder(lines.sparkSession, staging / "sets").names():
        staging.publish(f"sets/{name}", name)


def read_set_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Read `set_no`, `kind`, `segment` and `orderkey` for each line of delimited refresh sets."""
    lines = read_set_lines(spark, folder)
    return lines.withColumn("orderkey", delimited.first_field()).drop("line")


def read_set_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `line` written by `write_sets`, with its `set_no`, `kind` and `segment`."""
    if not Folder(spark, folder).names():
        return create_literal_df(
            spark, [], "set_no int, kind string, segment int, line string"
        )
    lines = spark.read.text(folder, lineSep="\n").withColumnRenamed("value", "line")
    kind_exprs = (
        F.when(F.col("file").startswith(stem), kind)
        for kind, stem in FILE_STEMS.items()
    )
    return lines.select(
        F.col("set_no").cast("int"),
        F.coalesce(*kind_exprs).alias("kind"),
        F.substring_index("file", ".", -1).cast("int").alias("segment"),
        "line",
    )
