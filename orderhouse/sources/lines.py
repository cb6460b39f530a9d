"""Read text files as numbered lines, with parse and export helpers for line-based formats."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.text import contains_any_char
from orderhouse.inputs import LANDING_LINES
from orderhouse.operators.frames import create_literal_df, with_computed_once
from orderhouse.operators.positions import block_row_offset
from orderhouse.schema import Field, Table
from orderhouse.session import run_in_parallel
from orderhouse.storage.drafts import StagedOutput
from orderhouse.storage.files import Folder
from orderhouse.storage.workspace import stage

ORIGIN_COLUMNS = ("file_name", "line_no")
ORIGIN_DDL = "file_name string, line_no bigint"
REJECTS_DDL = f"{ORIGIN_DDL}, line string, reason string"
MALFORMED = "malformed line"
UNWRITABLE = "reserved character in text"
HEADER_FILE = "header.txt"

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class ExportPaths:
    """Output folders for an export's text files and its quarantined rows."""

    files: str
    quarantine: str


def file_stem(table: Table) -> str:
    """Return the file name prefix for a table's text files."""
    return f"{table.name}.tbl"


def read_text(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read the files under `paths` into a `line` column, splitting only on LF."""
    return spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).toDF(
        "line"
    )


def read_lines(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Read numbered lines from the files in `folder` whose names start with `prefix`.

    A subfolder of part files, as produced by this package's writers, is treated as one file named
    after the subfolder. Large files are read in parallel splits. Only the offset of each split is
    staged, so the source files must not change while the result is in use.
    """
    root = Folder(spark, folder)
    if not root.has(""):
        raise FileNotFoundError(f"there is no folder {folder}")
    paths = [root / name for name in root.names() if name.startswith(prefix)]
    if not paths:
        return create_literal_df(spark, [], LANDING_LINES.ddl)
    split_key = ["path", "start"]
    raw_lines = _scan_in_fixed_splits(spark, paths)
    offset = block_row_offset(["file_name"], split_key, "lines") + 1 - F.col("first_id")
    split_offsets = (
        raw_lines.groupBy(*split_key)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("lines"))
        .withColumn("file_name", _relative_file_name(root, F.col("path")))
        .select(*split_key, "file_name", offset.alias("offset"))
    )
    return raw_lines.join(stage(split_offsets, "splits"), split_key).select(
        "file_name", (F.col("id") + F.col("offset")).alias("line_no"), "line"
    )


def _scan_in_fixed_splits(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each `line` with its split's `path` and `start`, and an `id` stable across scans.

    Spark recomputes file splits for each query from the executor count and the config of the
    session that opened the files. Opening them in a cloned session pins both inputs.
    """
    pinned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    if pinned_session.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        pinned_session.conf.set(
            _MIN_PARTITIONS_SETTING, spark._jsparkSession.leafNodeDefaultParallelism()
        )
    scanned = pinned_session.read.text(
        paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    # A union inherits the session of its left operand, so the scan runs in the caller's session.
    return create_literal_df(spark, [], scanned.schema.toDDL()).limit(0).union(scanned)


def _relative_file_name(root: Folder, uri: Column) -> Column:
    depth = urlsplit(root.path, allow_fragments=False).path.rstrip("/").count("/")
    relative_path = F.regexp_replace(
        F.parse_url(uri, F.lit("PATH")), rf"^(/[^/]*){{{depth}}}/", ""
    )
    decoded = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, rf"/(part-[0-9][^/]*|{HEADER_FILE})$", "")


def filter_table_lines(
    landing_lines: DataFrame, folder: str, table: Table
) -> DataFrame:
    """Filter the landing table to the lines from one table's files in a delivery folder."""
    return landing_lines.filter(
        F.col("file_name").startswith(f"{folder}/{file_stem(table)}")
    )


def cast_fields(
    lines: DataFrame,
    table: Table,
    convert: Callable[[Column, Field], Column],
    null_marker: str | None = None,
) -> DataFrame:
    """Replace the `fields` array column with the table's typed columns and a `reason`.

    `fields` is null for malformed lines. `reason` describes the validation failure and is null
    for valid lines. `null_marker` represents null in columns outside the primary key.
    """
    fields = F.col("fields")
    raw_values = {
        field: F.get(fields, index) for index, field in enumerate(table.fields)
    }
    typed_values = {
        field.name: convert(text, field) for field, text in raw_values.items()
    }
    reason = F.when(fields.isNull(), MALFORMED)
    for field, text in raw_values.items():
        is_invalid = F.col(field.name).isNull()
        if null_marker and field.name not in table.key:
            is_invalid &= text != null_marker
        reason = reason.when(is_invalid, f"bad {field.name}")
    return with_computed_once(lines.withColumns(typed_values), "reason", reason).drop(
        "fields"
    )


def clear_valid_raw_text(parsed: DataFrame) -> DataFrame:
    """Set the raw `line` to null for valid rows, keeping it only for rejected rows."""
    return parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def export_lines(
    df: DataFrame, table: Table, folder: str, line: Column, reserved_chars: str
) -> ExportPaths:
    """Write `line` for each row to `<folder>/<table>.tbl`, replacing any previous export.

    Rows with any of `reserved_chars` in a text column are written to
    `<folder>/quarantine/<table>` as Parquet instead.
    """
    staging = StagedOutput(df.sparkSession, folder)
    export_dir = file_stem(table)
    quarantine_dir = f"quarantine/{table.name}"
    has_reserved_char = contains_any_char(table.text_columns, reserved_chars)
    rejected = df.filter(has_reserved_char).withColumn("reason", F.lit(UNWRITABLE))
    writes = [
        lambda: df.filter(~has_reserved_char)
        .select(line)
        .write.text(staging / export_dir),
        lambda: rejected.write.parquet(staging / quarantine_dir),
    ]
    run_in_parallel(df.sparkSession, lambda write: write(), writes)
    return ExportPaths(
        quarantine=staging.publish(quarantine_dir), files=staging.publish(export_dir)
    )
