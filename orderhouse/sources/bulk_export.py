"""Export tables for a bulk loader as plain delimited files with a manifest in load order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import sum_or_zero
from orderhouse.operators.frames import create_literal_df, union_all
from orderhouse.schema import TABLES, Table
from orderhouse.session import run_in_parallel
from orderhouse.sources import delimited
from orderhouse.sources.lines import file_stem, read_text
from orderhouse.storage.drafts import StagedOutput
from orderhouse.storage.files import Folder
from orderhouse.storage.workspace import unique_name
from orderhouse.warehouse import Warehouse

MANIFEST_FILE = "load_order.txt"


def export_tables(
    wh: Warehouse,
    folder: str,
    tables: Sequence[Table] = TABLES,
    final_pipe: bool = True,
) -> str:
    """Export tables and return the path of the manifest, whose lines are `<table>|<file>`.

    Parent tables are listed before their children, with paths relative to `folder`. Any previous
    manifest is invalidated first and the new one is published last, so a manifest never references
    an incomplete export.
    """
    wh, staging = wh.pinned(), StagedOutput(wh.spark, folder)
    staging.supersede(MANIFEST_FILE)

    def export_table(table: Table) -> str:
        table_folder = Folder(
            wh.spark, delimited.export(wh[table], table, folder, final_pipe).files
        )
        return "".join(
            f"{table.name}|{file_stem(table)}/{name}\n" for name in table_folder.names()
        )

    entries = run_in_parallel(wh.spark, export_table, sorted(tables, key=TABLES.index))
    temp_manifest = unique_name("_list")
    staging.destination.write_text(temp_manifest, "".join(entries))
    staging.destination.move(temp_manifest, MANIFEST_FILE)
    return staging.destination / MANIFEST_FILE


def summarize_export(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals for an export of all tables from exactly the files in its manifest."""
    root = Folder(spark, folder)
    entries = [line.split("|") for line in root.read_text(MANIFEST_FILE).splitlines()]

    def summarize_table(table: Table) -> DataFrame:
        files = [root / file for name, file in entries if name == table.name]
        lines = (
            read_text(spark, *files)
            if files
            else create_literal_df(spark, [], "line string")
        )
        quarantined_rows = spark.read.schema(table.ddl).parquet(
            root / f"quarantine/{table.name}"
        )
        return lines.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(TABLES.index(table) + 1).alias("load_order"),
            F.lit(quarantined_rows.count()).cast("bigint").alias("set_aside"),
            F.count("*").alias("row_count"),
            sum_or_zero(F.octet_length("line") + 1).alias("byte_count"),
            sum_or_zero(delimited.first_field().cast("decimal(28,0)")).alias("key_sum"),
            F.lit(len(files)).cast("bigint").alias("file_count"),
        )

    return union_all(run_in_parallel(spark, summarize_table, TABLES))
