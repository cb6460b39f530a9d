"""Streaming ingestion of delimited text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderhouse.schema import Table
from orderhouse.sources import delimited
from orderhouse.sources.lines import REJECTS_DDL, clear_valid_raw_text
from orderhouse.storage.quarantine import OUTCOME_COLUMN, with_outcome


def load_continuously(lines: DataFrame, table: Table, folder: str) -> DataStreamWriter:
    """Append valid lines as typed rows and quarantine invalid ones, with exactly-once semantics.

    Both go to partitions of one file sink, so each micro-batch commits rows and rejects atomically.
    """
    parsed = with_outcome(clear_valid_raw_text(delimited.parse(lines, table)))
    writer = parsed.writeStream.format("parquet").partitionBy(OUTCOME_COLUMN)
    return writer.options(
        path=f"{folder}/{table.name}", checkpointLocation=f"{folder}/progress"
    )


def read_loaded_lines(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read all committed lines with their source and `outcome`; quarantined ones have a `reason`."""
    ddl = f"{REJECTS_DDL}, {table.ddl}, {OUTCOME_COLUMN} string"
    return spark.read.schema(ddl).parquet(f"{folder}/{table.name}")
