"""Vertically partition a table into one Parquet dataset per column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderhouse.schema import Table
from orderhouse.session import run_in_parallel
from orderhouse.storage.drafts import StagedOutput


def value_columns(table: Table) -> list[str]:
    """Return the non-primary-key columns, each of which is written as a separate dataset."""
    return [name for name in table.columns if name not in table.key]


def split_columns(rows: DataFrame, table: Table, folder: str) -> str:
    """Write each value column with the primary key to `<folder>/<table>.columns/<column>`.

    Each write scans only the columns it needs and requires no shuffle. The datasets are published
    together, replacing any previous output. Returns their parent folder.
    """
    staging = StagedOutput(rows.sparkSession, folder)
    name = f"{table.name}.columns"

    def write_column(column: str) -> None:
        rows.select(*table.key, column).write.parquet(staging / f"{name}/{column}")

    run_in_parallel(rows.sparkSession, write_column, value_columns(table))
    return staging.publish(name)


def read_column(spark: SparkSession, path: str, table: Table, column: str) -> DataFrame:
    """Read the primary key and one column from the folder returned by `split_columns`."""
    fields = tuple(
        field for field in table.fields if field.name in (*table.key, column)
    )
    return spark.read.schema(Table(column, table.key, fields).ddl).parquet(
        f"{path}/{column}"
    )


def join_columns(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Rejoin a split table on its primary key. Rows that share a key must be exact duplicates."""
    first_df, *other_dfs = (
        read_column(spark, path, table, name) for name in value_columns(table)
    )
    joined = reduce(
        lambda acc, df: acc.join(df.distinct(), list(table.key)), other_dfs, first_df
    )
    return joined.select(*table.columns)
