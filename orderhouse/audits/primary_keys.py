"""Find duplicate primary keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import sum_or_zero
from orderhouse.operators.frames import union_all
from orderhouse.operators.joins import regroup
from orderhouse.operators.membership import join_with_prefilter
from orderhouse.plans.reports import row_counts
from orderhouse.schema import TABLES, Table
from orderhouse.storage.files import Folder
from orderhouse.storage.workspace import new_work_folder
from orderhouse.warehouse import Warehouse

# Every key has one or two integer columns, so all tables can share one key schema.
KEY_COLUMNS = ("key_1", "key_2")


def normalized_key_exprs(columns: Sequence[str]) -> list[str]:
    """Return SQL expressions mapping a key to the common schema, so tables can share a shuffle."""
    return [
        f"bigint({value}) AS {alias}"
        for value, alias in zip([*columns, 0], KEY_COLUMNS)
    ]


def repeated_keys(wh: Warehouse) -> dict[Table, DataFrame]:
    """Return duplicate keys and their row counts (`copies`) for each table that has duplicates.

    Only key columns are read and shuffled. The result is materialized in the shared folder.
    """
    keys = union_all(
        wh[table].selectExpr(
            f"{table_no} AS table_no", *normalized_key_exprs(table.key)
        )
        for table_no, table in enumerate(TABLES)
    )
    duplicates = (
        keys.groupBy(*keys.columns)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    folder = Folder(wh.spark, new_work_folder(wh.spark, "repeated_keys"))
    duplicates.write.partitionBy("table_no").parquet(folder.path)

    def read_partition(table_no: int, table: Table) -> DataFrame:
        reader = wh.spark.read.schema(duplicates.drop("table_no").schema)
        key_exprs = (
            F.col(key_col).alias(name) for key_col, name in zip(KEY_COLUMNS, table.key)
        )
        return reader.parquet(folder / f"table_no={table_no}").select(
            *key_exprs, "copies"
        )

    partitions = (
        (i, table) for i, table in enumerate(TABLES) if folder.has(f"table_no={i}")
    )
    return {table: read_partition(table_no, table) for table_no, table in partitions}


def versions(df: DataFrame, table: Table, keys: DataFrame) -> DataFrame:
    """Return the distinct rows matching `keys`, each with its occurrence count in `copies`."""
    matched_rows = join_with_prefilter(df, keys, table.key, "left_semi", salted=True)
    return regroup(matched_rows, table.columns, F.count("*").alias("copies"))


def audit_primary_keys(wh: Warehouse) -> DataFrame:
    """Count duplicate keys per table, and how many of them have conflicting rows."""
    count_dfs = [
        row_counts(wh).withColumns({"surplus": F.lit(0), "versions": F.lit(0)})
    ]
    for table, keys in repeated_keys(wh).items():
        key_counts = (
            versions(wh[table], table, keys)
            .groupBy(*table.key)
            .agg((F.sum("copies") - 1).alias("surplus"), F.count("*").alias("versions"))
        )
        count_dfs.append(
            key_counts.select(
                F.lit(table.name).alias("table_name"), "surplus", "versions"
            )
        )
    row_count = sum_or_zero("row_count")
    duplicate_count = sum_or_zero("surplus")
    return (
        union_all(count_dfs, fill=True)
        .groupBy("table_name")
        .agg(
            row_count.alias("row_count"),
            (row_count - duplicate_count).alias("distinct_keys"),
            F.count_if(F.col("surplus") > 0).alias("repeated_keys"),
            F.count_if(F.col("versions") > 1).alias("conflicting_keys"),
            duplicate_count.alias("surplus_rows"),
        )
    )
