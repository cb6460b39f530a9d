"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderhouse.functions.literals import complex_literal
from orderhouse.operators.sizing import estimate_task_count


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `fill` is set, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small literal DataFrame, such as a parameter grid, that needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    values = complex_literal(records, f"array<{schema.simpleString()}>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(values))


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into a filter once per reference. Spark
    cannot do this through a generator, so the value is computed only once.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def range_partition_and_sort(rows: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition and sort rows for a write partitioned by the leading `order_by` columns.

    Each task gets an equal-sized range, so large output partitions are split across tasks and
    small ones are not fragmented into many files.
    """
    return rows.repartitionByRange(
        estimate_task_count(rows), *order_by
    ).sortWithinPartitions(*order_by)


def aggregate_to_rows(
    rows: DataFrame, measures: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Aggregate in a single pass, returning one row per mapping of names to SQL aggregates."""
    structs = (
        "struct({})".format(
            ", ".join(f"{sql} AS {name}" for name, sql in measure.items())
        )
        for measure in measures
    )
    return rows.selectExpr(f"array({', '.join(structs)}) AS measures").select(
        F.inline("measures")
    )


def aggregate_each(
    dfs: Mapping[str, DataFrame], label: str, **aggregates: Column
) -> DataFrame:
    """Aggregate each DataFrame, even if empty, to one row with its name in the `label` column."""
    columns = [value.alias(name) for name, value in aggregates.items()]
    return union_all(
        df.agg(F.lit(name).alias(label), *columns) for name, df in dfs.items()
    )
