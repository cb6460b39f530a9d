"""Row selection within groups of any size, using map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.operators.joins import join_summary


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the `order_by` columns."""
    value_cols = [name for name in df.columns if name not in key]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("first")
    return df.groupBy(*key).agg(first_row).select(*key, "first.*").select(*df.columns)


def filter_best_per_key(
    df: DataFrame, key: Sequence[str], value_col: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Keep all rows with the minimum or maximum non-null `value_col` for their key.

    `agg_func` is `F.min` or `F.max`.
    """
    df = df.filter(F.col(value_col).isNotNull())
    extremes = df.groupBy(*key).agg(agg_func(value_col).alias(value_col))
    return join_summary(df, extremes, [*key, value_col])


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows for each key, with their row number in `rank_col`.

    Spark plans this filter as a window group limit before the shuffle, so each task emits at most
    `n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
