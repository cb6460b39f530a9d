"""Fit the data generator's list weights to token frequencies in a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import ratio, integer_divide
from orderhouse.generation.standard_values import CODE_LISTS
from orderhouse.inputs import NAMED_LISTS
from orderhouse.operators.frames import union_all
from orderhouse.schema import TABLES
from orderhouse.storage.drafts import StagedOutput
from orderhouse.warehouse import Warehouse

WORD_LISTS = ("nouns", "verbs", "adjectives", "adverbs")
MAX_WEIGHT = 2**31 - 1
_FREQUENCY_COLUMNS = ("list_name", "token", "uses")


def fit_weights(wh: Warehouse, named_lists: DataFrame) -> DataFrame:
    """Compute the frequency (`fitted_weight`) of each code and word and its `share` of its list."""
    code_lists = [name for name, _ in CODE_LISTS.values()]
    entries = named_lists.filter(F.col("list_name").isin(*WORD_LISTS, *code_lists))
    join_keys = ["list_name", "token"]
    weight = F.col("fitted_weight")
    counts = (
        union_all([*_code_occurrences(wh), _count_words(wh)])
        .join(entries, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.sum("uses").alias("uses"))
    )
    return (
        entries.join(counts, join_keys, "left")
        .select(
            "list_name",
            "pos",
            "token",
            F.coalesce("uses", F.lit(0)).alias("fitted_weight"),
        )
        .withColumn(
            "share", ratio(weight, F.sum(weight).over(Window.partitionBy("list_name")))
        )
    )


def _code_occurrences(wh: Warehouse) -> list[DataFrame]:
    return [
        wh[table]
        .select(F.lit(CODE_LISTS[column][0]), column, F.lit(1))
        .toDF(*_FREQUENCY_COLUMNS)
        for table in TABLES
        for column in table.columns
        if column in CODE_LISTS
    ]


def _count_words(wh: Warehouse) -> DataFrame:
    """Count words (runs of ASCII letters) in the full text of order and line item comments.

    Space-delimited tokens are pre-aggregated, so the costlier regex runs once per distinct token.
    """
    comments = wh.orders.select("o_comment").union(wh.lineitem.select("l_comment"))
    return (
        comments.select(F.explode(F.split("o_comment", " ")).alias("spelling"))
        .groupBy("spelling")
        .agg(F.count("*").alias("uses"))
        .withColumn(
            "token", F.explode(F.regexp_extract_all("spelling", F.lit("[A-Za-z]+"), 0))
        )
        .withColumn("list_name", F.explode(F.lit(list(WORD_LISTS))))
        .select(*_FREQUENCY_COLUMNS)
    )


def write_fitted_lists(
    named_lists: DataFrame, fitted_weights: DataFrame, output_dir: str
) -> str:
    """Write a complete replacement `named_lists` table, using fitted weights where available.

    If any count exceeds `MAX_WEIGHT`, its whole list is scaled down proportionally.
    """
    count = F.col("fitted_weight")
    divisor = 1 + integer_divide(
        F.max(count).over(Window.partitionBy("list_name")) - 1, MAX_WEIGHT
    )
    weight = F.coalesce(
        integer_divide(count + divisor - 1, divisor).cast("int"), "weight"
    )
    lists = named_lists.join(
        fitted_weights.drop("token"), list(NAMED_LISTS.key), "left"
    )
    staged = StagedOutput(named_lists.sparkSession, output_dir)
    name = f"{NAMED_LISTS.name}.parquet"
    lists.withColumn("weight", weight).select(*NAMED_LISTS.columns).write.parquet(
        staged / name
    )
    return staged.publish(name)
