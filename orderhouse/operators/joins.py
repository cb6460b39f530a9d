"""Joins that handle skew through pre-aggregation, salting or adaptive query execution (AQE)."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderhouse.operators.sizing import fits_broadcast, estimate_task_count

# A key is hot if it reaches this fraction of the sample and has enough rows to be significant.
HOT_KEY_FRACTION = 0.001
MIN_HOT_KEY_SAMPLES = 20
SAMPLE_FRACTION = 0.01
MIN_SALT_BUCKETS = 32


class HotKeys:
    """Detects hot values in a table's key columns, which must all have the same type.

    The table is sampled lazily on the first lookup, and the result is cached for all columns.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self.rows, self._keys = rows, keys
        self._found: list[Row] | None = None
        self._sampling = threading.Lock()

    def __getitem__(self, key: str) -> list:
        """Return the hot values of a column, at most `1 / HOT_KEY_FRACTION` of them."""
        with self._sampling:
            if self._found is None:
                self._found = self._sample()
        return [
            value for key_index, value, _ in self._found if self._keys[key_index] == key
        ]

    def _sample(self) -> list[Row]:
        sample = self.rows.select(*self._keys).sample(SAMPLE_FRACTION, seed=0)
        counts = (
            sample.select(F.posexplode(F.array(*self._keys)))
            .groupBy("pos", "col")
            .count()
        )
        sample_size = counts.agg(F.sum("count") / len(self._keys)).scalar()
        threshold = F.greatest(
            HOT_KEY_FRACTION * sample_size, F.lit(MIN_HOT_KEY_SAMPLES)
        )
        return counts.filter(F.col("count") >= threshold).collect()


def equi_join_condition(**column_pairs: str) -> list[Column]:
    """Build an equi-join condition, e.g. `equi_join_condition(l_orderkey="o_orderkey")`."""
    return [F.col(left) == F.col(right) for left, right in column_pairs.items()]


def join_preaggregated(
    rows: DataFrame,
    other: DataFrame,
    condition: list[Column],
    group_by: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Join the `group_by` columns and `measures` of `rows` to `other`, for the caller to sum.

    If the join requires a shuffle, the measures are pre-aggregated by `group_by`. This reduces a
    hot key to a few rows per task and shuffles partial sums instead of individual rows.
    """
    values = rows.select(
        *group_by, *(value.alias(name) for name, value in measures.items())
    )
    if not fits_broadcast(other):
        values = values.groupBy(*group_by).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
    return values.join(other, condition)


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    other_key: str,
    how: str = "inner",
    source: HotKeys | None = None,
) -> DataFrame:
    """Join rows that cannot be pre-aggregated to `other`, which has one row per key.

    If the join requires a shuffle, hot keys are salted across tasks and the matching row of `other`
    is replicated for each salt. AQE alone can miss skew from identical rows because it measures
    compressed size. `source` provides the hot keys of the table that `rows` was derived from; by
    default `rows` is sampled. Without hot keys, this is a plain join that can use table bucketing.
    """
    condition = equi_join_condition(**{key: other_key})
    source = source or HotKeys(rows, key)
    hot_values = (
        [] if fits_broadcast(other) or fits_broadcast(source.rows) else source[key]
    )
    if not hot_values:
        return rows.join(other, condition, how)
    is_hot = F.col(key).isNull() | F.col(key).isin(hot_values)
    salt, other_salt = _build_salt_columns(
        is_hot, F.col(other_key).isin(hot_values), source.rows
    )
    replicated = other.withColumn("other_salt", other_salt)
    joined = rows.withColumn("salt", salt).join(
        replicated, [*condition, *equi_join_condition(salt="other_salt")], how
    )
    return joined.drop("salt", "other_salt")


def join_summary_salted(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str, source: DataFrame
) -> DataFrame:
    """Run `join_summary`, salting the hot keys of `source`, the table `rows` was derived from.

    Supports composite and null keys. `source` is sampled only if the join requires a shuffle.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in key)
    )
    hot_keys = HotKeys(source.select(key_hash.alias("hash")), "hash")
    if fits_broadcast(summary) or not (hot_hashes := hot_keys["hash"]):
        return join_summary(rows, summary, key, how)
    salt, other_salt = _build_salt_columns(
        key_hash.isin(hot_hashes), key_hash.isin(hot_hashes), source
    )
    rows, summary = rows.withColumn("salt", salt), summary.withColumn(
        "salt", other_salt
    )
    return join_summary(rows, summary, [*key, "salt"], how).drop("salt")


def _build_salt_columns(
    is_hot: Column, is_other_hot: Column, source: DataFrame
) -> tuple[Column, Column]:
    """Build the skewed side's salt and the other side's exploded salts. Non-hot keys get salt 0."""
    num_buckets = max(MIN_SALT_BUCKETS, estimate_task_count(source))
    # Unlike a random salt, the partition ID is stable across task retries.
    salt = F.when(is_hot, F.spark_partition_id() % num_buckets).otherwise(0)
    return salt, F.explode(
        F.sequence(F.lit(0), F.when(is_other_hot, num_buckets - 1).otherwise(0))
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `summary`, an aggregate by `key`, using null-safe equality.

    Null keys match each other, as they do in a group-by. Null-safe equality also gives the join its
    own shuffle. With plain equality it would run in the aggregate's stage, where AQE cannot split
    skewed partitions.
    """
    renames = {name: f"summary_{name}" for name in key}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in renames.items()
    ]
    return rows.join(summary.withColumnsRenamed(renames), condition, how).drop(
        *renames.values()
    )


def regroup(rows: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate to one row per `key`, directly before or after a join on some of those columns.

    Grouping by the columns themselves would share a partitioning with the join, which by default
    prevents Spark's skew join optimization. Grouping by a struct of the columns avoids this, at
    the cost of one extra shuffle of already aggregated rows.
    """
    packed = rows.withColumn("packed_key", F.struct(*key))
    if not aggregates:
        return packed.select("packed_key").distinct().select("packed_key.*")
    grouped = packed.groupBy("packed_key").agg(*aggregates)
    return grouped.select("packed_key.*", *grouped.columns[1:])


def mark_present(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean `flag` column for whether each row's key exists in the much larger `stored`.

    A semi join first filters `stored` to the keys in `rows`, without shuffling `stored` as long as
    `rows` is small. Both sides may contain any number of duplicate keys.
    """
    matched_keys = stored.select(*key).join(regroup(rows, key), list(key), "left_semi")
    flagged_keys = regroup(matched_keys, key).withColumn(flag, F.lit(True))
    return join_summary(rows, flagged_keys, key, "left").withColumn(
        flag, F.col(flag).isNotNull()
    )
