"""Table comparison with multiset semantics: row order is ignored, but duplicates count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str]) -> Column:
    """Build an aggregate checksum of the column names and all row values.

    Row hashes are summed, so tasks can compute partial results independently. Spark's hash skips
    nulls, so each column's null flag is hashed too.
    """
    row_hash = F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))
    hash_sum = F.sum(row_hash.cast("decimal(28,0)"))
    return F.sha2(
        F.concat_ws(" ", F.lit(",".join(columns)), F.count("*"), hash_sum), 256
    )


def diff_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the rows whose counts differ, with `surplus` as the actual minus expected count."""
    signed = expected.withColumn("sign", F.lit(-1)).unionByName(
        actual.withColumn("sign", F.lit(1))
    )
    count_diffs = signed.groupBy(*expected.columns).agg(F.sum("sign").alias("surplus"))
    return count_diffs.filter(F.col("surplus") != 0)
