"""Write accepted and quarantined rows to separate partitions in a single pass."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.storage.files import Folder

OUTCOME_COLUMN = "outcome"
ACCEPTED_PARTITION = f"{OUTCOME_COLUMN}=accepted"
QUARANTINED_PARTITION = f"{OUTCOME_COLUMN}=quarantined"


class OutcomePaths(NamedTuple):
    """Output folders for accepted and quarantined rows."""

    accepted: str
    quarantined: str


def quarantine_name(table_name: str) -> str:
    """Return the name of the quarantine table for `table_name` in a snapshot."""
    return f"{table_name}_quarantine"


def with_outcome(df: DataFrame) -> DataFrame:
    """Add the `outcome` partition column. Rows with a non-null `reason` are quarantined."""
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    return df.withColumn(OUTCOME_COLUMN, outcome)


def write_with_quarantine(df: DataFrame, path: str) -> OutcomePaths:
    """Write `df` as Parquet under a new `path`, quarantining rows with a non-null `reason`."""
    with_outcome(df).write.partitionBy(OUTCOME_COLUMN).parquet(path)
    output_folder = Folder(df.sparkSession, path)
    return OutcomePaths(
        output_folder.make(ACCEPTED_PARTITION),
        output_folder.make(QUARANTINED_PARTITION),
    )
