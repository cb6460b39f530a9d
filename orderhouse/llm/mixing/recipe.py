"""Mix configuration and per-source target word counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.literals import complex_literal


@dataclass(frozen=True)
class MixRecipe:
    """Settings for a mix of `total_share` times the corpus word count.

    Each source is capped at `most_epochs` epochs. A `weights` mapping is keyed by source name, and
    missing or null sources get weight 0. A sequence is cycled over the sources in code point order,
    nulls last.
    """

    weights: Mapping[str, float] | Sequence[float]
    total_share: float = 1.0
    most_epochs: float = 2.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.most_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and no weight or share may be negative"
            )
        if min(self.block_words, self.shard_blocks) < 1:
            raise ValueError("blocks and shards cannot be empty")

    def targets(self, source_sizes: DataFrame) -> DataFrame:
        """Add `source_no` and `target`, given one row per `source` with its `source_size`.

        Uses water-filling: sources saturate in order of capacity per unit of weight. Assuming that
        all earlier sources are saturated gives a candidate level at which the rest share the
        remaining words, and the maximum is the true level. This redistributes all excess in one pass.
        """
        name_window = Window.orderBy(F.asc_nulls_last("source"))
        capacity_window = Window.orderBy(F.try_divide("room", "weight"), "source_no")
        preceding_rows = capacity_window.rowsBetween(Window.unboundedPreceding, -1)
        all_rows = capacity_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def subtract_preceding(total: Column, column: str) -> Column:
            return total - F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))

        remaining_words = subtract_preceding(
            F.sum("source_size").over(all_rows) * float(self.total_share), "room"
        )
        level = F.try_divide(
            remaining_words,
            subtract_preceding(F.sum("weight").over(all_rows), "weight"),
        )
        capacity = F.when(
            F.col("weight") > 0, F.col("source_size") * float(self.most_epochs)
        )
        return (
            source_sizes.withColumn("source_no", F.row_number().over(name_window) - 1)
            .withColumn("weight", self._weight())
            .withColumn("room", capacity.otherwise(0.0))
            .withColumn("level", level)
            .withColumn(
                "target",
                F.least("room", F.col("weight") * F.max("level").over(all_rows)),
            )
            .select(*source_sizes.columns, "source_no", "target")
        )

    def _weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            weight_map = complex_literal(dict(self.weights), "map<string, double>")
            return F.coalesce(weight_map[F.col("source")], F.lit(0.0))
        return complex_literal(list(self.weights), "array<double>")[
            F.col("source_no") % len(self.weights)
        ]
