"""Assign source blocks to the slots of each output shard.

All randomness comes from hashing the seed with a counter, so results are deterministic across
reruns and task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.mixing.recipe import MixRecipe
from orderhouse.operators.positions import block_row_offset
from orderhouse.operators.sizing import get_shuffle_partitions
from orderhouse.storage.workspace import stage

SHUFFLE_ROUNDS = 40
MIN_CELLS = 1024


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of [0, `size`) determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012). Each round pairs up the
    indices and swaps each pair based on a hash bit, so it handles any size without a lookup table.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        round_key = F.xxhash64(key, round_no)
        partner = F.pmod(F.pmod(round_key, size) - position, size)
        swap_hash = F.xxhash64(round_key, F.greatest(position, partner))
        return F.when(swap_hash < 0, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("bigint"), swap_or_not)


def fill_slots(sources: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return one row per slot, with columns `shard`, `source_no`, `epoch`, `block` and `words`.

    In each epoch, a source's full blocks are drawn in a new order, followed by its trailing partial
    block. The final draw is truncated so that the total word count equals the rounded target.

    The result is materialised. Otherwise Spark would estimate its size from the counts before they
    are exploded, and broadcast it regardless of its actual size.
    """
    block_words = recipe.block_words
    source_size = F.col("source_size")
    target_words = F.least(
        F.round("target"), F.floor(source_size * float(recipe.most_epochs))
    ).cast("bigint")
    quotas = (
        sources.select("source_no", "source_size", target_words.alias("wanted"))
        .filter("wanted > 0")
        .withColumn(
            "blocks", F.expr(f"(source_size + {block_words - 1}) div {block_words}")
        )
        .withColumn(
            "last_blocks",
            F.expr(f"(wanted % source_size + {block_words - 1}) div {block_words}"),
        )
        .withColumn("quota", F.expr("wanted div source_size * blocks + last_blocks"))
    )
    position = F.col("turn")
    full_blocks = F.expr(f"source_size div {block_words}")
    shuffled_block = permute_index(
        position, full_blocks, F.xxhash64(F.lit(recipe.seed), "source_no", "epoch")
    )
    epoch_words = F.least(source_size, F.col("wanted") - F.col("epoch") * source_size)
    slots = (
        _assign_draws_to_shards(quotas, recipe)
        .withColumns(
            {"epoch": F.expr("draw div blocks"), "turn": F.expr("draw % blocks")}
        )
        .select(
            "shard",
            "source_no",
            "epoch",
            F.when(position < full_blocks, shuffled_block)
            .otherwise(position)
            .alias("block"),
            F.least(F.lit(block_words), epoch_words - position * block_words).alias(
                "words"
            ),
        )
    )
    return stage(slots, "slots")


def _assign_draws_to_shards(quotas: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Assign a `shard` to each of a source's draws, numbered from 0 to `quota` - 1.

    The multinomial counts deviate slightly from the quotas due to sampling noise. A source that has
    reached its quota is omitted from later shards, and any shortfall goes into overflow shards.
    """
    total_slots, num_sources = quotas.agg(F.sum("quota"), F.count("*")).first()
    total_slots = total_slots or 1
    num_shards = math.ceil(total_slots / recipe.shard_blocks)
    overflow_counts = quotas.select(
        F.lit(num_shards).alias("shard"), "source_no", "quota"
    )
    start = F.col("first")
    is_overflow = F.col("shard") == num_shards
    end = F.least(start + F.col("count"), "quota")
    draws_per_overflow_shard = F.ceil(
        F.col("quota") / total_slots * recipe.shard_blocks
    )
    shard_offset = F.when(
        is_overflow, F.floor((F.col("draw") - start) / draws_per_overflow_shard)
    ).otherwise(0)
    # Set the partition count explicitly, or AQE would coalesce the few count rows into one task.
    num_partitions = min(num_shards, get_shuffle_partitions(quotas.sparkSession))
    return (
        _multinomial_counts(quotas, total_slots, num_sources, recipe)
        .union(overflow_counts)
        .withColumn("first", block_row_offset(["source_no"], ["shard"], "count"))
        .join(quotas, "source_no")
        .filter(start < end)
        .repartition(num_partitions, "shard", "source_no")
        .withColumn("draw", F.explode(F.sequence(start, end - 1)))
        .withColumn("shard", F.col("shard") + shard_offset)
    )


def _multinomial_counts(
    quotas: DataFrame, total_slots: int, num_sources: int, recipe: MixRecipe
) -> DataFrame:
    """Sample a source for each slot and return the slot `count` per `shard` and `source_no`.

    Each source covers an integer range as long as its quota, and each slot draws a random integer
    (`ticket`). Equal-width bins (`cell`) turn the range join into an equi-join without skew.
    """
    bin_width = math.ceil(total_slots / max(num_sources, MIN_CELLS))
    bins = F.expr(
        f"sequence(first_ticket div {bin_width}, (first_ticket + quota - 1) div {bin_width})"
    )
    source_ranges = quotas.withColumn(
        "first_ticket", block_row_offset([], ["source_no"], "quota")
    )
    return (
        quotas.sparkSession.range(total_slots)
        .withColumn("ticket", F.pmod(F.xxhash64(F.lit(recipe.seed), "id"), total_slots))
        .withColumn("cell", F.expr(f"ticket div {bin_width}"))
        .join(source_ranges.withColumn("cell", F.explode(bins)), "cell")
        .filter("ticket >= first_ticket AND ticket < first_ticket + quota")
        .groupBy(F.expr(f"id div {recipe.shard_blocks}").alias("shard"), "source_no")
        .count()
    )
