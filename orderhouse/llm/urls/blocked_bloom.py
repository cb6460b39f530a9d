"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed in Spark."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.storage.workspace import stage

# A block is one cache line of eight 64-bit words, and a value sets one bit in each word.
WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * WORDS_PER_BLOCK
BITS_PER_VALUE = 16


class BlockedBloomFilter:
    """A Bloom filter over the values of a single-column DataFrame, capped at `max_bytes`.

    The false positive rate is about 0.1%, or higher if the cap allows fewer than `BITS_PER_VALUE`
    bits per value. The bit array is sent to every task as the result of a scalar subquery.
    """

    def __init__(self, values: DataFrame, max_bytes: int):
        required_blocks = math.ceil(values.count() * BITS_PER_VALUE / (8 * BLOCK_BYTES))
        self.blocks = max(1, min(required_blocks, max_bytes // BLOCK_BYTES))
        block, masks = self._address(values[0])
        block_ids = values.sparkSession.range(0, self.blocks, numPartitions=1)
        words = F.array(*(F.bit_or(F.col("masks")[i]) for i in range(WORDS_PER_BLOCK)))
        self._words = stage(
            values.select(block.alias("block"), F.array(*masks).alias("masks"))
            .union(block_ids.select("id", F.array_repeat(F.lit(0), WORDS_PER_BLOCK)))
            .groupBy("block")
            .agg(words.alias("words"))
            .agg(
                F.sort_array(F.collect_list(F.struct("block", "words"))).alias("blocks")
            )
            .select(F.flatten("blocks.words").alias("words")),
            "bloom_filter",
        )

    def may_contain(self, value: Column) -> Column:
        """Test `value` for membership. False positives are possible, but false negatives are not."""
        block, masks = self._address(value)
        words = self._words.scalar()
        offset = (block * WORDS_PER_BLOCK).cast("int")
        is_set = (
            F.get(words, offset + i).bitwiseAND(mask) != 0
            for i, mask in enumerate(masks)
        )
        return reduce(and_, is_set)

    def _address(self, value: Column) -> tuple[Column, list[Column]]:
        """Return a value's block index and per-word bit masks, derived from separate hashes."""
        value_hash = F.xxhash64(value)
        bits = (
            F.shiftright(F.xxhash64(value_hash), 6 * i).bitwiseAND(63)
            for i in range(WORDS_PER_BLOCK)
        )
        one = F.lit(1).cast("bigint")
        masks = [F.call_function("shiftleft", one, bit.cast("int")) for bit in bits]
        return F.pmod(value_hash, self.blocks), masks
