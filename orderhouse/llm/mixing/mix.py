"""Pack each source's words into blocks and join the blocks to the slots that sampled them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import sum_or_zero
from orderhouse.llm.documents import WHITESPACE, WORD_PATTERN
from orderhouse.llm.mixing.recipe import MixRecipe
from orderhouse.llm.mixing.slots import fill_slots
from orderhouse.operators.frames import with_computed_once
from orderhouse.operators.joins import HotKeys, join_salted, join_summary
from orderhouse.operators.positions import block_row_offset
from orderhouse.operators.sizing import estimate_task_count
from orderhouse.storage.workspace import stage

# Composite key that uniquely identifies a packed row, even among duplicates.
POSITION_KEY = ("source_no", "pile", "seat")
SLOT_COLUMNS = ("shard", "source_no", "epoch", "block")


class Mix:
    """A document mixture defined by a recipe and planned using only word counts.

    Words are delimited by ASCII whitespace. Null texts have no words, null sources form a separate
    source, and duplicate rows or ids count once per occurrence. Only `doc_id`, `text` and `source`
    are interpreted, so other columns may have any name.
    """

    def __init__(self, docs: DataFrame, recipe: MixRecipe):
        self._docs, self._recipe = docs, recipe
        word_count = F.regexp_count(
            F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
        ).cast("bigint")
        doc_sizes = stage(
            docs.select(self._identity(), "source", word_count.alias("size")), "sizes"
        )
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        self.sources = stage(recipe.targets(source_sizes), "sources")
        self.slots = fill_slots(self.sources, recipe)
        self._packed = self._pack(doc_sizes)
        self._floods = HotKeys(doc_sizes.select(_key(F.col("identity"))), "key")

    def taken(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, source `target` and words `taken`."""
        return (
            self._pieces("left")
            .groupBy(*POSITION_KEY, "identity", "size", "source_size", "target")
            .agg(sum_or_zero("count").alias("taken"))
            .select("identity.doc_id", "size", "source_size", "target", "taken")
        )

    def blocks(self) -> DataFrame:
        """Return training examples: `shard`, `position` in it, `source`, `doc_ids` and `tokens`."""
        tokens = F.slice("words", F.col("span.first") + 1, F.col("span.count")).alias(
            "tokens"
        )
        parts = F.sort_array(
            F.collect_list(F.struct("start", "doc_id", "tokens"))
        ).alias("parts")
        shard_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(F.lit(self._recipe.seed), *SLOT_COLUMNS)
        )
        return (
            self._passes()
            .transform(with_computed_once, "words", _extract_matches(WORD_PATTERN))
            .withColumn("span", F.explode("spans"))
            .select(
                "span.*",
                "source_no",
                "epoch",
                "start",
                "row.source",
                "row.doc_id",
                tokens,
            )
            .groupBy(*SLOT_COLUMNS, "source")
            .agg(parts)
            .select(
                "shard",
                (F.row_number().over(shard_window) - 1).alias("position"),
                "source",
                F.col("parts.doc_id").alias("doc_ids"),
                F.flatten("parts.tokens").alias("tokens"),
            )
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document and epoch that samples it.

        A document that overlaps an unsampled block loses the words in that block, and its
        `n_chars` is recomputed if that column exists.
        """
        zero = F.lit(0).cast("bigint")
        is_partial = F.aggregate("spans.count", zero, lambda acc, x: acc + x) < F.col(
            "size"
        )
        words = F.when(is_partial, _extract_matches(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"))
        word_slices = F.transform(
            "spans", lambda span: F.slice("words", span["first"] + 1, span["count"])
        )
        trimmed_text = F.rtrim(
            F.array_join(F.flatten(word_slices), ""), F.lit(WHITESPACE)
        )
        trimmed_row = F.col("row").withField("text", F.col("cut_text"))
        if dtype := dict(self._docs.dtypes).get("n_chars"):
            trimmed_row = trimmed_row.withField(
                "n_chars", F.length("cut_text").cast(dtype)
            )
        return (
            with_computed_once(self._passes(), "words", words)
            .withColumn("cut_text", trimmed_text)
            .withColumn(
                "row",
                F.when(F.col("words").isNull(), F.col("row")).otherwise(trimmed_row),
            )
            .select("row.*")
        )

    def _identity(self) -> Column:
        """Build the struct that identifies a row. Its first field alone sets the packing order."""
        sort_key = F.xxhash64(F.lit(self._recipe.seed), "doc_id", "text").alias("lot")
        metadata_hash = F.xxhash64(F.to_json(F.struct("*").dropFields("text"))).alias(
            "others"
        )
        return F.struct(sort_key, "doc_id", metadata_hash).alias("identity")

    def _pack(self, doc_sizes: DataFrame) -> DataFrame:
        """Concatenate each source's rows in random order and add each row's `start` offset.

        Offsets use a two-level prefix sum: rows within a bucket (`pile`), then buckets within a
        source. With sqrt(n) buckets for n rows, each window holds about sqrt(n) rows at most,
        however large the source. Duplicate rows are grouped into bundles of up to that many
        `copies`, each assigned to a different bucket.
        """
        sqrt_n = math.isqrt(doc_sizes.count()) + 1
        bucket_id = ((F.pmod("identity.lot", sqrt_n) + F.col("bundle")) % sqrt_n).alias(
            "number"
        )
        bundles = (
            doc_sizes.groupBy(*doc_sizes.columns)
            .agg(F.count("*").alias("copies"))
            .withColumn(
                "bundle", F.explode(F.expr(f"sequence(0, (copies - 1) div {sqrt_n})"))
            )
            .withColumn(
                "copies",
                F.least(F.col("copies") - F.col("bundle") * sqrt_n, F.lit(sqrt_n)),
            )
            .withColumn("pile", F.struct("source", bucket_id))
        )
        bucket_offsets = (
            bundles.groupBy("source", "pile")
            .agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
            .withColumn("pile_start", block_row_offset(["source"], ["pile"], "words"))
            .transform(join_summary, self.sources, ["source"])
            .drop("source", "words")
        )
        row_number = F.row_number().over(Window.partitionBy("pile").orderBy("identity"))
        return (
            bundles.repartition(estimate_task_count(doc_sizes), "pile")
            .join(bucket_offsets, "pile")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .withColumn("seat", row_number)
            .withColumn(
                "start",
                F.col("pile_start") + block_row_offset(["pile"], ["seat"], "size"),
            )
        )

    def _pieces(self, how: str) -> DataFrame:
        """Join rows to their blocks' slots. Each match covers `count` words from offset `first`.

        Any number of empty rows can start in one block, so they get a negative block number
        derived from their bucket to avoid skew.
        """
        block_size = self._recipe.block_words
        start = F.col("start")
        end = F.expr("start + size")
        block_range = F.expr(
            f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
        )
        blocks = F.when(F.col("size") > 0, block_range).otherwise(
            F.array(-1 - F.col("pile.number"))
        )
        block_start = F.col("block") * block_size
        span_start = F.greatest(start, block_start)
        span_end = F.least(end, block_start + F.col("words"))
        count = F.when(
            F.col("words").isNotNull() & (span_end > span_start), span_end - span_start
        )
        return (
            self._packed.withColumn("block", F.explode(blocks))
            .join(self.slots, ["source_no", "block"], how)
            .withColumns(
                {"first": (span_start - start).cast("int"), "count": count.cast("int")}
            )
        )

    def _passes(self) -> DataFrame:
        """Return each original `row` with its sampled `spans`, once per epoch that samples it."""
        spans = F.sort_array(
            F.collect_list(F.struct("first", "count", "shard", "block"))
        )
        keyed_docs = self._docs.select(_key(self._identity()), F.struct("*")).toDF(
            "row_key", "row"
        )
        epoch_spans = (
            self._pieces("inner")
            .filter("count IS NOT NULL")
            .groupBy(*POSITION_KEY, _key(F.col("identity")), "start", "size", "epoch")
            .agg(spans.alias("spans"))
        )
        distinct_docs = keyed_docs.dropDuplicates(["row_key"])
        return join_salted(
            epoch_spans, distinct_docs, "key", "row_key", source=self._floods
        )


def _key(identity: Column) -> Column:
    return identity.cast("string").alias("key")


def _extract_matches(pattern: str) -> Column:
    return F.regexp_extract_all("row.text", F.lit(pattern), 0)
