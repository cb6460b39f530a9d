"""Train per-language context trees in Spark and score documents against them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.language.ppm import (
    ContextTree,
    iter_ngram_blocks,
    context_node_ids,
    code_length_bits,
)
from orderhouse.llm.tasks import map_in_batches, map_texts
from orderhouse.storage.workspace import stage

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """A context tree per language, for contexts of up to `order` bytes."""

    order: int
    trees: Mapping[str, ContextTree]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, most_nodes: int = 2_000_000
    ) -> LanguageModel:
        """Fit the model on all byte n-grams of the rows with a non-null `lang` and `text`.

        The model is sent to every task, so it is capped at `most_nodes` nodes. A language that
        exceeds its equal share has its rarest nodes pruned and backs off to shorter contexts.
        """
        if not 0 <= order <= 6:
            raise ValueError("the order must be 0 to 6")
        labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
        nodes = _prune_rare_nodes(
            stage(_count_nodes(labelled, order), "contexts"), most_nodes
        )
        trees = {
            lang: ContextTree(
                lang_nodes["node"].to_numpy(), lang_nodes["count"].to_numpy(), order
            )
            for lang, lang_nodes in nodes.toArrow().to_pandas().groupby("lang")
        }
        return cls(order, trees)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace `lang_pred`, its posterior `score` and its `code_bits`, using only `text`.

        The prior is uniform, and ties are broken by language name. Texts that are null or contain
        no letters get 'und' with score 0, as do all texts if the model is empty.
        """
        labels = np.array([*self.trees, UNDETERMINED])
        trees = list(self.trees.values())
        order = self.order

        def predict_batch(batch: pa.RecordBatch) -> dict:
            is_undetermined = batch["text"].is_null().to_numpy(zero_copy_only=False) | (
                not trees
            )
            bits = (
                code_length_bits(trees, order, batch["text"])
                if trees
                else np.zeros((len(batch), 1))
            )
            min_bits = bits.min(axis=1)
            return {
                "lang_pred": labels[
                    np.where(is_undetermined, -1, bits.argmin(axis=1))
                ].tolist(),
                "score": np.where(
                    is_undetermined,
                    0,
                    1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                ),
                "code_bits": pa.array(min_bits, mask=is_undetermined),
            }

        valid_text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")
        ddl = "lang_pred string, score double, code_bits double"
        return docs.withColumns(
            map_in_batches(docs.sparkSession, lambda: predict_batch, ddl, valid_text)
        )


def _count_nodes(labelled: DataFrame, order: int) -> DataFrame:
    """Count full-length n-grams in each task, then roll the counts up to shorter contexts."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for ngrams, _ in iter_ngram_blocks(texts, order):
                    unique_ngrams, counts = pc.value_counts(ngrams).flatten()
                    columns = [pa.repeat(lang, len(counts)), unique_ngrams, counts]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    nodes = F.array(
        *(context_node_ids(F.col("gram"), length) for length in range(order + 1))
    )
    total = F.sum("count").alias("count")
    return (
        map_texts(labelled, count_ngrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(total)
        .withColumn("node", F.explode(nodes))
        .groupBy("lang", "node")
        .agg(total)
    )


def _prune_rare_nodes(nodes: DataFrame, most_nodes: int) -> DataFrame:
    """Prune each language's rarest nodes, keeping or dropping whole log2 count buckets.

    A shorter context is never rarer, so the suffixes of a retained node are also retained.
    """
    node_budget = most_nodes // max(1, nodes.select("lang").distinct().count())
    bucketed = nodes.withColumn("octave", F.floor(F.log2("count")))
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("octave"))
    in_budget = (F.sum(F.count("*")).over(frequency_window) <= node_budget).alias(
        "fits"
    )
    top_buckets = stage(
        bucketed.groupBy("lang", "octave").agg(in_budget).where("fits"), "octaves"
    )
    return bucketed.join(top_buckets, ["lang", "octave"], "left_semi").drop("octave")
