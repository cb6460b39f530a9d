"""Count the tokens in a corpus once, then update the counts incrementally for each batch of edits.

Each document's segment tree is stored as a column alongside its text, so there is no external state.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.documents import valid_utf8_text
from orderhouse.llm.tasks import BatchFunction, map_in_batches
from orderhouse.llm.tokens.encoder import Encoder, Vocabulary
from orderhouse.llm.tokens.tree import TokenTree, apply_edits_to_span, normalize_edits
from orderhouse.operators.membership import join_with_prefilter
from orderhouse.storage.workspace import stage

EDIT_DDL = "struct<start: bigint, end: bigint, replacement: string>"
COUNT_DDL = "n_tokens bigint, token_tree struct<chars: array<int>, tokens: array<int>>"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `n_tokens` and the `token_tree` column required by `apply_edits`.

    Null text has zero tokens, special tokens are encoded as ordinary text, and each row is counted
    independently.
    """

    def make_batch_fn() -> BatchFunction:
        encoder = Encoder(vocabulary)

        def count_batch(batch: pa.RecordBatch) -> dict:
            texts = batch["text"].fill_null("").to_pylist()
            return _trees_to_columns(
                [TokenTree.over(encoder.leaves(t, encoder.leaf_chars)) for t in texts]
            )

        return count_batch

    return docs.withColumns(
        map_in_batches(docs.sparkSession, make_batch_fn, COUNT_DDL, valid_utf8_text())
    )


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add or replace the `edits` column from a table of `doc_id`, `start`, `end` and `replacement`.

    Only edited documents are shuffled. Edits with a null or unmatched `doc_id` are ignored.
    """
    doc_id = F.col("doc_id").cast("bigint")
    edit = F.struct("start", "end", "replacement").cast(EDIT_DDL)
    grouped = edits.select(doc_id, edit.alias("edit")).dropna().groupBy("doc_id")
    edits_by_doc = stage(grouped.agg(F.collect_set("edit").alias("edits")), "edits")
    keyed_docs = docs.drop("edits").select(doc_id, F.struct("*").alias("row"))
    return join_with_prefilter(keyed_docs, edits_by_doc, ["doc_id"], "left").select(
        "row.*", "edits"
    )


def apply_edits(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply and drop `edits`, updating `text`, `n_tokens` and `token_tree` without a shuffle.

    `reencoded_chars` reports how many code points were re-encoded. Edit offsets are zero-based code
    point indices into the original text. Edits are clipped to the text bounds, and the earlier of
    two overlapping edits takes precedence. Duplicate edits are applied once, edits with a null
    `start` or `end` are ignored, and a null replacement deletes the span. Null text stays null
    unless it is edited, in which case it is treated as empty.
    """

    def make_batch_fn() -> BatchFunction:
        encoder = Encoder(vocabulary)

        def update_document(
            text: str | None, tree: dict | None, edits: list | None
        ) -> tuple:
            original = text or ""
            if not tree or tree["chars"][1] != len(original):
                raise ValueError(
                    "a text does not fit its tree; count it again before editing it"
                )
            edits = list(normalize_edits(edits, len(original)))
            tree = TokenTree(**tree)
            reencoded_chars = tree.apply(original, edits, encoder)
            return (
                apply_edits_to_span(original, edits) if edits else text,
                reencoded_chars,
                tree,
            )

        def update_batch(batch: pa.RecordBatch) -> dict:
            texts, reencoded_chars, trees = zip(
                *map(update_document, *batch.to_pydict().values())
            )
            return {
                "text": texts,
                "reencoded_chars": reencoded_chars,
                **_trees_to_columns(trees),
            }

        return update_batch

    inputs = (
        valid_utf8_text(),
        F.col("token_tree"),
        F.col("edits").cast(f"array<{EDIT_DDL}>").alias("edits"),
    )
    ddl = f"text string, reencoded_chars bigint, {COUNT_DDL}"
    return docs.withColumns(
        map_in_batches(docs.sparkSession, make_batch_fn, ddl, *inputs)
    ).drop("edits")


def _trees_to_columns(trees: list[TokenTree]) -> dict:
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "token_tree": list(map(vars, trees)),
    }
