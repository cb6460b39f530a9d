"""Encode and decode DataFrames of documents. Neither operation requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderhouse.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    slices_by_size,
    split_text_batches,
)
from orderhouse.llm.documents import valid_utf8_text
from orderhouse.llm.pieces.lattice import Lattice
from orderhouse.llm.pieces.model import PieceModel
from orderhouse.llm.pieces.search import SegmentationSearch, run_searches
from orderhouse.llm.tasks import arrow_schema, map_texts

SAMPLE_DDL = (
    "sample_no int, ids array<int>, n_pieces bigint, log_prob double, log_inclusion double, "
    "round_trip boolean"
)


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    num_samples: int = 2,
    alpha: float = 0.5,
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Sample `num_samples` distinct segmentations per text, or all of them if there are fewer.

    Returns one row per sample with `key_col`, a 1-based `sample_no`, the piece `ids`, the `log_prob`
    normalised over the text's segmentations, and whether it decodes back to the text. Weighting
    samples by their probability divided by `exp(log_inclusion)` gives unbiased estimates. A lower
    `alpha` gives more diverse samples.

    Sampling depends only on the text, `seed` and the row's key, which may be null or duplicated. A
    null text is treated as empty, so it has a single segmentation with no pieces.
    """
    if num_samples < 1 or alpha < 0:
        raise ValueError(
            "ask for at least one sample, with an alpha that is not negative"
        )
    sample_schema = arrow_schema(SAMPLE_DDL)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            texts = batch["text"].fill_null("").to_pylist()
            text_indices, columns = segment(
                model, texts, batch["seed"].to_pylist(), num_samples, alpha
            )
            keys = batch["key"].take(text_indices)
            yield pa.record_batch(columns, schema=sample_schema).add_column(
                0, key_col, keys
            )

    row_seed = F.xxhash64(F.lit(seed), key_col)
    keyed_docs = docs.select(key_col, row_seed, valid_utf8_text()).toDF(
        "key", "seed", "text"
    )
    output_schema = StructType(
        [*docs.select(key_col).schema, *StructType.fromDDL(SAMPLE_DDL)]
    )
    return map_texts(keyed_docs, encode_batches, output_schema)


def segment(
    model: PieceModel,
    texts: list[str],
    seeds: list[int],
    num_samples: int,
    alpha: float,
) -> tuple[list[int], dict[str, object]]:
    """Segment a batch of texts, returning each sample's text index and the `SAMPLE_DDL` columns."""
    units, offsets = model.units(texts)
    units = units.dictionary_encode()
    lattice = Lattice(model, units.dictionary, alpha)
    start_nodes = np.split(lattice.unit_start[units.indices.to_numpy()], offsets[1:-1])
    searches = [
        SegmentationSearch(lattice, nodes, seed)
        for nodes, seed in zip(start_nodes, seeds)
    ]
    run_searches(lattice, searches, num_samples)

    text_indices = [row for row, search in enumerate(searches) for _ in search.samples]
    samples = [sample for search in searches for sample in search.samples]
    piece_counts = np.array([len(sample.edges) for sample in samples])
    ids = to_list_array(
        lattice.piece[np.concatenate([sample.edges for sample in samples])],
        piece_counts,
    )
    return text_indices, {
        "sample_no": [i + 1 for search in searches for i in range(len(search.samples))],
        "ids": ids,
        "n_pieces": piece_counts,
        "log_prob": [sample.log_rest[0] for sample in samples],
        "log_inclusion": [
            searches[row].log_inclusion(sample)
            for row, sample in zip(text_indices, samples)
        ],
        "round_trip": [
            texts[row] == text for row, text in zip(text_indices, model.decode(ids))
        ],
    }


def decode_pieces(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add or replace `text` by decoding the piece ids in `ids_col`. A null array decodes to null."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = slices_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
        )
        return pa.array(
            (text for chunk in chunks for text in model.decode(id_lists[chunk])),
            pa.string(),
        )

    return df.withColumn("text", decode(F.col(ids_col).cast("array<bigint>")))
