"""Convert raw documents to sampled token IDs: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return the document schema. See each stage's underlying operator for how it handles
nulls, duplicates and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.llm.documents import read_table, read_tokenizer_file
from orderhouse.llm.exact import drop_copies
from orderhouse.llm.jaccard import drop_near_duplicates
from orderhouse.llm.jobs import PIECE_MODEL_FILE, STANDARD_MIX
from orderhouse.llm.mixing import Mix
from orderhouse.llm.pieces import PieceModel, sample_pieces
from orderhouse.llm.quality import QualityModel
from orderhouse.storage.workspace import release_shuffles, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on `docs`, then drop rejected documents and those with no words."""
    return QualityModel.fit(docs).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to reach each source's target word count."""
    return Mix(docs, STANDARD_MIX).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct segmentations per row and decode each as a round-trip check."""
    return sample_pieces(docs, PieceModel(read_tokenizer_file(PIECE_MODEL_FILE)))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing intermediate results in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
        release_shuffles(spark)
    return STAGES[-1][1](spark, docs, sf_dir)
