"""Jobs that run the operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.documents import read_table, read_tokenizer_file
from orderhouse.llm.exact import find_copies
from orderhouse.llm.jaccard import Similarity, near_duplicates
from orderhouse.llm.language import LanguageModel
from orderhouse.llm.mixing import Mix, MixRecipe
from orderhouse.llm.pieces import PieceModel, sample_pieces
from orderhouse.llm.quality import QualityModel
from orderhouse.llm.search import quantised, top_k
from orderhouse.llm.suffixes import remove_repeats

STANDARD_MIX = MixRecipe(weights=(5, 2, 1), total_share=1.5, most_epochs=2)
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_copies(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""
    vectors = quantised(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    neighbours = top_k(vectors, vectors.filter("id % 50 = 0"), k=5, skip_own_id=True)
    return neighbours.withColumnRenamed("id", "vec_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    return Mix(read_table(spark, data_dir, "documents"), STANDARD_MIX).taken()


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct segmentations per document and decode each as a round-trip check."""
    model = PieceModel(read_tokenizer_file(PIECE_MODEL_FILE))
    return sample_pieces(read_table(spark, data_dir, "documents"), model)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and match count at 85% Jaccard on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, Similarity(words=4, percent=85), count_links=True)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% of the documents out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = LanguageModel.fit(docs.filter("NOT held_out")).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "code_bits")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated spans of at least 200 bytes and hash the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and `keep` flag from a model fit on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return QualityModel.fit(docs).score(docs).select("doc_id", "score", "keep")
