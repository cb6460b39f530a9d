"""DataFrame helpers shared by the document operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators.membership import join_with_prefilter

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# IDs may be null or duplicated, so rows use a composite key of ID and text hash.
ROW_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tokenizer_file(path: str) -> bytes:
    """Read a vocabulary file, resolving relative paths against `$TOKENIZER_DIR`."""
    return (Path(os.environ.get("TOKENIZER_DIR", "")) / path).read_bytes()


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8("text").alias("text")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` columns and `text`, replacing null text with an empty string."""
    text = F.coalesce("text", F.lit(""))
    doc_id = F.col("doc_id").cast("bigint")
    return docs.select(doc_id, F.xxhash64(text).alias("text_hash"), text.alias("text"))


def join_texts(row_keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto materialised row keys, once per match. Other texts are not shuffled."""
    return join_with_prefilter(keyed_texts(docs), row_keys, ROW_KEY, "inner")


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join `docs` on `doc_id` against a materialised table of IDs, keeping all columns."""
    packed = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    return join_with_prefilter(packed, ids, ["doc_id"], "left_anti").select("row.*")
