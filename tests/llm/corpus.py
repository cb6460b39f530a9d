"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.documents import WORD_PATTERN
from orderhouse.llm.tasks import arrow_schema
from orderhouse.storage.workspace import stage

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "content",
    "digest",
    "size",
    "start",
    "score",
    "text_hash",
    "salt",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "ü\u00a0ß\u3000漢字 🙂",
    "\x00\x1c\x85 ▁ <s>",
    "1 2 3",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(
    random: Random, num_words: int, alphabet: str = "etaoinshrdlu"
) -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(random.choices(alphabet, k=random.randint(2, 7)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]) for start in range(0, num_words, 11)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def perturb_text(random: Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        pos = random.randrange(len(words))
        words[pos : pos + random.randint(0, 1)] = generate_text(
            random, random.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Stage (doc_id, text[, lang[, source]]) rows as a table, adding the conflicting columns."""
    schema = arrow_schema(DDL)
    padded_rows = ((*row, None, None)[:4] + (len(row[1] or ""),) for row in rows)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in padded_rows], schema
    )
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    docs = spark.createDataFrame(table, DDL).select("*", *extra_columns)
    return stage(docs.repartition(num_partitions), "documents")
