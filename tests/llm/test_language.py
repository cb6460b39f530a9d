"""Test PPM code lengths against a bytewise reference, and predictions against held-out labels."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log2
from random import Random

import pyarrow as pa
import pytest

from orderhouse.llm import jobs
from orderhouse.llm.language import LanguageModel, ppm
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_parquet_rows

ALPHABETS = {"one": "etaoinsh", "two": "ieaulrçé"}


def extract_byte_ngrams(text: str, order: int) -> list[tuple[bytes, int]]:
    data = b"\xff" * order + text.encode()
    return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]


def compute_reference_bits(train_texts: list[str], text: str, order: int) -> float:
    counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        ngram
        for train_text in train_texts
        for ngram in extract_byte_ngrams(train_text, order)
    ):
        for backoff in range(order + 1):
            counts[context[backoff:]][byte] += 1
    for context, byte in extract_byte_ngrams(text, order):
        excluded: set[int] = set()
        for byte_counts in filter(
            None, (counts[context[backoff:]] for backoff in range(order + 1))
        ):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            bits -= log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = Random(11)
    base_rows = [
        (i, generate_text(random, 60, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for i in range(8)
    ]
    return [
        *base_rows,
        base_rows[0],
        (None, "e", "one"),
        (1, None, "ghost"),
        (2, "unlabelled", None),
    ]


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, rows, order, monkeypatch):
    model = LanguageModel.fit(documents(spark, rows), order)
    texts = [*EDGE_CASE_TEXTS[1:], rows[0][1], "e", "t", generate_text(Random(12), 40)]
    monkeypatch.setattr(ppm, "SLICE_BYTES", 37)
    code_lengths = ppm.code_length_bits(
        list(model.trees.values()), order, pa.array(texts)
    )
    for lang, bits in zip(ALPHABETS, code_lengths.T, strict=True):
        train_texts = [text for _, text, label in rows if label == lang]
        assert bits == pytest.approx(
            [compute_reference_bits(train_texts, text, order) for text in texts]
        )


def test_size_limited_model_handles_edge_case_texts(spark, rows):
    model = LanguageModel.fit(documents(spark, rows), most_nodes=400)
    texts = [
        None,
        "",
        "12 !",
        generate_text(Random(13), 300_000, ALPHABETS["two"]),
        "hasten these tones",
    ]
    predictions = sorted(model.predict(documents(spark, enumerate(texts))).collect())
    assert [row.lang_pred for row in predictions] == ["und", "und", "und", "two", "one"]
    assert [round(row.score, 3) for row in predictions] == [0, 0, 0, 1, 1]


@pytest.mark.parametrize(("langs", "expected"), [("ba", ("a", 0.5)), ("", ("und", 0))])
def test_predict_handles_ties_and_empty_training_set(spark, langs, expected):
    model = LanguageModel.fit(documents(spark, [(1, "same", lang) for lang in langs]))
    row = model.predict(documents(spark, [(1, "some")])).first()
    assert (row.lang_pred, row.score) == expected


def test_predicts_language_of_held_out_documents(spark, small_dir):
    langs = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(f"{small_dir}/documents.parquet")
    }
    predictions = jobs.predicted_languages(spark, small_dir).collect()
    is_correct = [
        row.lang_pred == langs[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(langs)
        and sum(is_correct) >= 0.97 * len(is_correct) > 100
    )
