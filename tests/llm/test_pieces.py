"""Test sampled segmentations against exhaustive enumeration and the SentencePiece decoder."""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from orderhouse.llm.documents import read_tokenizer_file
from orderhouse.llm.jobs import PIECE_MODEL_FILE
from orderhouse.llm.pieces import PieceModel, decode_pieces, sample_pieces
from orderhouse.llm.pieces.coding import segment
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import sort_rows

ALPHA, RUNS = 0.2, 20_000
# Pieces and log-probabilities of a synthetic unigram model.
UNIGRAMS = {
    "▁": -2.5,
    "a": -2.1,
    "b": -2.3,
    "▁a": -1.7,
    "ab": -1.2,
    "ba": -2.9,
    "▁ab": -3.4,
}


def serialize_unigram_model() -> bytes:
    """Serialize `UNIGRAMS` as a model protobuf listing each piece with its score and type."""
    normal, unknown, control = 1, 2, 3
    special_pieces = [("<unk>", 0, unknown), ("<s>", 0, control), ("</s>", 0, control)]

    def encode_first_field(payload: bytes) -> bytes:
        return bytes([0x0A, len(payload)]) + payload

    return b"".join(
        encode_first_field(
            encode_first_field(piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        for piece, score, piece_type in [
            *special_pieces,
            *((*entry, normal) for entry in UNIGRAMS.items()),
        ]
    )


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(read_tokenizer_file(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def chances(model, processor) -> dict[tuple, float]:
    """Map every segmentation of "the, cat" to its probability."""

    def enumerate_segmentations(text: str) -> Iterator[tuple]:
        if not text:
            yield ()
        for length in range(1, len(text) + 1):
            if piece_id := processor.piece_to_id(text[:length]):
                yield from (
                    (piece_id, *suffix_ids)
                    for suffix_ids in enumerate_segmentations(text[length:])
                )

    segmentations = enumerate_segmentations("▁the,▁cat")
    weights = {
        ids: np.exp(ALPHA * model.log_probs[list(ids)].sum()) for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_exhausted_search_returns_each_segmentation_once(model, chances):
    _, samples = segment(model, ["the, cat"], [1], 1000, ALPHA)
    ids = list(map(tuple, samples["ids"].to_pylist()))
    assert sorted(ids) == sorted(chances) and set(samples["log_inclusion"]) == {0}
    assert np.exp(samples["log_prob"]) == pytest.approx(
        [chances[segmentation] for segmentation in ids]
    )


def test_sampling_is_without_replacement_and_inclusion_scores_are_unbiased(
    model, chances
):
    _, samples = segment(model, ["the, cat"] * RUNS, list(range(RUNS)), 3, ALPHA)
    ids = list(map(tuple, samples["ids"].to_pylist()))
    first_draw_counts = Counter(ids[0::3])
    second_draw_counts = Counter(ids[1::3])
    for segmentation, p in chances.items():
        second_draw_prob = sum(
            q * p / (1 - q) for other, q in chances.items() if other != segmentation
        )
        assert first_draw_counts[segmentation] / RUNS == pytest.approx(p, abs=0.01)
        assert second_draw_counts[segmentation] / RUNS == pytest.approx(
            second_draw_prob, abs=0.01
        )
    weights = np.exp(np.subtract(samples["log_prob"], samples["log_inclusion"])) / RUNS
    mean_pieces = sum(len(segmentation) * p for segmentation, p in chances.items())
    assert (weights.sum(), weights @ samples["n_pieces"]) == pytest.approx(
        (1, mean_pieces), rel=0.02
    )


def test_unigram_distribution_matches_sentencepiece():
    text = "abab ba ab"
    processor = SentencePieceProcessor(model_proto=serialize_unigram_model())
    _, samples = segment(PieceModel(serialize_unigram_model()), [text], [1], 500, ALPHA)
    ids = samples["ids"].to_pylist()
    expected_ids = processor.nbest_encode_as_ids(text, 500)
    assert sorted(ids) == sorted(expected_ids) and all(samples["round_trip"])
    assert ids[np.argmax(samples["log_prob"])] == processor.encode(text)
    weights = np.exp(
        [ALPHA * sum(map(processor.get_score, segmentation)) for segmentation in ids]
    )
    assert np.exp(samples["log_prob"]) == pytest.approx(weights / weights.sum())


def test_out_of_vocabulary_character_maps_to_unk_without_byte_fallback():
    processor = SentencePieceProcessor(model_proto=serialize_unigram_model())
    _, samples = segment(PieceModel(serialize_unigram_model()), ["b漢b"], [1], 5, ALPHA)
    assert samples["ids"].to_pylist() == [processor.encode("b漢b")]
    assert samples["round_trip"] == [False]


def test_edge_case_texts_round_trip_and_samples_are_independent_of_partitioning(
    spark, model, processor
):
    texts = [
        *EDGE_CASE_TEXTS,
        "  a  b\r\n",
        "▁",
        "a" * 5000,
        "🙂" * 5000,
        generate_text(Random(6), 200_000),
    ]
    rows = [
        *enumerate(texts),
        (None, "no key"),
        *[(50, "the same row")] * 2,
        (51, texts[-1]),
    ]
    baseline_df, repartitioned_df = (
        sample_pieces(documents(spark, rows, n), model, 3) for n in (1, 4)
    )
    assert sort_rows(baseline_df) == sort_rows(repartitioned_df)

    decoded = decode_pieces(repartitioned_df, model).collect()
    assert all(
        row.round_trip and row.text == (dict(rows)[row.doc_id] or "") for row in decoded
    )
    assert all(processor.decode(row.ids) == row.text for row in decoded)
    assert Counter(row.doc_id for row in decoded if row.doc_id in (0, 50)) == {
        0: 1,
        50: 6,
    }
    assert len({tuple(row.ids) for row in decoded if row.text == texts[-1]}) == 6


def test_decoding_handles_null_empty_and_out_of_range_ids(spark, model, processor):
    rows = [(None,), ([],), ([1, 264, None, -5, 10**9, 258],)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    expected = [None, "", processor.decode([1, 264, 0, 0, 0, 258])]
    assert [row.text for row in decode_pieces(ids_df, model).collect()] == expected
