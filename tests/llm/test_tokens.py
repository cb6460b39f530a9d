"""Tests that incremental token counts match a full re-encoding of the edited text."""

from __future__ import annotations

import base64
from random import Random

import pytest
import tiktoken

from orderhouse.llm.documents import read_tokenizer_file
from orderhouse.llm.tokens import Vocabulary, apply_edits, attach_edits, count_tokens
from orderhouse.llm.tokens.encoder import PRE_TOKEN_PATTERN, Encoder
from orderhouse.llm.tokens.tree import TokenTree, apply_edits_to_span, normalize_edits
from orderhouse.storage.workspace import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [*" \n\u3000\x1c'é漢。!🙂", "  ", "'s", "ll", "the", "12"]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(read_tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def count(vocabulary):
    entries = map(bytes.split, vocabulary.rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("leaf_chars", [1, 3, 16])
def test_tree_counts_are_correct_after_random_edits(vocabulary, count, leaf_chars):
    rng = Random(4)
    encoder = Encoder(vocabulary._replace(leaf_chars=leaf_chars))

    def generate_random_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 2, 60])))

    for _ in range(60):
        text = generate_random_text()
        tree = TokenTree.over(encoder.leaves(text, leaf_chars))
        for _ in range(12):
            starts = rng.choices(range(-2, len(text) + 3), k=rng.randrange(4))
            spans = [(start, start + rng.choice([-1, 0, 1, 3, 99])) for start in starts]
            raw_edits = [
                {"start": start, "end": end, "replacement": generate_random_text()}
                for start, end in spans
            ]
            edits = list(normalize_edits(raw_edits, len(text)))
            tree.apply(text, edits, encoder)
            text = apply_edits_to_span(text, edits)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), count(text))


def test_counts_tokens_in_long_whitespace_run(vocabulary):
    assert list(Encoder(vocabulary).leaves(" " * 1_500_000 + "x", 256)) == [
        (1_500_001, 1_500_000)
    ]


def test_applies_edits_table_to_stored_trees(spark, vocabulary, count):
    long_text = generate_text(Random(5), 200_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, long_text), (21, "<|endoftext|>")]
    rows += [(22, "abc"), (22, "abc"), (None, "a")]
    counted_df = stage(count_tokens(documents(spark, rows), vocabulary), "counted")
    assert all(row.n_tokens == count(row.text) for row in counted_df.collect())

    edits = [
        (1, 5, 9, "new"),
        (20, 7, 8, " x "),
        (20, 900_000, 900_050, None),
        (21, None, 1, "no"),
    ]
    edits += [*[(22, 1, 1, " ")] * 2, (None, 0, 0, "no"), (99, 0, 0, "no")]
    edits_df = spark.createDataFrame(
        edits, "doc_id int, start int, end int, replacement string"
    )
    edited_rows = apply_edits(attach_edits(counted_df, edits_df), vocabulary).collect()
    changed_texts = {
        1: "new",
        20: f"{long_text[:7]} x {long_text[8:900_000]}{long_text[900_050:]}",
        22: "a bc",
    }
    assert len(edited_rows) == len(rows)
    for row in edited_rows:
        assert (
            row.text == (dict(rows) | changed_texts)[row.doc_id] and row["a.b"] == "a.b"
        )
        assert row.n_tokens == count(row.text) and row.reencoded_chars < 1000
    assert apply_edits(
        attach_edits(counted_df.limit(0), edits_df.limit(0)), vocabulary
    ).isEmpty()
