"""Test prefix-doubling substring deduplication against brute-force sliding window counts."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from orderhouse.llm import jobs
from orderhouse.llm.arrays import to_byte_buffer
from orderhouse.llm.suffixes import remove_repeats
from orderhouse.llm.suffixes.minimizers import minimizer_runs
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_text,
)
from tests.support import sort_rows, settings, read_parquet_rows


def get_sliding_windows(data: bytes, length: int) -> list[bytes]:
    return [data[start : start + length] for start in range(len(data) - length + 1)]


def find_duplicate_spans_brute_force(rows: list[tuple], length: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        ngram for _, data in encoded for ngram in get_sliding_windows(data, length)
    )
    results = []
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for start, window in enumerate(get_sliding_windows(data, length)):
            if counts[window] > 1:
                mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"x+", mask)],
                deduplicated,
            )
        )
    return results


def collect_duplicate_spans(spark, rows: list[tuple], **options: int) -> list[tuple]:
    results = remove_repeats(documents(spark, rows), **options).collect()
    return sort_rows(
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in results
    )


def test_every_duplicate_window_has_minimizer_shared_by_multiple_runs():
    random = Random(8)
    for _ in range(1500):
        length = random.randint(1, 12)
        texts = [
            "".join(random.choices("ab", k=random.randrange(25))).encode()
            for _ in range(2)
        ]
        runs = minimizer_runs(
            *to_byte_buffer(pa.array(texts)), length, (length + 1) // 2
        )
        window_counts = Counter(
            window for text in texts for window in get_sliding_windows(text, length)
        )
        minimizer_counts = Counter(runs.minimizer)
        assert runs.length.sum() == window_counts.total()
        for text_index, start, size, minimizer in zip(*runs):
            run_windows = get_sliding_windows(texts[text_index], length)[
                start : start + size
            ]
            assert minimizer_counts[minimizer] > 1 or all(
                window_counts[window] == 1 for window in run_windows
            )


def test_removes_duplicate_spans_at_exact_byte_offsets(spark):
    random = Random(9)
    passage = generate_text(random, 200)
    long_text = generate_text(random, 50_000)
    repeated = generate_text(random, 60)
    texts = [*EDGE_CASE_TEXTS, f"1{passage[:199]}2", f"3{passage[:199]}4"]
    texts += [passage[300:500], passage[300:600]]
    texts += ["z" * 200, "y" * 201, "ab" * 400, f"{repeated} and {repeated}"]
    texts += [long_text, perturb_text(random, long_text, 400)]
    texts += [passage[700:800], passage[800:900], passage[700:900]]
    texts += [f"é{repeated[::-1]}é", f"©{repeated[::-1]}è"]
    rows = [*enumerate(texts), *[(90, generate_text(random, 50))] * 2, (90, "short")]
    rows.append((None, passage[350:650]))
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_duplicate_spans(spark, rows) == sort_rows(
            find_duplicate_spans_brute_force(rows, 200)
        )


@pytest.mark.parametrize(("seed", "family_limit"), [(1, 1 << 20), (3, 40)])
def test_matches_brute_force_with_many_rounds_and_oversized_groups(
    spark, seed, family_limit
):
    random = Random(10)
    rows = [
        (i, "".join(random.choices("ab", k=random.randrange(70)))) for i in range(60)
    ]
    expected = sort_rows(find_duplicate_spans_brute_force(rows, 14))
    assert (
        collect_duplicate_spans(
            spark, rows, window=14, seed=seed, family_limit=family_limit
        )
        == expected
    )


def test_job_matches_brute_force(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(f"{tiny_dir}/documents.parquet")
    ]
    assert sort_rows(jobs.repeated_passages(spark, tiny_dir)) == sort_rows(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in find_duplicate_spans_brute_force(
            rows, 200
        )
    )
