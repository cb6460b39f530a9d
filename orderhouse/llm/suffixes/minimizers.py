"""Group the sliding windows of texts into runs that share a minimizer.

A window's minimizer is the minimum hash of its n-grams (Roberts et al., 2004). Identical windows
always share a minimizer, and adjacent windows usually do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderhouse.llm.arrays import changes, mix64

# Number of windows hashed at a time, small enough for the arrays to fit in the CPU cache.
BLOCK_SIZE = 1 << 15


class MinimizerRuns(NamedTuple):
    """Runs of `length` windows sharing a `minimizer`, from byte `start` of text index `owner`."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    minimizer: np.ndarray


def doubling_offsets(prefix_length: int, target_length: int) -> Iterator[int]:
    """Yield the pairing offset for each doubling round from `prefix_length` to `target_length`."""
    while prefix_length < target_length:
        yield min(prefix_length, target_length - prefix_length)
        prefix_length = min(2 * prefix_length, target_length)


def minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> MinimizerRuns:
    """Compute the minimizer runs over all full-length windows of the texts in `data`.

    If two windows are identical, their minimizer appears in at least two runs. To guarantee this, a
    run is split once if its minimizer leaves the window but the same n-gram recurs and extends it.
    """
    num_windows = max(0, len(data) - window + 1)
    starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    for block_start in range(0, num_windows, BLOCK_SIZE):
        hashes = min_hashes = _ngram_hashes(
            data[block_start : block_start + BLOCK_SIZE + window - 1], gram
        )
        for offset in doubling_offsets(1, window - gram + 1):
            min_hashes = np.minimum(min_hashes[:-offset], min_hashes[offset:])
        is_start = changes(min_hashes)
        text_slice = slice(
            *np.searchsorted(offsets, [block_start, block_start + len(min_hashes)])
        )
        is_start[offsets[text_slice] - block_start] = True
        recurrences = 1 + np.flatnonzero(
            (hashes[: len(min_hashes) - 1] == min_hashes[:-1]) & ~is_start[1:]
        )
        is_start[
            recurrences[changes(np.searchsorted(np.flatnonzero(is_start), recurrences))]
        ] = True
        starts.append(block_start + np.flatnonzero(is_start))
        minimizers.append(min_hashes[is_start])
    start = np.concatenate(starts)
    minimizer = np.concatenate(minimizers).view(np.int64)
    text_index = np.searchsorted(offsets, start, "right") - 1
    length = np.minimum(
        np.diff(start, append=num_windows), offsets[text_index + 1] - window + 1 - start
    )
    runs = text_index, start - offsets[text_index], length, minimizer
    return MinimizerRuns(*(column[length > 0] for column in runs))


def _ngram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    prefix_length = min(gram, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) - prefix_length + 1, "<u8", padded, strides=(1,))
    hashes = mix64(words & np.uint64((1 << 8 * prefix_length) - 1))
    for offset in doubling_offsets(prefix_length, gram):
        combined = hashes[:-offset] * np.uint64(0xBF58476D1CE4E5B9)
        combined ^= combined >> 32
        combined += hashes[offset:]
        hashes = combined
    return hashes
