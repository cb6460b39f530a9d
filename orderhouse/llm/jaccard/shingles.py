"""Word shingle sets and the Jaccard similarity threshold used to match them."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderhouse.llm.arrays import (
    EncodedWords,
    changes,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    mix64,
)


@dataclass(frozen=True)
class Similarity:
    """Sets of `words`-word shingles match if their Jaccard similarity is at least `percent`%."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the percentage must be 1 to 100"
            )

    def is_reached(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sums - overlap)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return 100 * size // self.percent

    def most_differences(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between a set of `size` and any match."""
        return self.largest_partner(size) - size


class ShingleSets(NamedTuple):
    """Concatenated shingle sets for a batch of texts, each stored as ascending 64-bit hashes."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> ShingleSets:
        """Shingle ASCII-lowercased texts. A text of 1 to `length` words yields one shingle."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        padded_lengths = np.maximum(words.counts, length)
        starts = counts_to_offsets(padded_lengths)[:-1]
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        hashes = padded
        for offset in range(1, length):
            hashes = mix64(hashes[:-1]) + padded[offset:]
        counts = np.where(words.counts > 0, padded_lengths - length + 1, 0)
        multisets = cls(hashes[concat_ranges(starts, counts)], counts)
        for shingles in multisets.each():
            shingles.sort()
        set_idx = group_indices(counts)
        is_first = changes(set_idx, multisets.shingles)
        return cls(
            multisets.shingles[is_first],
            np.bincount(set_idx[is_first], minlength=len(texts)),
        )

    def each(self) -> list[np.ndarray]:
        offsets = counts_to_offsets(self.sizes).tolist()
        return [self.shingles[start:end] for start, end in zip(offsets, offsets[1:])]

    def take(self, indices: np.ndarray) -> ShingleSets:
        sizes = self.sizes[indices]
        return ShingleSets(
            self.shingles[concat_ranges(counts_to_offsets(self.sizes)[indices], sizes)],
            sizes,
        )
