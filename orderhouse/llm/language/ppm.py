"""Prediction by partial matching with method C escapes and exclusions (Moffat, 1990).

An n-gram packs a byte and the `order` bytes before it into one big-endian integer. A node id is an
n-gram suffix prefixed with a marker bit, so shifting out its last byte gives its context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from orderhouse.llm.arrays import SLICE_BYTES, to_byte_buffer, group_indices

# Pads the context before a text's first byte. This value never occurs in UTF-8.
PADDING = 0xFF
ROOT = 1


def context_node_ids(ngrams, order: int):
    """Convert n-grams or longer node ids to node ids with `order` bytes of context."""
    marker = 1 << 8 * (order + 1)
    return ngrams % marker + marker


def iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram and text index of every byte, in blocks of bounded size."""
    data, offsets = to_byte_buffer(texts)
    padded = np.concatenate([np.full(7, PADDING, np.uint8), data])
    modulus = 1 << 8 * (order + 1)
    for start in range(0, len(data), SLICE_BYTES):
        count = min(SLICE_BYTES, len(data) - start)
        ngrams = np.ndarray(count, ">i8", padded, start, (1,)) & (modulus - 1)
        for prefix_len in range(1, order + 1):
            pad_idx = offsets + (prefix_len - 1 - start)
            ngrams[pad_idx[(pad_idx >= 0) & (pad_idx < count)]] |= modulus - (
                1 << 8 * prefix_len
            )
        yield ngrams, group_indices(np.diff(offsets.clip(start, start + count)))


class ContextTree:
    """Read-only n-gram counts for one language. Every suffix of a node must also be present."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int):
        self._order, self._nodes = order, pd.Index(nodes)
        context_idx, contexts = pd.factorize(nodes >> 8)
        self._contexts = pd.Index(contexts)
        suffix_counts = np.zeros(len(nodes))
        for length in range(1, order + 1):
            node_idx = np.flatnonzero(nodes >> 8 * (length + 1) == 1)
            suffix_counts[node_idx] = counts[
                self._nodes.get_indexer(context_node_ids(nodes[node_idx], length - 1))
            ]
        # The last entry of each array is a sentinel for unseen contexts, which escape at no cost.
        self._counts = np.append(counts, 0)
        self._escapes = np.append(np.bincount(context_idx), 1)
        self._totals = np.append(np.bincount(context_idx, counts), 0) + self._escapes
        self._ruled_out = np.append(np.bincount(context_idx, suffix_counts), 0)
        self._unseen_bytes = max(1, 256 - np.count_nonzero(nodes >> 8 == ROOT))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = 0
        for order in range(self._order, -1, -1):
            nodes = context_node_ids(ngrams[pending], order)
            node_idx = self._nodes.get_indexer(nodes)
            context_idx = self._contexts.get_indexer(nodes >> 8)
            count = np.where(
                node_idx >= 0, self._counts[node_idx], self._escapes[context_idx]
            )
            bits[pending] -= np.log2(count / (self._totals[context_idx] - excluded))
            pending = pending[node_idx < 0]
            excluded = self._ruled_out[context_idx[node_idx < 0]]
        bits[pending] += np.log2(self._unseen_bytes)
        return bits


def code_length_bits(
    trees: Sequence[ContextTree], order: int, texts: pa.Array
) -> np.ndarray:
    """Return the total code length in bits of each text under each tree."""
    bits = np.zeros((len(texts), len(trees)))
    for ngrams, text_idx in iter_ngram_blocks(texts, order):
        codes, unique_ngrams = pd.factorize(ngrams)
        for i, tree in enumerate(trees):
            bits[:, i] += np.bincount(
                text_idx, tree.code_lengths(unique_ngrams)[codes], len(texts)
            )
    return bits
