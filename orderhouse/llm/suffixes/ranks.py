"""Per-task operations on sorted batches for one round of prefix doubling.

Each function expands runs into individual positions, processes them, and re-encodes them as runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from orderhouse.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    changes,
    counts_to_offsets,
    group_indices,
    concat_ranges,
)
from orderhouse.llm.suffixes.minimizers import minimizer_runs

# Runs of rank pairs are split where the first rank's offset reaches a multiple of this value.
CELL_SIZE = 128
_OFFSET_BITS = 32


class PackedPositions:
    """The positions in a batch of runs, packed into integers that sort by (text, offset)."""

    def __init__(
        self, runs: pa.RecordBatch, text: str = "text_no", start: str = "start"
    ):
        self._texts, text_indices = np.unique(
            runs[text].to_numpy(), return_inverse=True
        )
        packed_starts = (text_indices << _OFFSET_BITS) + runs[start].to_numpy()
        self.values = concat_ranges(packed_starts, runs["length"].to_numpy())

    def columns(
        self, values: np.ndarray, text: str, start: str
    ) -> dict[str, np.ndarray]:
        """Unpack `values` into text id and offset columns named by `text` and `start`."""
        return {
            text: self._texts[values >> _OFFSET_BITS],
            start: values.astype(np.int32),
        }


def seed_runs(segments: pa.RecordBatch, seed: int) -> pa.RecordBatch:
    """Return the first `seed` bytes of every suffix, as runs with their minimizer in `family`."""
    data, offsets = to_byte_buffer(segments["content"])
    runs = minimizer_runs(data, offsets, seed, gram=max(1, 2 * seed // 5))
    sizes = runs.length + seed - 1
    content = data[concat_ranges(offsets[runs.owner] + runs.start, sizes)]
    return pa.record_batch(
        {
            "text_no": segments["text_no"].take(runs.owner),
            "start": (segments["start"].to_numpy()[runs.owner] + runs.start).astype(
                np.int32
            ),
            "length": runs.length.astype(np.int32),
            "family": runs.minimizer,
            "content": to_binary_array(content, counts_to_offsets(sizes)),
        }
    )


def seed_classes(runs: pa.RecordBatch, seed: int) -> np.ndarray:
    """Assign each position a class id. Ids match if and only if the seed bytes are identical."""
    data, offsets = to_byte_buffer(runs["content"])
    windows = sliding_window_view(data, seed)[
        concat_ranges(offsets[:-1], runs["length"].to_numpy())
    ]
    values = pa.Array.from_buffers(
        pa.binary(seed), len(windows), [None, pa.py_buffer(windows)]
    )
    return values.dictionary_encode().indices.to_numpy().astype(np.intp)


def pair_classes(runs: pa.RecordBatch) -> np.ndarray:
    """Assign each position in sorted runs a class id, so that equal rank pairs share an id."""
    rank_start = runs["rank_start"].to_numpy()
    length = runs["length"].to_numpy()
    constant_columns = (
        runs[name].to_numpy() for name in ("rank_text", "next_text", "shift")
    )
    cell_starts = np.flatnonzero(changes(*constant_columns, rank_start // CELL_SIZE))
    low = np.minimum.reduceat(rank_start, cell_starts)
    high = np.maximum.reduceat(rank_start + length, cell_starts)
    id_offsets = np.repeat(
        counts_to_offsets(high - low)[:-1] - low,
        np.diff(cell_starts, append=len(rank_start)),
    )
    return concat_ranges(id_offsets + rank_start, length)


def rerank_positions(runs: pa.RecordBatch, class_ids: np.ndarray) -> pa.RecordBatch:
    """Rank each position by the minimum position in its class, dropping singleton classes."""
    positions = PackedPositions(runs)
    class_sizes = np.bincount(class_ids)
    min_positions = np.full(len(class_sizes), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, class_ids, positions.values)
    is_duplicate = (class_sizes > 1)[class_ids]
    position = positions.values[is_duplicate]
    rank = min_positions[class_ids[is_duplicate]]
    starts = np.flatnonzero(
        changes(position - np.arange(len(position)), rank - position)
    )
    return pa.record_batch(
        {
            **_run_columns(positions, position, starts),
            **positions.columns(rank[starts], "rank_text", "rank_start"),
        }
    )


def paired(runs: pa.RecordBatch, offset: int, shortest: int) -> pa.RecordBatch:
    """Pair each position's rank with the rank `offset` bytes ahead, given all runs of each text.

    Ranges of fewer than `shortest` consecutive positions are dropped, since they cannot be part of
    a long enough repeat.
    """
    positions = PackedPositions(runs)
    ranks = PackedPositions(runs, "rank_text", "rank_start")
    range_starts = np.flatnonzero(
        changes(positions.values - np.arange(len(positions.values)))
    )
    lengths = np.diff(range_starts, append=len(positions.values))
    counts = lengths[lengths >= shortest] - offset
    indices = concat_ranges(range_starts[lengths >= shortest], counts)
    position = positions.values[indices]
    rank = ranks.values[indices]
    next_rank = ranks.values[indices + offset]
    starts = np.flatnonzero(
        changes(
            group_indices(counts),
            rank - position,
            next_rank - position,
            rank // CELL_SIZE,
        )
    )
    rank_columns = ranks.columns(rank[starts], "rank_text", "rank_start")
    next_columns = ranks.columns(next_rank[starts], "next_text", "shift")
    next_columns["shift"] -= rank_columns["rank_start"]
    return pa.record_batch(
        {**_run_columns(positions, position, starts), **rank_columns, **next_columns}
    )


def _run_columns(
    positions: PackedPositions, values: np.ndarray, starts: np.ndarray
) -> dict:
    length = np.diff(starts, append=len(values)).astype(np.int32)
    return {**positions.columns(values[starts], "text_no", "start"), "length": length}
