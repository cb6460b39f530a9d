"""Array representation of a SentencePiece model: pieces, log-probabilities and a lookup trie."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from orderhouse.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    concat_ranges,
)

# SentencePiece encodes a space as this character. Plain spaces are used internally to save bytes.
SPACE_MARKER = "▁"


class PieceModel:
    """The vocabulary and normaliser of a pretrained SentencePiece model.

    Unigram models provide their own log-probabilities. BPE models provide only ranks, so their
    piece probabilities are derived from Zipf's law (inversely proportional to rank).
    """

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self._byte_ids = np.full(256, -1)
        self._unknown_id = processor.unk_id()
        surfaces, normal_ids = [], []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                normal_ids.append(piece_id)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._prefix = " " * processor.normalize("a").startswith(SPACE_MARKER)
        self.log_probs = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(surfaces))]
        )
        if np.array_equal(self.log_probs, self.log_probs.round()):
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            self.log_probs[normal_ids] = np.log(zipf_weights / zipf_weights.sum())
        fallback_ids = np.setdiff1d(np.arange(len(surfaces)), normal_ids)
        self.log_probs[fallback_ids] = self.log_probs[normal_ids].min()
        self._build_trie({surfaces[piece_id]: piece_id for piece_id in normal_ids})

    def _build_trie(self, piece_to_id: dict[bytes, int]) -> None:
        """Build a byte trie. Transition n - 1, encoded as 256 * parent + byte, leads to node n."""
        transitions: dict[int, int] = {}
        terminal_nodes = []
        self._is_inside_piece = np.zeros((256, 256), bool)
        self._is_inside_piece[:, 0x80:0xC0] = True
        for piece in piece_to_id:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
            for byte_pair in zip(piece, piece[1:]):
                self._is_inside_piece[byte_pair] = True
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = list(piece_to_id.values())

    def units(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split them into units at boundaries that no piece can span.

        Returns the units and each text's offset into them.
        """
        data, offsets = to_byte_buffer(
            pa.array(map(self._normalised, texts), pa.large_string())
        )
        is_boundary = np.ones(len(data) + 1, bool)
        byte_pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
        is_boundary[1:-1] = ~self._is_inside_piece.take(byte_pairs)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _normalised(self, text: str) -> str:
        """Normalise `text`, keeping literal space markers so they round-trip via byte fallback."""
        first, *rest = (
            self._processor.normalize(part) for part in text.split(SPACE_MARKER)
        )
        parts = [first, *(part[len(self._prefix) :] for part in rest)]
        return SPACE_MARKER.join(part.replace(SPACE_MARKER, " ") for part in parts)

    def matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of each piece match that fits in `remaining_bytes[start]`.

        A character with no piece of its own falls back to byte pieces if the model has them, and
        to the unknown piece otherwise.
        """
        starts = char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        unmatched_lengths = np.zeros(len(data), np.int8)
        unmatched_lengths[char_starts] = np.diff(char_starts, append=len(data))
        results = []
        nodes = np.zeros(len(starts), np.int64)
        length = 0
        while len(starts):
            nodes = self._steps.get_indexer(nodes * 256 + data[starts + length]) + 1
            length += 1
            matched = np.flatnonzero(self._piece_at[nodes] >= 0)
            match_starts = starts[matched]
            results.append(
                (
                    match_starts,
                    np.full(len(match_starts), length),
                    self._piece_at[nodes[matched]],
                )
            )
            unmatched_lengths[
                match_starts[unmatched_lengths[match_starts] == length]
            ] = 0
            active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > length))
            starts, nodes = starts[active], nodes[active]
        match_starts = np.flatnonzero(unmatched_lengths)
        if self._byte_ids.min() >= 0:
            match_starts = concat_ranges(match_starts, unmatched_lengths[match_starts])
            results.append(
                (
                    match_starts,
                    np.ones_like(match_starts),
                    self._byte_ids[data[match_starts]],
                )
            )
        else:
            results.append(
                (
                    match_starts,
                    unmatched_lengths[match_starts],
                    np.full(len(match_starts), self._unknown_id),
                )
            )
        return tuple(
            np.concatenate(column, dtype=np.int32) for column in zip(*reversed(results))
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text. Null or out-of-range ids decode as the unknown piece."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        surfaces = to_list_array(
            self._surfaces.take(flat_ids), ids.value_lengths().fill_null(0).to_numpy()
        )
        return [
            (
                text_bytes.decode(errors="replace").removeprefix(self._prefix)
                if is_valid
                else None
            )
            for text_bytes, is_valid in zip(
                pc.binary_join(surfaces, b"").to_pylist(), ids.is_valid().to_pylist()
            )
        ]
