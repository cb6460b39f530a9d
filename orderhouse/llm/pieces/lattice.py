"""Segmentation lattices for a batch's distinct units. A text's lattice concatenates its units'."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderhouse.llm.arrays import to_byte_buffer, changes, counts_to_offsets, mix64
from orderhouse.llm.pieces.model import PieceModel

# Terminal node shared by all units.
END_NODE = -1


class Lattice:
    """A DAG whose edges are pieces. Node n has outgoing edges [`first_edge[n]`, `first_edge[n + 1]`).

    A segmentation's weight is the product of its piece probabilities raised to the power `alpha`. A
    backward pass sums the weights of all paths from each node. This makes `log_chance` the exact
    log transition probability of each edge, and therefore a perfect search heuristic.
    """

    def __init__(self, model: PieceModel, units: pa.Array, alpha: float):
        data, offsets = to_byte_buffer(units)
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        remaining_bytes = remaining_bytes.astype(
            np.min_scalar_type(remaining_bytes.max(initial=0))
        )
        starts, lengths, piece_ids = model.matches(data, remaining_bytes)
        order = np.argsort(starts, kind="stable")
        order = order[np.argsort(remaining_bytes[starts[order]], kind="stable")]
        starts = starts[order]
        lengths = lengths[order]
        self.piece = piece_ids[order]

        first_edges = np.flatnonzero(changes(starts))
        node_by_offset = np.full(len(data) + 1, END_NODE, np.int32)
        node_by_offset[starts[first_edges]] = np.arange(len(first_edges))
        self.unit_start = node_by_offset[offsets[:-1]]
        node_by_offset[offsets] = END_NODE
        self.first_edge = np.append(first_edges, len(starts))
        self.target = node_by_offset[starts + lengths]

        log_weights = (alpha * model.log_probs)[self.piece]
        log_backward = np.zeros(len(first_edges) + 1)
        level_starts = np.flatnonzero(changes(remaining_bytes[starts[first_edges]]))
        for low, high in pairwise([*level_starts.tolist(), len(first_edges)]):
            edges = slice(self.first_edge[low], self.first_edge[high])
            log_weights[edges] += log_backward[self.target[edges]]
            log_backward[low:high] = np.logaddexp.reduceat(
                log_weights[edges], first_edges[low:high] - edges.start
            )
        self.log_chance = log_weights - np.repeat(
            log_backward[:-1], np.diff(self.first_edge)
        )
        self._chance = np.exp(self.log_chance)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._chance[self.first_edge[1:] - 1] = np.inf

    def descend(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to the end of its unit. Return the edges and path offsets."""
        active_paths = np.arange(len(nodes))
        steps = []
        path_lengths = np.zeros(len(nodes), np.int32)
        while len(active_paths):
            seeds = mix64(seeds)
            edges = self.first_edge[nodes]
            residual = (seeds >> 11).view(np.int64) * 2.0**-53 - self._chance[edges]
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                residual[pending] = next_residual = (
                    residual[pending] - self._chance[next_edges]
                )
                pending = pending[next_residual >= 0]
            steps.append((active_paths, edges))
            path_lengths[active_paths] = len(steps)
            nodes = self.target[edges]
            unfinished = np.flatnonzero(nodes != END_NODE)
            active_paths = active_paths[unfinished]
            nodes = nodes[unfinished]
            seeds = seeds[unfinished]
        offsets = counts_to_offsets(path_lengths)
        path_edges = np.empty(offsets[-1], np.intp)
        for step, (active_paths, edges) in enumerate(steps):
            path_edges[offsets[active_paths] + step] = edges
        return path_edges, offsets
