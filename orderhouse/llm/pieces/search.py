"""Sample a text's segmentations without replacement using Gumbel-perturbed A* search.

A hypothesis represents all segmentations with a given prefix. Its key is their log-probability plus
Gumbel noise, sampled top-down: one child inherits its parent's key and the other children's keys
are truncated below it (Maddison, Tarlow and Minka, 2014; Kool, van Hoof and Welling, 2019).

The child that inherits the best key is always expanded next, so the search can descend directly to
a complete segmentation. `Lattice.descend` vectorises these descents across texts. The siblings
along a descent share one priority queue entry, which is expanded lazily when it is popped.
"""

from __future__ import annotations

import math
from heapq import heappop, heappush
from random import Random
from typing import NamedTuple

import numpy as np

from orderhouse.llm.arrays import counts_to_offsets, concat_ranges
from orderhouse.llm.pieces.lattice import END_NODE, Lattice

# Sentinel edge representing all paths that diverge from the sample at this step or later.
ANY_TURN = -1


class Sample(NamedTuple):
    """A segmentation's `edges` and the log-probability of the suffix starting at each step."""

    edges: np.ndarray
    log_rest: np.ndarray


class Hypothesis(NamedTuple):
    """The segmentations that follow an earlier `sample` up to `step` and then take `edge`."""

    negated_key: float
    sample: int
    step: int
    edge: int


class SegmentationSearch:
    """The priority queue and samples for one text, whose units begin at `start_nodes`."""

    def __init__(self, lattice: Lattice, start_nodes: np.ndarray, seed: int):
        self.samples: list[Sample] = []
        self.random = Random(seed % (1 << 64))
        self._lattice, self._starts = lattice, start_nodes
        self._agenda: list[Hypothesis] = []
        self._key = self._perturbed(0.0)
        self._prefix = np.empty(0, np.intp)

    @property
    def has_more(self) -> bool:
        return not self.samples or bool(self._agenda)

    def open_best(self) -> np.ndarray:
        """Pop the best hypothesis and return the nodes from which to complete it."""
        if not self.samples:
            return self._starts
        while (best := heappop(self._agenda)).edge == ANY_TURN:
            self._expand(best)
        self._key = -best.negated_key
        self._prefix = np.append(
            self.samples[best.sample].edges[: best.step], best.edge
        )
        prefix_nodes = self._lattice.target[self._prefix].tolist()
        nodes = self._starts[prefix_nodes.count(END_NODE) :].copy()
        if prefix_nodes[-1] != END_NODE:
            nodes[0] = prefix_nodes[-1]
        return nodes

    def emit(self, suffix_edges: np.ndarray) -> None:
        """Complete the current hypothesis as a sample and enqueue its remaining segmentations."""
        edges = np.concatenate([self._prefix, suffix_edges])
        suffix_log_probs = np.zeros(len(edges) + 1)
        np.cumsum(self._lattice.log_chance[edges[::-1]], out=suffix_log_probs[::-1][1:])
        self.samples.append(Sample(edges, suffix_log_probs))
        for log_prob, *fields in self._later_turns(
            len(self.samples) - 1, len(self._prefix)
        ):
            heappush(
                self._agenda, Hypothesis(-self._truncated(log_prob, self._key), *fields)
            )

    def log_inclusion(self, sample: Sample) -> float:
        """Return the log-probability that the sample's key exceeds the largest key not emitted."""
        if not self._agenda:
            return 0.0
        margin = min(float(sample.log_rest[0]) + self._agenda[0].negated_key, 30.0)
        return margin if margin < -30 else math.log(-math.expm1(-math.exp(margin)))

    def _expand(self, parent: Hypothesis) -> None:
        """Enqueue one child per alternative edge at the parent's step, and one for later branches."""
        lattice, (edges, suffix_log_probs), step = (
            self._lattice,
            self.samples[parent.sample],
            parent.step,
        )
        sampled_edge = int(edges[step])
        prefix_log_prob = float(suffix_log_probs[0] - suffix_log_probs[step])
        node = lattice.first_edge.searchsorted(sampled_edge, "right") - 1
        children = self._later_turns(parent.sample, step + 1) + [
            (
                prefix_log_prob + float(lattice.log_chance[edge]),
                parent.sample,
                step,
                edge,
            )
            for edge in range(*lattice.first_edge[node : node + 2].tolist())
            if edge != sampled_edge
        ]
        parent_key = -parent.negated_key
        best_child = max(children, key=lambda child: self._perturbed(child[0]))
        for child in children:
            child_key = (
                parent_key
                if child is best_child
                else self._truncated(child[0], parent_key)
            )
            heappush(self._agenda, Hypothesis(-child_key, *child[1:]))

    def _later_turns(
        self, sample_index: int, step: int
    ) -> list[tuple[float, int, int, int]]:
        """Return one entry covering all paths that diverge from a sample at or after `step`.

        The entry holds their total log-probability. The list is empty if there are no such paths.
        """
        suffix_log_probs = self.samples[sample_index].log_rest
        if (log_prob := float(suffix_log_probs[step])) >= 0:
            return []
        return [
            (
                float(suffix_log_probs[0]) - log_prob + math.log(-math.expm1(log_prob)),
                sample_index,
                step,
                ANY_TURN,
            )
        ]

    def _perturbed(self, log_prob: float) -> float:
        return log_prob - math.log(self.random.expovariate(1.0) or math.ulp(0.0))

    def _truncated(self, log_prob: float, upper_bound: float) -> float:
        gumbel = self._perturbed(log_prob)
        return min(gumbel, upper_bound) - math.log1p(
            math.exp(-abs(gumbel - upper_bound))
        )


def run_searches(
    lattice: Lattice, searches: list[SegmentationSearch], num_samples: int
) -> None:
    """Run each search until it has emitted `num_samples` samples or is exhausted."""
    for _ in range(num_samples):
        searches = [search for search in searches if search.has_more]
        if not searches:
            return
        start_nodes = [search.open_best() for search in searches]
        path_counts = np.array([len(nodes) for nodes in start_nodes])
        seeds = concat_ranges(
            np.array([search.random.getrandbits(62) for search in searches]),
            path_counts,
        )
        edges, offsets = lattice.descend(
            np.concatenate(start_nodes), seeds.view(np.uint64)
        )
        bounds = offsets[counts_to_offsets(path_counts)].tolist()
        for search, start, end in zip(searches, bounds, bounds[1:]):
            search.emit(edges[start:end])
