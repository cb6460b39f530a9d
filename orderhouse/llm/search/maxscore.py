"""MaxScore (Turtle and Flood, 1995) over one shard's postings, with support for signed weights."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

import numpy as np

from orderhouse.llm.arrays import changes

# Posting lists covering at least this fraction of the shard's rows are stored as dense arrays.
DENSE_FRACTION = 0.25
# The initial threshold comes from the top-scoring rows on the terms that make up this fraction of
# the total upper bound.
LEADING_FRACTION = 0.5


class Postings:
    """The posting list for one term: row indices in ascending order and their weights."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, shard_size: int):
        self.least = min(0, int(weights.min()))
        self.greatest = max(0, int(weights.max()))
        self._rows, self._weights = rows, weights
        if len(rows) >= DENSE_FRACTION * shard_size:
            self._rows = None
            self._weights = np.zeros(shard_size, np.int64)
            self._weights[rows] = weights

    def bound(self, query_weight: int) -> int:
        """Return the term's score upper bound. It is never negative, as rows without it add 0."""
        return max(query_weight * self.least, query_weight * self.greatest)

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        """Add the term's contribution to `scores` in place, for every row in the posting list."""
        scores[... if self._rows is None else self._rows] += (
            query_weight * self._weights
        )

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of `rows`, returning 0 for rows without the term."""
        if self._rows is None:
            return self._weights[rows]
        positions = np.minimum(np.searchsorted(self._rows, rows), len(self._rows) - 1)
        return np.where(self._rows[positions] == rows, self._weights[positions], 0)


class IndexShard:
    """An inverted index built from vector ids and (row, term, weight) entries."""

    def __init__(
        self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ):
        order = np.argsort(terms, kind="stable")
        entry_starts = np.flatnonzero(changes(terms[order], rows[order]))
        weights = np.add.reduceat(weights[order], entry_starts)
        rows, terms = rows[order[entry_starts]], terms[order[entry_starts]]
        term_starts = np.flatnonzero(changes(terms))
        self.ids = ids
        self._postings = {
            int(terms[start]): Postings(rows[start:end], weights[start:end], len(ids))
            for start, end in zip(term_starts, [*term_starts[1:], len(terms)])
        }

    def best(
        self,
        terms: list[int],
        weights: list[int],
        k: int,
        exclude_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the query's top `k` rows, breaking ties by lowest id."""
        pending_terms = self._by_bound(terms, weights)
        # cumulative_bounds[n] is the sum of the n smallest term upper bounds.
        cumulative_bounds = [
            0,
            *accumulate(
                postings.bound(query_weight) for postings, query_weight in pending_terms
            ),
        ]
        scores, rows = np.zeros(len(self.ids), np.int64), np.flatnonzero(
            self.ids != exclude_id
        )

        def traverse_until(num_remaining: int) -> None:
            while len(pending_terms) > num_remaining:
                postings, query_weight = pending_terms.pop()
                postings.traverse(scores, query_weight)

        if len(rows) <= k:
            traverse_until(0)
            return self._ranked(rows, scores[rows], k)

        traverse_until(
            bisect_right(
                cumulative_bounds, (1 - LEADING_FRACTION) * cumulative_bounds[-1]
            )
            - 1
        )
        top_rows = rows[np.argpartition(-scores[rows], k - 1)[:k]]
        remaining_scores = sum(
            query_weight * postings.probe(top_rows)
            for postings, query_weight in pending_terms
        )
        threshold = int((scores[top_rows] + remaining_scores).min())

        # Terms whose combined upper bound is strictly below the threshold are non-essential.
        traverse_until(max(0, bisect_left(cumulative_bounds, threshold) - 1))
        scores = scores[rows]
        while True:
            competitive = np.flatnonzero(
                scores + cumulative_bounds[len(pending_terms)] >= threshold
            )
            rows, scores = rows[competitive], scores[competitive]
            if not pending_terms:
                return self._ranked(rows, scores, k)
            postings, query_weight = pending_terms.pop()
            scores += query_weight * postings.probe(rows)

    def _by_bound(
        self, terms: list[int], weights: list[int]
    ) -> list[tuple[Postings, int]]:
        """Return the query's (postings, weight) pairs, sorted by ascending upper bound."""
        index = self._postings
        matched_terms = [
            (index[t], weight)
            for t, weight in zip(terms, weights)
            if weight and t in index
        ]
        if (
            sum(abs(weight) * max(-p.least, p.greatest) for p, weight in matched_terms)
            >= 1 << 63
        ):
            raise OverflowError("the weights are too large for scores of 64 bits")
        return sorted(matched_terms, key=lambda term: term[0].bound(term[1]))

    def _ranked(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[order]], scores[order]
