"""A per-document segment tree of token counts, updated incrementally as edits are applied."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import zip_longest
from typing import NamedTuple

from orderhouse.llm.tokens.encoder import Encoder

# Leaves may grow to this multiple of their target size before the tree is rebuilt with more leaves.
MAX_GROWTH_FACTOR = 4


class Edit(NamedTuple):
    """An edit that replaces the code points in `[start, end)` with `replacement`."""

    start: int
    end: int
    replacement: str


@dataclass
class Region:
    """A contiguous range of `leaves`, the code points they span, and the edits within that span."""

    leaves: range
    start: int
    end: int
    edits: list[Edit] = field(default_factory=list)


@dataclass
class TokenTree:
    """A segment tree of code point and token counts.

    Node 1 is the root, and node n has children 2n and 2n + 1. Each leaf either covers a segment of
    complete pre-tokens or is empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Iterable[tuple[int, int]]) -> TokenTree:
        leaves = list(leaves) or [(0, 0)]
        width = 1 << (len(leaves) - 1).bit_length()
        columns = [
            [0] * width + list(sums) + [0] * (width - len(leaves))
            for sums in zip(*leaves)
        ]
        for sums in columns:
            for node in range(width - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        return cls(*columns)

    def apply(self, text: str, edits: Sequence[Edit], encoder: Encoder) -> int:
        """Update the tree for sorted, disjoint edits and return the re-encoded code point count."""
        reencoded_chars = 0
        # Process right to left so that inserting leaves does not shift the remaining regions.
        for region in reversed(self._regions(edits)):
            content = apply_edits_to_span(text, region.edits, region.start, region.end)
            reencoded_chars += len(content)
            chars_per_leaf = max(
                encoder.leaf_chars, -(-len(content) // len(region.leaves))
            )
            if chars_per_leaf > MAX_GROWTH_FACTOR * encoder.leaf_chars:
                self._splice(region.leaves, encoder.leaves(content, encoder.leaf_chars))
                continue
            for leaf, counts in zip_longest(
                region.leaves, encoder.leaves(content, chars_per_leaf)
            ):
                self._update(leaf, *(counts or (0, 0)))
        return reencoded_chars

    def _regions(self, edits: Sequence[Edit]) -> list[Region]:
        """Pad edits by one character on each side, align them to leaves, and merge overlaps.

        The characters on both sides of each region boundary are then unchanged, so the boundary
        remains a safe split point.
        """
        regions: list[Region] = []
        for edit in edits:
            first = self._leaf_at(edit.start - 1)
            last = self._leaf_at(edit.end)
            if not regions or first.leaves.start >= regions[-1].leaves.stop:
                regions.append(first)
            region = regions[-1]
            region.leaves, region.end = (
                range(region.leaves.start, last.leaves.stop),
                last.end,
            )
            region.edits.append(edit)
        return regions

    def _leaf_at(self, position: int) -> Region:
        """Return the leaf containing `position`, or the nearest leaf if it is out of bounds."""
        width = len(self.chars) // 2
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while node < width:
            node *= 2
            if start + self.chars[node] <= position:
                start, node = start + self.chars[node], node + 1
        return Region(
            range(node - width, node - width + 1), start, start + self.chars[node]
        )

    def _update(self, leaf: int, chars: int, tokens: int) -> None:
        node = len(self.chars) // 2 + leaf
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _splice(self, old_range: range, new_leaves: Iterable[tuple[int, int]]) -> None:
        leaves = list(zip(self.chars, self.tokens))[len(self.chars) // 2 :]
        rebuilt = self.over(
            [
                *leaves[: old_range.start],
                *new_leaves,
                *filter(any, leaves[old_range.stop :]),
            ]
        )
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens


def normalize_edits(
    edits: Iterable[dict | None] | None, text_length: int
) -> Iterator[Edit]:
    """Deduplicate and sort edits with non-null bounds, clipping them to be in range and disjoint."""
    unique_edits = {
        Edit(edit["start"], edit["end"], edit["replacement"] or "")
        for edit in edits or ()
        if edit and None not in (edit["start"], edit["end"])
    }
    end = 0
    for edit in sorted(unique_edits):
        start = min(max(edit.start, end), text_length)
        end = min(max(edit.end, start), text_length)
        yield Edit(start, end, edit.replacement)


def apply_edits_to_span(
    text: str, edits: Iterable[Edit], start: int = 0, end: int | None = None
) -> str:
    """Return `text[start:end]` after applying the sorted, disjoint edits within that span."""
    parts = []
    for edit in edits:
        parts += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join([*parts, text[start:end]])
