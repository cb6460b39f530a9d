"""Configurable lists of codes, locations, words and grammar rules."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderhouse.generation import standard_lists
from orderhouse.inputs import NAMED_LISTS, read_input

# Lists are embedded in query plans as literals, so their total size is capped.
MAX_ENTRIES = 100_000


class VocabularyError(ValueError):
    """Raised when a list required for generation is missing, incomplete or invalid."""


class VocabularyEntry(NamedTuple):
    token: str
    weight: int


@dataclass(frozen=True)
class Vocabulary:
    """Named lists of weighted tokens, with entries keyed by position."""

    lists: Mapping[str, Mapping[int, VocabularyEntry]]

    @classmethod
    def from_table(cls, named_lists: DataFrame) -> Vocabulary:
        """Load a vocabulary from a table with `list_name`, `pos`, `token` and `weight` columns.

        Lists are embedded in query plans as literals, so only those used for generation are loaded.
        """
        used_lists = named_lists.filter(
            named_lists["list_name"].isin(*cls.standard().lists)
        )
        rows = used_lists.select(*NAMED_LISTS.columns).take(MAX_ENTRIES + 1)
        if len(rows) > MAX_ENTRIES:
            raise VocabularyError(
                f"the lists in use may have at most {MAX_ENTRIES} rows"
            )
        lists = defaultdict(dict)
        for name, position, token, weight in sorted(rows):
            lists[name][position] = VocabularyEntry(token, weight)
        return cls(dict(lists))

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Vocabulary:
        """Load the vocabulary from a data folder."""
        return cls.from_table(read_input(spark, data_dir, NAMED_LISTS))

    @classmethod
    def of(cls, **lists: Mapping[str, int]) -> Vocabulary:
        """Build a vocabulary from ordered token-to-weight mappings."""
        return cls(
            {
                name: dict(
                    enumerate(map(VocabularyEntry._make, weights.items()), start=1)
                )
                for name, weights in lists.items()
            }
        )

    @classmethod
    def standard(cls) -> Vocabulary:
        """Return the built-in vocabulary."""
        nation_to_region = standard_lists.NATION_TO_REGION
        region_keys = [0, *map(standard_lists.REGIONS.index, nation_to_region.values())]
        region_key_deltas = [key - previous for previous, key in pairwise(region_keys)]
        return cls.of(
            segments=dict.fromkeys(standard_lists.SEGMENTS, 1),
            priorities=dict.fromkeys(standard_lists.PRIORITIES, 1),
            modes=dict.fromkeys(standard_lists.MODES, 1),
            instructions=dict.fromkeys(standard_lists.INSTRUCTIONS, 1),
            containers=dict.fromkeys(standard_lists.CONTAINERS, 1),
            types=dict.fromkeys(standard_lists.TYPES, 1),
            colours=dict.fromkeys(standard_lists.COLOURS, 1),
            regions=dict.fromkeys(standard_lists.REGIONS, 1),
            nations=dict(zip(nation_to_region, region_key_deltas)),
            **standard_lists.GRAMMAR,
        )

    def taking(self, other: Vocabulary, *names: str) -> Vocabulary:
        """Return a copy overridden with the named lists from `other` (all of its lists by default)."""
        overrides = {name: other.lists.get(name, {}) for name in names or other.lists}
        return Vocabulary({**self.lists, **overrides})

    def entries(self, name: str) -> list[VocabularyEntry]:
        """Return a list's entries ordered by position, or an empty list if the name is unknown."""
        return [entry for _, entry in sorted(self.lists.get(name, {}).items())]

    def choices(self, name: str) -> list[VocabularyEntry]:
        """Return the entries with a positive weight, raising `VocabularyError` if there are none."""
        choices = [entry for entry in self.entries(name) if entry.weight > 0]
        if not choices:
            raise VocabularyError(
                f"the list {name!r} has no token with a positive weight"
            )
        return choices

    def tokens(self, name: str, count: int) -> list[str]:
        """Return the tokens at positions 1 to `count`, raising `VocabularyError` if any are missing."""
        entries_by_position = self.lists.get(name, {})
        missing = [
            position
            for position in range(1, count + 1)
            if position not in entries_by_position
        ]
        if missing:
            raise VocabularyError(
                f"the list {name!r} needs {count} tokens but lacks {missing}"
            )
        return [entries_by_position[position].token for position in range(1, count + 1)]
