"""Generation config and the random sampling helpers shared by all tables."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.draws import state_at, uniform, weighted_token
from orderhouse.generation.columns import with_text
from orderhouse.generation.scale import Scale
from orderhouse.generation.standard_values import CODE_LISTS, COMMENT_LENGTHS, SEEDS
from orderhouse.generation.vocabulary import Vocabulary
from orderhouse.schema import Table


@dataclass(frozen=True)
class GenerationConfig:
    """Scale and vocabulary settings. Codes are sampled uniformly, or by list weight if `weighted`.

    A standard draw has 31 bits, so above scale factor 10,000 some customers and parts never appear
    in orders. `wide_keys` covers the full key range, but produces non-standard values.
    """

    scale: Scale
    vocabulary: Vocabulary
    weighted: bool
    wide_keys: bool = False

    @property
    def name(self) -> str:
        """A fingerprint shared only by configs that generate identical rows."""
        payload = json.dumps(
            [self.vocabulary.lists, self.weighted, self.wide_keys], sort_keys=True
        )
        return f"{self.scale.suppliers}-suppliers-{hashlib.sha256(payload.encode()).hexdigest()[:12]}"

    def code(self, column: str, state_col: str = "state") -> Column:
        """Sample a token from a categorical column's vocabulary list."""
        list_name, count = CODE_LISTS[column]
        if self.weighted:
            entries = self.vocabulary.choices(list_name)
        else:
            entries = [(token, 1) for token in self.vocabulary.tokens(list_name, count)]
        total_weight = sum(weight for _, weight in entries)
        return weighted_token(draw(column, 1, total_weight, state_col), entries)

    def key(self, column: str, max_key: int, state_col: str = "state") -> Column:
        """Sample a key from 1 to `max_key`, using a 64-bit hash if `wide_keys` is set."""
        if self.wide_keys:
            return 1 + F.pmod(
                F.xxhash64(F.lit(SEEDS[column]), "unit_no", state_col), max_key
            )
        return draw(column, 1, max_key, state_col)

    def with_comment(
        self, df: DataFrame, table: Table, *extra_key_cols: str
    ) -> DataFrame:
        """Add the table's comment column. `extra_key_cols` identify a row within its unit."""
        key_cols = ["unit_no", *extra_key_cols]
        return with_text(
            df, table.comment_column, key_cols, *COMMENT_LENGTHS[table], self.vocabulary
        )


def draw(
    stream: str, low: int, high: int, state_col: str = "state", ahead: int = 0
) -> Column:
    """Draw a uniform integer from a standard RNG stream, by default at position `unit_no`."""
    return uniform(SEEDS[stream], low, high, state_col, ahead)


def state_before_unit(draws_per_unit: int) -> Column:
    """Return the RNG state before a unit's first draw, for streams with multiple draws per unit."""
    return state_at((F.col("unit_no") - 1) * draws_per_unit)


def numbered_name(prefix: str, number: Column) -> Column:
    """Format a name such as `Clerk#000000951`, zero-padded to at least nine digits."""
    digits = number.cast("string")
    return F.concat(
        F.lit(f"{prefix}#"), F.lpad(digits, F.greatest(F.length(digits), F.lit(9)), "0")
    )
