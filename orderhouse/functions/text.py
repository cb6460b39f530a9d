"""String matching and trimming expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\v\f\r"


def contains_in_order(text: Column, first: str, second: str) -> Column:
    """Check whether `text` contains `first` with `second` anywhere after it; null for null input.

    Unlike a regex, two substring searches run in linear time and treat every character literally.
    """
    suffix = F.substr(text, F.instr(text, first) + len(first))
    return text.contains(first) & suffix.contains(second)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def strip_right(text: Column) -> Column:
    """Remove trailing ASCII whitespace."""
    return F.rtrim(text, F.lit(ASCII_WHITESPACE))


def contains_any_char(columns: Sequence[str], characters: str) -> Column:
    """Check whether any of the string columns contains any of `characters`; never null."""
    conditions = (
        F.col(name).contains(character) for name in columns for character in characters
    )
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))


def replace_with_spaces(text: Column, characters: str) -> Column:
    """Replace each of the given characters with a space."""
    return F.translate(text, characters, " " * len(characters))
