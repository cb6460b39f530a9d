"""Parse text file fields into typed values. Invalid values become null.

Spark casts accept padding, exponents and partial dates, so a regex validates the format first and
the cast only validates the range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderhouse.functions.text import matches
from orderhouse.schema import BIGINT, DATE, DECIMAL, INT, TEXT, Field

STRICT_PATTERNS = {
    BIGINT: r"-?[0-9]+",
    INT: r"-?[0-9]+",
    DECIMAL: r"-?[0-9]{1,13}(?:\.[0-9]{1,2})?",
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
LENIENT_PATTERNS = {
    **STRICT_PATTERNS,
    BIGINT: r" *[+-]?[0-9]+ *",
    INT: r" *[+-]?[0-9]+ *",
    DECIMAL: r" *[+-]?[0-9]+(?:\.[0-9]+)? *",
}


def parse_strictly(text: Column, field: Field) -> Column:
    """Parse a field that must match the export format exactly."""
    return _parse(text, field, STRICT_PATTERNS)


def parse_leniently(text: Column, field: Field) -> Column:
    """Parse a field, accepting padded or signed numbers and rounding excess decimal places."""
    return _parse(text, field, LENIENT_PATTERNS)


def _parse(text: Column, field: Field, patterns: dict[str, str]) -> Column:
    if field.type == TEXT:
        return text
    return F.when(matches(text, patterns[field.type]), text.try_cast(field.type))
