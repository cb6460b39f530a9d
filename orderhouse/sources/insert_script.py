"""SQL dump format with one INSERT statement per line. Statements are parsed, never executed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.fields import parse_strictly
from orderhouse.functions.text import matches
from orderhouse.schema import DATE, TEXT, Field, Table
from orderhouse.sources.lines import ExportPaths, export_lines, cast_fields

RESERVED_CHARS = "\r\n"
NULL = "NULL"
QUOTED_TYPES = (TEXT, DATE)
# A quoted or unquoted value. Possessive quantifiers keep matching linear on very long strings.
_VALUE_PATTERN = r"(?:'[^']*+(?:''[^']*+)*+'|[^',); \r]++)"


def _insert_prefix(table: Table) -> str:
    return f"INSERT INTO {table.name} ({', '.join(table.columns)}) VALUES (".upper()


def parse(lines: DataFrame, table: Table) -> DataFrame:
    """Parse INSERT statements into typed columns and a `reason`, which is null for valid lines.

    A trailing carriage return is allowed. Empty lines and `--` comments are dropped.
    """
    line = F.col("line")
    prefix = _insert_prefix(table)
    statements = lines.filter(~line.isin("", "\r") & ~line.startswith("--")).withColumn(
        "value_list",
        F.when(line.startswith(prefix), F.substr(line, F.lit(len(prefix) + 1))),
    )
    pattern = (
        rf"{_VALUE_PATTERN}(?:, {_VALUE_PATTERN}){{{len(table.fields) - 1}}}\);\r?"
    )
    value_list = F.col("value_list")
    fields = F.when(
        matches(value_list, pattern),
        F.regexp_extract_all(value_list, F.lit(_VALUE_PATTERN), 0),
    )
    tokenized = statements.withColumn("fields", fields).drop("value_list")
    return cast_fields(tokenized, table, _parse_value, NULL)


def _parse_value(text: Column, field: Field) -> Column:
    if field.type in QUOTED_TYPES:
        unquoted = F.substr(text, F.lit(2), F.length(text) - 2)
        text = F.when(
            text.startswith("'"), F.replace(unquoted, F.lit("''"), F.lit("'"))
        )
    return parse_strictly(text, field)


def render(table: Table) -> Column:
    """Render a row as an INSERT statement. Single quotes are doubled; nothing else is escaped."""
    values = F.concat_ws(", ", *(_render_value(field) for field in table.fields))
    return F.concat(F.lit(_insert_prefix(table)), values, F.lit(");"))


def _render_value(field: Field) -> Column:
    text = F.col(field.name).cast("string")
    quote = F.lit("'")
    if field.name == "l_quantity":
        text = F.substring_index(text, ".00", 1)
    if field.type == TEXT:
        text = F.replace(text, quote, F.lit("''"))
    if field.type in QUOTED_TYPES:
        text = F.concat(quote, text, quote)
    return F.coalesce(text, F.lit(NULL))


def export(rows: DataFrame, table: Table, folder: str) -> ExportPaths:
    """Export a table as an INSERT script, quarantining rows with line breaks in text columns."""
    return export_lines(rows, table, folder, render(table), RESERVED_CHARS)


def first_value(table: Table) -> Column:
    """Extract the leading key from the VALUES list of a well-formed statement."""
    values = F.substr("line", F.lit(len(_insert_prefix(table)) + 1))
    return F.substring_index(values, ",", 1).cast("bigint")
