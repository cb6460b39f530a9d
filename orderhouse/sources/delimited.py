"""The bulk format: pipe-terminated fields in schema order, with no header, quoting or escaping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.fields import parse_leniently, parse_strictly
from orderhouse.functions.text import replace_with_spaces, strip
from orderhouse.schema import Table
from orderhouse.sources.lines import ExportPaths, export_lines, cast_fields

RESERVED_CHARS = "|\r\n"


def with_fields(lines: DataFrame, table: Table) -> DataFrame:
    """Add a `fields` array, null unless the line has one field per column and at most one extra."""
    column_count = len(table.fields)
    has_valid_field_count = F.size("fields").between(column_count, column_count + 1)
    split_lines = lines.withColumn("fields", F.split("line", r"\|", column_count + 2))
    return split_lines.withColumn(
        "fields", F.when(has_valid_field_count, F.col("fields"))
    )


def parse(lines: DataFrame, table: Table) -> DataFrame:
    """Add the table's typed columns and a rejection `reason`, which is null for valid lines.

    Fields are not trimmed or unquoted: padded numbers are invalid and strings are kept verbatim.
    """
    return cast_fields(with_fields(lines, table), table, parse_strictly)


def parse_lenient(lines: DataFrame, table: Table) -> DataFrame:
    """Like `parse`, but allow leading and trailing whitespace, extra fields and padded numbers."""
    column_count = len(table.fields)
    split_lines = lines.withColumn(
        "fields", F.split(strip(F.col("line")), r"\|", column_count + 1)
    )
    checked_lines = split_lines.withColumn(
        "fields", F.when(F.size("fields") >= column_count, F.col("fields"))
    )
    return cast_fields(checked_lines, table, parse_leniently)


def render_field(column: str) -> Column:
    """Serialize a column value as a field.

    Monetary amounts have two decimal places, whole quantities have none, and nulls are empty.
    """
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.substring_index(text, ".00", 1) if column == "l_quantity" else text


def render(table: Table, final_pipe: bool = True) -> Column:
    """Serialize a row as a pipe-delimited line."""
    return F.concat_ws(
        "|", *map(render_field, table.columns), *([F.lit("")] if final_pipe else [])
    )


def replace_reserved_chars(rows: DataFrame, table: Table) -> DataFrame:
    """Replace pipes and line breaks in string columns with spaces so every row can be written."""
    return rows.withColumns(
        {
            name: replace_with_spaces(F.col(name), RESERVED_CHARS)
            for name in table.text_columns
        }
    )


def export(
    rows: DataFrame, table: Table, folder: str, final_pipe: bool = True
) -> ExportPaths:
    """Export a table for bulk loaders, quarantining rows with a pipe or line break in a string."""
    return export_lines(rows, table, folder, render(table, final_pipe), RESERVED_CHARS)


def first_field() -> Column:
    """Extract the leading key field of a well-formed line as a bigint."""
    return F.substring_index("line", "|", 1).cast("bigint")
