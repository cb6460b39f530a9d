"""Validate every column against its schema definition, with one scan per table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderhouse.operators.frames import aggregate_to_rows, union_all
from orderhouse.schema import DECIMAL, TABLES, TEXT, Field, Table
from orderhouse.warehouse import Warehouse

WHOLE_DIGITS = 13


def audit_columns(wh: Warehouse) -> DataFrame:
    """Return NOT NULL and size violation counts and the maximum string length for each column."""
    return union_all(
        aggregate_to_rows(
            wh[table],
            (_column_metric_exprs(wh, table, field) for field in table.fields),
        )
        for table in TABLES
    )


def is_oversized_sql(df: DataFrame, field: Field) -> str:
    """Return a SQL predicate for values that exceed the field's declared length or range."""
    if field.type == TEXT:
        return f"length({field.name}) > {field.length}"
    # Only a column that is stored in a wider type than the declared one can be out of range.
    if field.type == DECIMAL and (field.name, DECIMAL) not in df.dtypes:
        return f"abs({field.name}) >= {10**WHOLE_DIGITS}"
    return "false"


def _column_metric_exprs(wh: Warehouse, table: Table, field: Field) -> dict[str, str]:
    name = field.name
    oversized_count = f"count_if({is_oversized_sql(wh[table], field)})"
    max_length = f"max(length({name}))" if field.type == TEXT else "int(NULL)"
    return {
        "table_name": f"'{table.name}'",
        "column_name": f"'{name}'",
        "null_violations": "0L" if field.nullable else f"count(*) - count({name})",
        "size_violations": oversized_count,
        "max_length": max_length,
    }
