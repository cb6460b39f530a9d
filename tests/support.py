"""Helpers for building small test inputs and comparing results with DuckDB."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderhouse.schema import BIGINT, DATE, DECIMAL, INT, TEXT, Table
from orderhouse.warehouse import Warehouse

ARROW_TYPES = {
    BIGINT: pa.int64(),
    INT: pa.int32(),
    DECIMAL: pa.decimal128(15, 2),
    DATE: pa.date32(),
    TEXT: pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Thresholds that make a small table behave like one too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": 32,
}


def create_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Cast rows to the table schema. Omitted columns are null; decimals and dates may be strings."""
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(table.columns)
    assert not unknown_columns, f"{table.name} has no columns {unknown_columns}"
    columns = {}
    for field in table.fields:
        strings = [
            None if row.get(field.name) is None else str(row[field.name])
            for row in rows
        ]
        columns[field.name] = pa.array(strings, pa.string()).cast(
            ARROW_TYPES[field.type]
        )
    return pa.table(columns)


def create_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def warehouse(spark: SparkSession, **rows: Iterable[Mapping]) -> Warehouse:
    """Build a warehouse from rows keyed by table name. Omitted tables are empty."""
    return Warehouse(
        spark, lambda table: create_df(spark, table, rows.get(table.name, ()))
    )


def read_parquet_rows(path: str | Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row) for row in rows.collect()]


def sort_rows(rows: Iterable[tuple] | DataFrame) -> list[tuple]:
    """Sort rows into a canonical order, tolerating nulls and small floating-point differences."""

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{cell:.6e}" if isinstance(cell, float) else repr(cell) for cell in row
        ]

    return sorted(
        collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
    )


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string. After `collect`, it shows the final adaptive plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override the Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_text_files(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write each file's lines under `folder` and return the folder path."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def read_text_lines(folder: str | Path) -> list[str]:
    """Read the lines of all non-hidden files under `folder`, in file path order."""
    root = Path(str(folder).removeprefix("file:"))
    files = (
        path
        for path in sorted(root.rglob("*"))
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(root).parts)
    )
    return [
        line for path in files for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that schema and rows match DuckDB's, including order if `sql` has a final ORDER BY."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        cursor = connection.execute(sql)
        duckdb_schema = [
            (column[0], str(column[1]).lower()) for column in cursor.description
        ]
        expected = cursor.fetchall()
    spark_types = {"varchar": "string", "integer": "int"}
    assert result_df.dtypes == [
        (name, spark_types.get(dtype, dtype)) for name, dtype in duckdb_schema
    ]

    actual = collect_tuples(result_df)
    if not re.search(r"^ORDER BY .*(\nLIMIT \d+)?\Z", sql, re.MULTILINE):
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{data_dir}: {len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_cells_match, actual_row, expected_row)
        ), f"{data_dir}: {actual_row}, not {expected_row}"
    return len(actual)


def _cells_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
