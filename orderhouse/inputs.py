"""Input tables stored alongside the warehouse: landing data, change feeds and lookup lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.schema import (
    BIGINT,
    DATE,
    DECIMAL,
    INT,
    LINEITEM,
    ORDERS,
    TEXT,
    Field,
    Table,
)

# Raw text files from the landing zone, one row per line.
LANDING_LINES = Table(
    "landing_lines",
    key=("file_name", "line_no"),
    fields=(Field("file_name", TEXT), Field("line_no", BIGINT), Field("line", TEXT)),
)
# Query result files from several database systems, one row per line.
RESULT_LINES = Table(
    "result_lines",
    key=("run_id", "system_name", "query_no", "line_no"),
    fields=(
        Field("run_id", BIGINT),
        Field("system_name", TEXT),
        Field("query_no", INT),
        Field("line_no", BIGINT),
        Field("line", TEXT),
    ),
)
# Lookup lists of codes, words, grammar rules and comparison classes.
NAMED_LISTS = Table(
    "named_lists",
    key=("list_name", "pos"),
    fields=(
        Field("list_name", TEXT),
        Field("pos", INT),
        Field("token", TEXT),
        Field("weight", INT),
    ),
)
# Change records. `kind` is 'order' or 'line' for an insert, or 'delete'.
REFRESH_FEED = Table(
    "refresh_feed",
    key=("record_id",),
    fields=(
        Field("record_id", BIGINT),
        Field("set_no", INT),
        Field("segment", INT),
        Field("kind", TEXT),
        Field("issued_at", "timestamp_ntz"),
        Field("arrived_at", "timestamp_ntz"),
        Field("orderkey", BIGINT),
        *ORDERS.fields[1:],
        *LINEITEM.fields[1:],
    ),
)
# User query requests. Columns from `day` onward are parameters; null means use the query's default.
SESSION_REQUESTS = Table(
    "session_requests",
    key=("request_id",),
    fields=(
        Field("request_id", BIGINT),
        *(Field(name, INT) for name in ("session_no", "query_no", "after_set")),
        Field("day", DATE),
        *(
            Field(name, TEXT)
            for name in ("region", "nation", "nation2", "segment", "type_text")
        ),
        *(
            Field(name, TEXT)
            for name in ("colour", "container", "brand", "brand2", "brand3")
        ),
        *(Field(name, INT) for name in ("quantity", "quantity2", "quantity3")),
        Field("discount", DECIMAL),
        *(Field(name, TEXT) for name in ("word1", "word2")),
        Field("size", INT),
        Field("sizes", "array<int>"),
        *(Field(name, "array<string>") for name in ("modes", "codes")),
    ),
)


def input_path(data_dir: str, table: Table) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{table.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table from `data_dir` using its declared schema."""
    return spark.read.schema(table.ddl).parquet(input_path(data_dir, table))
