"""Read and write answer sets: a header line followed by a query's ordered, pipe-delimited rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StringType, StructField

from orderhouse.functions.text import replace_with_spaces, matches, strip_right
from orderhouse.operators.positions import renumber
from orderhouse.sources.delimited import RESERVED_CHARS
from orderhouse.sources.lines import HEADER_FILE, read_lines
from orderhouse.storage.drafts import StagedOutput
from orderhouse.storage.files import Folder

# Doubles in this magnitude range are written at full precision without scientific notation.
PLAIN_DOUBLES = (1e-5, 1e15)
PLAIN_DOUBLE_TYPE = DecimalType(38, 22)
LABEL_FILE = "_label"


def answer_set_name(query_no: int) -> str:
    """Return the name of a query's answer set."""
    return f"q{query_no}.out"


def read_answer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `q<number>.out` answer sets in a folder as `query_no`, `line_no` and `line`."""
    query_no = F.regexp_extract("file_name", r"\Aq([1-9][0-9]*)\.out\z", 1).try_cast(
        "int"
    )
    lines = read_lines(spark, folder, "q").select(
        query_no.alias("query_no"), "line_no", "line"
    )
    return lines.filter(F.col("query_no").isNotNull())


def parse_answer_rows(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Drop each file's header and empty lines, and number the remaining lines as `row_no`."""
    numbered_lines = renumber(
        lines.filter(F.col("line") != ""), file_key, "line_no", "position"
    )
    return numbered_lines.filter(F.col("position") > 1).select(
        *file_key, (F.col("position") - 1).alias("row_no"), "line"
    )


def split_cells(line: Column) -> Column:
    """Split a line into untrimmed cells, dropping trailing empty ones. A null line yields null."""
    body = F.rtrim(line, F.lit("|"))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"\|")
    )


def is_number(cell: Column) -> Column:
    """Check whether a right-trimmed cell is a plain decimal number, allowing leading spaces."""
    return matches(cell, r" *-?[0-9]{1,18}(?:\.[0-9]+)?")


def parse_answer_cells(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return one row per cell with its position, right-trimmed text and numeric value, if any."""
    cell = F.col("cell")
    return (
        parse_answer_rows(lines, file_key)
        .select(
            *file_key,
            "row_no",
            F.posexplode(split_cells(F.col("line"))).alias("index", "raw"),
        )
        .withColumns({"col_no": F.col("index") + 1, "cell": strip_right(F.col("raw"))})
        .withColumn("number", F.when(is_number(cell), cell.cast("double")))
        .drop("index", "raw")
    )


def read_answer_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read the answer sets in a folder as one row per cell."""
    return parse_answer_cells(read_answer_lines(spark, folder), ["query_no"])


def render(fields: Sequence[StructField], places: int | None = None) -> Column:
    """Serialize a result row as a line, rounding doubles and decimals to `places` if given."""
    cells = (F.coalesce(_render_cell(field, places), F.lit("NULL")) for field in fields)
    return F.concat_ws("|", *cells)


def _render_cell(field: StructField, places: int | None) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return replace_with_spaces(value, RESERVED_CHARS)
    if isinstance(field.dataType, DoubleType | DecimalType) and places is not None:
        value = value.cast(DecimalType(38, places))
    elif isinstance(field.dataType, DoubleType):
        fixed_point = F.regexp_replace(
            value.cast(PLAIN_DOUBLE_TYPE).cast("string"), r"(?<=\d)0+$", ""
        )
        return F.when(F.abs(value).between(*PLAIN_DOUBLES), fixed_point).otherwise(
            value.cast("string")
        )
    return value.cast("string")


def write_answer_set(
    sorted_rows: DataFrame,
    folder: str,
    name: str,
    places: int | None = None,
    label: str = "",
) -> str:
    """Write a sorted result to `<folder>/<name>`, overwriting existing output, and return the path.

    Each task writes its own range of rows. Reading the files in name order yields the header and
    then the sorted rows. A `label`, such as the query's parameters, is stored in a hidden file.
    """
    spark = sorted_rows.sparkSession
    staging = StagedOutput(spark, folder)
    cells = sorted_rows.toDF(
        *(f"cell_{index}" for index in range(len(sorted_rows.columns)))
    )
    cells.select(render(cells.schema.fields, places)).write.text(staging / name)
    staged_folder = Folder(spark, staging / name)
    staged_folder.write_text(HEADER_FILE, "|".join(sorted_rows.columns) + "\n")
    if label:
        staged_folder.write_text(LABEL_FILE, label)
    return staging.publish(name)


def has_answer_set(folder: Folder, name: str, label: str = "") -> bool:
    """Check whether a published answer set with the given name and label exists."""
    label_file = f"{name}/{LABEL_FILE}"
    stored_label = folder.read_text(label_file) if folder.has(label_file) else ""
    return folder.has(name) and stored_label == label
