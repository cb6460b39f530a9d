"""Compare answer sets from multiple systems row by row and cell by cell."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.audits.tolerance import (
    KNOWN_CLASSES,
    comparable_number,
    is_within_tolerance,
)
from orderhouse.functions.arithmetic import ratio
from orderhouse.functions.literals import complex_literal
from orderhouse.functions.text import strip_right
from orderhouse.operators.frames import (
    range_partition_and_sort,
    union_all,
    with_computed_once,
)
from orderhouse.sources.answer_sets import (
    parse_answer_rows,
    read_answer_lines,
    split_cells,
)
from orderhouse.storage.drafts import StagedOutput
from orderhouse.storage.workspace import stage

# System names in (expected, actual) order.
SystemPair = tuple[str, str]

ROW_KEY = ("run_id", "query_no", "row_no")
PAIR_AND_QUERY = ("system_a", "system_b", "query_no")
_WIDE_DECIMAL_TYPE = "decimal(37,18)"


@dataclass(frozen=True)
class ComparisonResult:
    """The logged `findings`, and the system pairs and queries that were `compared`."""

    findings: DataFrame
    compared: DataFrame

    def tally(self) -> DataFrame:
        """Count findings by type for each system pair and query, including zero counts.

        `unacceptable` is the total of all findings that are not tolerated.
        """
        verdict = F.col("verdict")
        return (
            self.findings.select(*PAIR_AND_QUERY, verdict)
            .unionByName(self.compared, allowMissingColumns=True)
            .groupBy(*PAIR_AND_QUERY)
            .agg(
                F.count_if(verdict == "row_missing").alias("rows_missing"),
                F.count_if(verdict == "column_count").alias("rows_misshapen"),
                F.count_if(verdict.isin("mismatch", "unknown_class")).alias(
                    "mismatches"
                ),
                F.count_if(verdict == "tolerated").alias("tolerated"),
                F.count_if(verdict != "tolerated").alias("unacceptable"),
            )
        )


def all_pairs(systems: Sequence[str]) -> list[SystemPair]:
    """Return all system pairs, using the name that sorts first as the expected system."""
    return list(combinations(sorted(systems), 2))


def log_folder_name(pair: SystemPair) -> str:
    """Return the log folder name for a system pair."""
    return "findings-" + "+".join(quote(name, safe="") for name in pair)


def to_result_lines(answer_lines: DataFrame, system_name: str) -> DataFrame:
    """Label the lines from one answer set folder as a single run of the given system."""
    return answer_lines.withColumns(
        {"run_id": F.lit(1).cast("bigint"), "system_name": F.lit(system_name)}
    )


def compare_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    classes: DataFrame,
    log_folder: str,
    pairs: Sequence[SystemPair] | None = None,
) -> ComparisonResult:
    """Compare answer set folders keyed by system name, using all system pairs by default."""
    lines = union_all(
        to_result_lines(read_answer_lines(spark, folder), name)
        for name, folder in folders.items()
    )
    return compare(lines, classes, pairs or all_pairs(list(folders)), log_folder)


def compare(
    lines: DataFrame, classes: DataFrame, pairs: Sequence[SystemPair], log_folder: str
) -> ComparisonResult:
    """Compare system pairs and log the findings as JSON Lines, partitioned by pair and query.

    `lines` has `run_id`, `system_name`, `query_no`, `line_no` and `line`. Each compared pair's
    previous log is overwritten; logs for other pairs are preserved.
    """
    findings = stage(find_differences(lines, classes, pairs), "findings")
    staged_output = StagedOutput(lines.sparkSession, log_folder)
    logs = range_partition_and_sort(
        findings, "pair_no", "query_no", "run_id", "row_no", "col_no"
    )
    logs.write.partitionBy("pair_no", "query_no").json(staged_output / "findings")
    for pair_no, pair in enumerate(pairs):
        staged_output.publish(f"findings/pair_no={pair_no}", log_folder_name(pair))
    queries = lines.select("query_no").distinct()
    compared = queries.select("query_no", F.inline(_pairs_literal(pairs))).select(
        *PAIR_AND_QUERY
    )
    return ComparisonResult(findings.drop("pair_no"), compared)


def find_differences(
    lines: DataFrame, classes: DataFrame, pairs: Sequence[SystemPair]
) -> DataFrame:
    """Return one finding per mismatched row or cell for each system pair.

    Each file is numbered and split once, regardless of how many pairs use it. Only positions that
    differ across systems are exploded per pair, so that work scales with the number of mismatches.
    """
    systems = _distinct_systems(pairs)
    rows = parse_answer_rows(
        lines.filter(F.col("system_name").isin(systems)),
        ["run_id", "system_name", "query_no"],
    )
    system_lines = (
        F.max(F.when(F.col("system_name") == name, F.col("line"))) for name in systems
    )
    pivoted = rows.groupBy(*ROW_KEY).agg(
        F.array(*system_lines).cast("array<string>").alias("lines")
    )
    mismatches = _find_mismatched_cells(pivoted, classes)
    return _classify_mismatches(mismatches.select("*", F.inline(_pairs_literal(pairs))))


def _distinct_systems(pairs: Sequence[SystemPair]) -> list[str]:
    return sorted({name for pair in pairs for name in pair})


def _pairs_literal(pairs: Sequence[SystemPair]) -> Column:
    index_of = _distinct_systems(pairs).index
    pair_records = [
        {
            "pair_no": pair_no,
            "system_a": a,
            "system_b": b,
            "a": index_of(a),
            "b": index_of(b),
        }
        for pair_no, (a, b) in enumerate(pairs)
    ]
    schema = "pair_no: int, system_a: string, system_b: string, a: int, b: int"
    return complex_literal(pair_records, f"array<struct<{schema}>>")


def _find_mismatched_cells(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Return mismatched cells with `widths`, `texts` and `numbers` arrays, indexed by system.

    Column 0 represents the whole row. The width is null for a system that is missing the row.
    """
    cell_class = F.col("class")

    def get_cell_texts(col_no: Column) -> Column:
        return F.transform("cells", lambda cells: strip_right(F.get(cells, col_no - 1)))

    def number_or_text(number: Column, text: Column) -> Column:
        return F.coalesce(number, F.concat(F.lit("text "), text))

    def is_mismatch(values: Column) -> Column:
        return F.when(
            F.col("col_no") == 0, F.size(F.array_distinct("widths")) > 1
        ).otherwise(cell_class.isNull() | (F.size(F.array_distinct(values)) > 1))

    columns = F.transform(F.sequence(F.lit(0), F.array_max("widths")), get_cell_texts)
    candidates = (
        df.withColumn("cells", F.transform("lines", split_cells))
        .withColumn("widths", F.transform("cells", F.array_size))
        .select(*ROW_KEY, "widths", F.posexplode(columns).alias("col_no", "texts"))
        .join(
            classes.filter(cell_class.isin(*KNOWN_CLASSES)),
            ["query_no", "col_no"],
            "left",
        )
        .filter(is_mismatch(F.col("texts")))
    )
    numbers = F.transform("texts", lambda text: comparable_number(text, cell_class))
    values = F.zip_with("numbers", "texts", number_or_text)
    return with_computed_once(candidates, "numbers", numbers).filter(
        is_mismatch(values)
    )


def _classify_mismatches(mismatches: DataFrame) -> DataFrame:
    """Classify each row or cell mismatch between the systems at indexes `a` and `b`."""

    def get_pair_values(array_col: str) -> tuple[Column, Column]:
        return F.col(array_col)[F.col("a")], F.col(array_col)[F.col("b")]

    (width_a, width_b), (text_a, text_b) = get_pair_values("widths"), get_pair_values(
        "texts"
    )
    number_a, number_b = get_pair_values("numbers")
    is_row_level = F.col("col_no") == 0
    has_known_class = F.col("class").isNotNull()
    is_cell_mismatch = ~has_known_class | F.coalesce(
        number_a != number_b, text_a != text_b
    )
    is_finding = F.when(is_row_level, ~width_a.eqNullSafe(width_b)).otherwise(
        (width_a == width_b) & text_a.isNotNull() & is_cell_mismatch
    )
    expected = number_a.cast(_WIDE_DECIMAL_TYPE)
    difference = F.abs(expected - number_b.cast(_WIDE_DECIMAL_TYPE))
    verdict = (
        F.when(is_row_level & (width_a != width_b), "column_count")
        .when(is_row_level, "row_missing")
        .when(~has_known_class, "unknown_class")
        .when(is_within_tolerance(F.col("class"), expected, difference), "tolerated")
        .otherwise("mismatch")
    )
    return mismatches.filter(is_finding).select(
        "pair_no",
        "system_a",
        "system_b",
        *ROW_KEY,
        "col_no",
        text_a.alias("expected"),
        text_b.alias("actual"),
        difference.cast("double").alias("difference"),
        ratio(100 * difference, F.abs(expected)).alias("percent"),
        verdict.alias("verdict"),
    )
