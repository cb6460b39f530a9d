"""End-to-end validation of the generator, loader and queries against the published answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.audits.comparison import to_result_lines, compare
from orderhouse.generation.scale import Scale
from orderhouse.generation.tables import WarehouseGenerator
from orderhouse.generation.vocabulary import Vocabulary
from orderhouse.operators.frames import create_literal_df
from orderhouse.plans.catalogue import STANDARD_GEO_PARAMETERS
from orderhouse.sources.answer_sets import parse_answer_rows, read_answer_lines
from orderhouse.sources.database import Database
from orderhouse.workflows.provisioning import provision_through_files
from orderhouse.workflows.published_figures import PUBLISHED_ANSWERS
from orderhouse.workflows.query_suite import run_queries

# Generated comments follow the published format, but the exact text differs. Q2 and Q10 return a
# comment in their eighth column, and the counts in Q13 depend on the comment text.
QUERIES_WITH_COMMENT = (2, 10)
COMMENT_COLUMN = 8
FREE_TEXT_QUERY = 13


def qualify(
    database: Database,
    output_dir: str,
    column_classes: DataFrame,
    vocabulary: Vocabulary | None = None,
    published_folder: str | None = None,
) -> DataFrame:
    """Generate and load text files at scale factor 1, then run and validate all 22 queries.

    Results are written to `output_dir`. The regions, nations and colours in `vocabulary` are
    overridden with the standard values, because the published answers depend on them.
    """
    standard = Vocabulary.standard()
    merged_vocabulary = (vocabulary or standard).taking(
        standard, "regions", "nations", "colours"
    )
    generator = WarehouseGenerator(
        database.spark, Scale.of_factor(1), merged_vocabulary
    )
    provision_through_files(generator, f"{output_dir}/files", database)
    result_sizes = run_queries(
        database.warehouse(), output_dir, parameters=STANDARD_GEO_PARAMETERS
    )
    return judge_answers(result_sizes, output_dir, column_classes, published_folder)


def judge_answers(
    result_sizes: DataFrame,
    results_dir: str,
    column_classes: DataFrame,
    published_folder: str | None = None,
) -> DataFrame:
    """Return a `verdict` for each query in a completed run: `passed`, `failed` or `not compared`.

    Results are compared row by row with the answer sets in `published_folder`, or with the built-in
    answers by default. A row missing from either side counts as a mismatch. The `reason` column
    explains why a query was not compared.
    """
    spark = result_sizes.sparkSession
    published_lines = _load_published_lines(spark, published_folder)
    published_rows = parse_answer_rows(published_lines, ["query_no"])
    expected_sizes = published_rows.groupBy("query_no").agg(
        F.count("*").alias("published_rows")
    )
    result_lines = to_result_lines(published_lines, "published").union(
        to_result_lines(read_answer_lines(spark, results_dir), "computed")
    )
    query_no = F.col("query_no")
    verdict = F.col("verdict")
    is_comment = query_no.isin(*QUERIES_WITH_COMMENT) & (
        F.col("col_no") == COMMENT_COLUMN
    )
    diff_counts = (
        compare(
            result_lines,
            column_classes,
            [("published", "computed")],
            f"{results_dir}/comparison",
        )
        .findings.filter(
            ~F.coalesce(is_comment, F.lit(False)) & (query_no != FREE_TEXT_QUERY)
        )
        .groupBy(query_no)
        .agg(
            F.count_if(verdict != "tolerated").alias("mismatches"),
            F.count_if(verdict == "tolerated").alias("tolerated"),
        )
    )
    skip_reason = F.when(
        query_no == FREE_TEXT_QUERY, "its counts depend on the wording of comments"
    )
    skip_reason = skip_reason.when(
        F.col("published_rows").isNull(), "no answer is published"
    )
    query_verdict = (
        F.when(skip_reason.isNotNull(), "not compared")
        .when(F.expr("published_rows = row_count AND mismatches = 0"), "passed")
        .otherwise("failed")
    )
    return (
        result_sizes.select(query_no, "row_count")
        .join(expected_sizes, "query_no", "left")
        .join(diff_counts, "query_no", "left")
        .fillna(0, ["mismatches", "tolerated"])
        .withColumns({"verdict": query_verdict, "reason": skip_reason})
    )


def _load_published_lines(
    spark: SparkSession, published_folder: str | None
) -> DataFrame:
    if published_folder is not None:
        return read_answer_lines(spark, published_folder)
    lines = [
        (query_no, line_no, line)
        for query_no, rows in PUBLISHED_ANSWERS.items()
        for line_no, line in enumerate(["header", *rows], start=1)
    ]
    return create_literal_df(spark, lines, "query_no int, line_no bigint, line string")
