"""Run the business queries and write their results as answer sets."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.plans.catalogue import QUERIES, Parameters, validate_parameters
from orderhouse.session import run_in_parallel
from orderhouse.sources.answer_sets import (
    answer_set_name,
    has_answer_set,
    write_answer_set,
)
from orderhouse.sources.lines import read_text
from orderhouse.storage.files import Folder
from orderhouse.warehouse import Warehouse


def run_queries(
    wh: Warehouse,
    output_dir: str,
    query_nos: Iterable[int] = QUERIES,
    parameters: Parameters | None = None,
    force: bool = False,
) -> DataFrame:
    """Write each ordered result to `<output_dir>/q<number>.out` and return row and column counts.

    All queries read the same snapshot. Unless `force` is set, an answer set already completed for
    the same snapshot and parameters is reused, so an interrupted run can be resumed.
    """
    query_nos, parameters = sorted(set(query_nos)), parameters or {}
    if not query_nos:
        raise ValueError("name at least one query")
    for query_no in {*query_nos, *parameters}:
        validate_parameters(query_no, parameters.get(query_no, {}))
    wh, answers_folder = wh.pinned(), Folder(wh.spark, output_dir)
    snapshot_id = wh.identity()

    def run_query(query_no: int) -> str:
        name = answer_set_name(query_no)
        query_params = parameters.get(query_no, {})
        cache_key = json.dumps(
            {"tables": snapshot_id, "parameters": query_params},
            default=str,
            sort_keys=True,
        )
        if force or not has_answer_set(answers_folder, name, cache_key):
            write_answer_set(
                QUERIES[query_no](wh, **query_params), output_dir, name, label=cache_key
            )
        return answers_folder / name

    result_lines = read_text(wh.spark, *run_in_parallel(wh.spark, run_query, query_nos))
    query_no = F.regexp_extract(
        "_metadata.file_path", r"/q([0-9]+)\.out(/[^/]*)?$", 1
    ).cast("int")
    return result_lines.groupBy(query_no.alias("query_no")).agg(
        (F.count("*") - 1).alias("row_count"),
        F.max(F.regexp_count("line", F.lit(r"\|")) + 1).alias("column_count"),
    )
