"""Verify that generated data is independent of the chunk count."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.generation.scale import chunk_span, generate_units
from orderhouse.generation.tables import WarehouseGenerator
from orderhouse.operators.differences import diff_rows, fingerprint
from orderhouse.operators.frames import create_literal_df
from orderhouse.schema import TABLES, Table
from orderhouse.session import run_in_parallel

SCALING_TABLES = tuple(table for table in TABLES if table.grows)
CHUNK_COUNTS = (1, 2, 3, 4, 7, 8, 11, 13, 16, 17, 32, 64)
RUNS_DDL = (
    "table_name string, chunk_count int, row_count bigint, last_key bigint, "
    "fingerprint string, same_rows boolean"
)

log = logging.getLogger(__name__)


def check_invariance(
    generator: WarehouseGenerator,
    output_dir: str,
    tables: Sequence[Table] = SCALING_TABLES,
    chunk_counts: Sequence[int] = CHUNK_COUNTS,
) -> DataFrame:
    """Generate each table once per chunk count, and compare every run with the first.

    Runs are compared by fingerprint to avoid storing or shuffling rows. Only on a mismatch is a
    row-level diff computed and written to `<output_dir>/<table>/chunk_count=<count>`, which must
    not already exist.
    """

    def check_table(table: Table) -> list[tuple]:
        run_metrics = _measure_runs(generator, table, chunk_counts)
        baseline = run_metrics[chunk_counts[0]]
        for count in (count for count, run in run_metrics.items() if run != baseline):
            expected_df, actual_df = (
                generator.rows(table, generator.units(table, chunk_count)).select(
                    *table.columns
                )
                for chunk_count in (chunk_counts[0], count)
            )
            path = f"{output_dir}/{table.name}/chunk_count={count}"
            diff_rows(expected_df, actual_df).write.parquet(path)
            log.warning(
                "%s differs in %d chunks; the rows are in %s", table.name, count, path
            )
        return [
            (table.name, count, *run, run == baseline)
            for count, run in run_metrics.items()
        ]

    results = run_in_parallel(generator.spark, check_table, tables)
    return create_literal_df(
        generator.spark, [run for runs in results for run in runs], RUNS_DDL
    )


def _measure_runs(
    generator: WarehouseGenerator, table: Table, chunk_counts: Sequence[int]
) -> dict[int, tuple]:
    total_units = generator.unit_count(table)
    spans = [
        (count, chunk_span(total_units, count, chunk_no))
        for count in sorted(set(chunk_counts))
        for chunk_no in range(1, count + 1)
    ]
    df = generator.rows(table, generate_units(generator.spark, spans, "chunk_count"))
    agg_exprs = (F.count("*"), F.max(table.columns[0]), fingerprint(table.columns))
    runs = {
        run[0]: run[1:] for run in df.groupBy("chunk_count").agg(*agg_exprs).collect()
    }
    if len(runs) < len(set(chunk_counts)):
        runs = (
            dict.fromkeys(chunk_counts, tuple(df.limit(0).agg(*agg_exprs).first()))
            | runs
        )
    return {count: runs[count] for count in chunk_counts}
