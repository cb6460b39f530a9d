"""Write a generated warehouse as chunked text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

from orderhouse.generation.tables import WarehouseGenerator
from orderhouse.generation.vocabulary import VocabularyError
from orderhouse.schema import TABLES, Table
from orderhouse.session import run_in_parallel
from orderhouse.sources import delimited
from orderhouse.sources.formats import DELIMITED, get_renderer
from orderhouse.sources.lines import file_stem
from orderhouse.storage.drafts import StagedOutput

CONFIG_FILE = "_recipe"
UNITS_PER_SLOT_AND_JOB = 10_000_000


def chunk_name(table: Table, chunk_no: int) -> str:
    """Return a chunk's name. Chunks are directories of part files to allow parallel writes."""
    return f"{file_stem(table)}.{chunk_no}" if table.grows else file_stem(table)


def write_files(
    generator: WarehouseGenerator,
    output_dir: str,
    tables: Sequence[Table] = TABLES,
    chunk_count: int = 1,
    chunk_no: int | None = None,
    file_format: str = DELIMITED,
    force: bool = False,
) -> dict[Table, list[str]]:
    """Write all chunks of `tables`, or only `chunk_no`, and return the output paths per table.

    Chunks are published only once complete, and existing ones are skipped unless `force` is set,
    so rerunning after an interruption writes only the missing chunks. Fixed-size tables are
    written with chunk 1, so separate runs for different chunks never write the same file.
    """
    render = get_renderer(file_format)
    if not 1 <= (chunk_count if chunk_no is None else chunk_no) <= chunk_count:
        raise ValueError(f"there is no chunk {chunk_no or 1} of {chunk_count}")
    _validate_tokens(generator)
    requested_chunks = range(1, chunk_count + 1) if chunk_no is None else [chunk_no]
    staging = StagedOutput(generator.spark, output_dir)
    _ensure_matching_config(
        staging, f"{generator.recipe.name}-{chunk_count}-{file_format}-chunks", force
    )

    def write_table(table: Table) -> list[str]:
        line = render(table)
        count, chunks = (
            (chunk_count, requested_chunks)
            if table.grows
            else (1, {1} & set(requested_chunks))
        )
        pending = [
            chunk
            for chunk in chunks
            if force or not staging.destination.has(chunk_name(table, chunk))
        ]
        batch_size = _chunks_per_job(generator, table, count)
        for start in range(0, len(pending), batch_size):
            _write_chunks(
                generator,
                output_dir,
                table,
                count,
                pending[start : start + batch_size],
                line,
            )
        return [staging.destination / chunk_name(table, chunk) for chunk in chunks]

    return dict(zip(tables, run_in_parallel(generator.spark, write_table, tables)))


def _chunks_per_job(
    generator: WarehouseGenerator, table: Table, chunk_count: int
) -> int:
    """Size each batch to keep the cluster busy for a few minutes, limiting work lost on failure."""
    units_per_job = (
        generator.spark.sparkContext.defaultParallelism * UNITS_PER_SLOT_AND_JOB
    )
    return max(1, units_per_job * chunk_count // max(1, generator.unit_count(table)))


def _write_chunks(
    generator: WarehouseGenerator,
    output_dir: str,
    table: Table,
    chunk_count: int,
    chunks: list[int],
    line: Column,
) -> None:
    staging = StagedOutput(generator.spark, output_dir)
    df = generator.rows(table, generator.units(table, chunk_count, chunks))
    df.select("chunk_no", line.alias("line")).write.partitionBy("chunk_no").text(
        staging / "chunks"
    )
    for chunk in chunks:
        staging.publish(f"chunks/chunk_no={chunk}", chunk_name(table, chunk))


def _validate_tokens(generator: WarehouseGenerator) -> None:
    for name in generator.vocabulary.lists:
        for token, _ in generator.vocabulary.entries(name):
            if set(token) & set(delimited.RESERVED_CHARS):
                raise VocabularyError(
                    f"a text file cannot hold {token!r} of the list {name!r}"
                )


def _ensure_matching_config(staging: StagedOutput, config_id: str, force: bool) -> None:
    """Prevent chunks generated with different settings from sharing an output directory."""
    output_dir = staging.destination
    if output_dir.has(CONFIG_FILE) and not output_dir.has(f"{CONFIG_FILE}/{config_id}"):
        if not force:
            raise FileExistsError(
                f"{output_dir.path} holds output made with other settings"
            )
        for name in output_dir.names():
            if name.startswith(tuple(map(file_stem, TABLES))):
                staging.supersede(name)
        staging.supersede(CONFIG_FILE)
    output_dir.make(f"{CONFIG_FILE}/{config_id}")
