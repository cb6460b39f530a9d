"""Database provisioning with generated warehouse data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderhouse.generation.files import write_files
from orderhouse.generation.tables import WarehouseGenerator
from orderhouse.schema import TABLES, Table
from orderhouse.session import run_in_parallel
from orderhouse.sources.database import Database
from orderhouse.sources.formats import DELIMITED, WITHOUT_FINAL_PIPE
from orderhouse.sources.loading import source_from_folder, load
from orderhouse.storage.drafts import StagedOutput
from orderhouse.warehouse import Warehouse

LOAD_REPORT = "load_report"
ORDERS_PER_CHUNK = 150_000_000


def provision_through_files(
    generator: WarehouseGenerator,
    folder: str,
    database: Database,
    final_pipe: bool = True,
) -> DataFrame:
    """Generate delimited files in `folder` and load them, replacing the database's tables.

    Returns the load's row counts per table, which are also stored in the folder. Rerunning after an
    interruption reuses completed chunks and repeats the full load.
    """
    spark = generator.spark
    chunk_count = 1 + generator.scale.orders // ORDERS_PER_CHUNK
    file_format = DELIMITED if final_pipe else WITHOUT_FINAL_PIPE
    write_files(generator, folder, chunk_count=chunk_count, file_format=file_format)
    report = load(source_from_folder(spark, folder), database).report()
    staged_output = StagedOutput(spark, folder)
    report.write.parquet(staged_output / LOAD_REPORT)
    return spark.read.schema(report.schema).parquet(staged_output.publish(LOAD_REPORT))


def provision_directly(generator: WarehouseGenerator, database: Database) -> Warehouse:
    """Replace the database's tables with generated ones, without intermediate text files."""

    def write_table(table: Table) -> str:
        path = database.new_path(table)
        generator.table(table).write.parquet(path)
        return path

    database.attach(
        dict(zip(TABLES, run_in_parallel(generator.spark, write_table, TABLES)))
    )
    return database.warehouse()
