"""Data generation jobs that use a data folder's vocabulary and match the scale of its orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import sum_or_zero
from orderhouse.generation.columns import with_category, with_text
from orderhouse.generation.date_dimension import build_date_dimension
from orderhouse.generation.files import write_files
from orderhouse.generation.invariance import check_invariance
from orderhouse.generation.refresh_sets import (
    deleted_keys,
    generate_insert_rows,
    write_refresh_sets,
)
from orderhouse.generation.scale import Scale
from orderhouse.generation.standard_values import COMMENT_LENGTHS
from orderhouse.generation.tables import WarehouseGenerator
from orderhouse.generation.vocabulary import Vocabulary
from orderhouse.operators.frames import aggregate_each
from orderhouse.operators.joins import equi_join_condition
from orderhouse.schema import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    PARTSUPP,
    REGION,
    SUPPLIER,
)
from orderhouse.sources.delimited import first_field
from orderhouse.sources.lines import read_text
from orderhouse.sources.refresh_files import read_set_keys
from orderhouse.storage.workspace import new_work_folder
from orderhouse.warehouse import Warehouse

CHUNK_COUNT = 4
REFRESH_SETS = range(1, 151)
WRITTEN_REFRESH_SETS = (1, 75, 150)
REFRESH_SEGMENTS = 100


def generate_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate nations and join them to their regions."""
    generator = WarehouseGenerator(
        spark, Scale(0), Vocabulary.from_folder(spark, data_dir)
    )
    return (
        generator.table(NATION)
        .join(
            generator.table(REGION),
            equi_join_condition(n_regionkey="r_regionkey"),
            "left",
        )
        .select(
            "n_nationkey", "n_name", "n_regionkey", "r_name", "n_comment", "r_comment"
        )
    )


def generate_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the supplier table. A few comments contain a complaint or a recommendation."""
    return WarehouseGenerator.mirroring(spark, data_dir).table(SUPPLIER)


def generate_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the customer table."""
    return WarehouseGenerator.mirroring(spark, data_dir).table(CUSTOMER)


def generate_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the part table."""
    return WarehouseGenerator.mirroring(spark, data_dir).table(PART)


def generate_partsupp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate four partsupp rows per part, including their supplier slots."""
    generator = WarehouseGenerator.mirroring(spark, data_dir)
    partsupp = generator.rows(PARTSUPP, generator.units(PARTSUPP))
    return partsupp.select("ps_partkey", "slot", *PARTSUPP.columns[1:])


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate orders with totals and statuses consistent with the generated line items."""
    return WarehouseGenerator.mirroring(spark, data_dir).table(ORDERS)


def generate_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one to seven line items per order."""
    return WarehouseGenerator.mirroring(spark, data_dir).table(LINEITEM)


def generate_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate line items in four independent chunks."""
    generator = WarehouseGenerator.mirroring(spark, data_dir)
    lines = generator.rows(LINEITEM, generator.units(LINEITEM, CHUNK_COUNT))
    return lines.select("chunk_no", *LINEITEM.key, "l_partkey", "l_quantity")


def generate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension through the end of the year of the latest receipt date."""
    return build_date_dimension(
        Warehouse.from_folder(spark, data_dir).lineitem, "l_receiptdate"
    )


def generate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic synthetic comment for each stored order."""
    keys = Warehouse.from_folder(spark, data_dir).orders.select("o_orderkey")
    vocabulary = Vocabulary.from_folder(spark, data_dir)
    return with_text(keys, "new_text", ORDERS.key, *COMMENT_LENGTHS[ORDERS], vocabulary)


def generate_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored customer a category by deterministic weighted sampling of the noun list."""
    keys = Warehouse.from_folder(spark, data_dir).customer.select("c_custkey")
    nouns = Vocabulary.from_folder(spark, data_dir).entries("nouns")
    return with_category(keys, "category", "c_custkey", nouns)


def generate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight tables as chunked files, and return control totals read from the files."""
    generator = WarehouseGenerator.mirroring(spark, data_dir)
    paths_by_table = write_files(
        generator, new_work_folder(spark, "generated"), chunk_count=CHUNK_COUNT
    )
    return aggregate_each(
        {
            table.name: read_text(spark, *paths)
            for table, paths in paths_by_table.items()
        },
        "table_name",
        row_count=F.count("*"),
        key_sum=sum_or_zero(first_field().cast("decimal(28,0)")),
    )


def generate_refresh_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the orders inserted by 150 refresh sets, with line counts and total quantities."""
    generator = WarehouseGenerator.mirroring(spark, data_dir)
    orders = generate_insert_rows(
        generator, ORDERS, REFRESH_SETS, REFRESH_SEGMENTS, "line_count", "quantity"
    )
    sum_qty = F.col("quantity").cast("decimal(38,2)").alias("sum_qty")
    return orders.select(
        "set_no", "o_orderkey", "o_custkey", "o_orderdate", "line_count", sum_qty
    )


def generate_refresh_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the order keys deleted by 150 refresh sets, with their segments."""
    return deleted_keys(
        WarehouseGenerator.mirroring(spark, data_dir), REFRESH_SETS, REFRESH_SEGMENTS
    )


def generate_refresh_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three refresh sets as segmented files, and return the order keys read from the files."""
    generator = WarehouseGenerator.mirroring(spark, data_dir)
    folder = new_work_folder(spark, "refresh_sets")
    write_refresh_sets(
        generator, folder, WRITTEN_REFRESH_SETS, REFRESH_SEGMENTS, REFRESH_SEGMENTS
    )
    is_line = F.col("kind") == "line"
    change_type = F.when(is_line, "order").otherwise(F.col("kind"))
    return (
        read_set_keys(spark, folder)
        .groupBy("set_no", change_type.alias("kind"), "segment", "orderkey")
        .agg(F.sum(F.when(is_line, 1)).cast("int").alias("line_count"))
    )


def check_chunk_invariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that twelve different chunk counts all generate the same rows."""
    return check_invariance(
        WarehouseGenerator.mirroring(spark, data_dir),
        new_work_folder(spark, "differences"),
    )
