"""Shuffle-free generation of the eight tables as projections of unit numbers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.draws import state_at
from orderhouse.generation import orders, parties, products
from orderhouse.generation.recipe import GenerationConfig
from orderhouse.generation.scale import Scale, chunk_span, generate_units
from orderhouse.generation.vocabulary import Vocabulary
from orderhouse.schema import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    PARTSUPP,
    REGION,
    SUPPLIER,
    Table,
)
from orderhouse.warehouse import Warehouse

_TABLE_BUILDERS = {
    REGION: parties.make_regions,
    NATION: parties.make_nations,
    SUPPLIER: parties.make_suppliers,
    CUSTOMER: parties.make_customers,
    PART: products.make_parts,
    PARTSUPP: products.make_offers,
    ORDERS: orders.make_orders,
    LINEITEM: orders.make_lines,
}


class WarehouseGenerator:
    """Generates warehouse tables, either in full or in chunks whose union equals the full table.

    `vocabulary` defaults to the built-in lists. Codes are sampled uniformly, or by list weight if
    `weighted` is set. For `wide_keys`, see `GenerationConfig`.
    """

    def __init__(
        self,
        spark: SparkSession,
        scale: Scale,
        vocabulary: Vocabulary | None = None,
        weighted: bool = False,
        wide_keys: bool = False,
    ):
        self.spark = spark
        self.scale = scale
        self.vocabulary = vocabulary or Vocabulary.standard()
        self.recipe = GenerationConfig(scale, self.vocabulary, weighted, wide_keys)

    @classmethod
    def mirroring(cls, spark: SparkSession, data_dir: str) -> WarehouseGenerator:
        """Create a generator with a data folder's vocabulary and approximately its order count."""
        scale = Scale.holding(Warehouse.from_folder(spark, data_dir).orders.count())
        return cls(spark, scale, Vocabulary.from_folder(spark, data_dir))

    def warehouse(self) -> Warehouse:
        """Return a warehouse whose eight tables are generated each time a query reads them."""
        return Warehouse(self.spark, self.table)

    def table(self, table: Table) -> DataFrame:
        """Generate all rows of a table."""
        return self.chunk(table, 1, 1)

    def chunk(self, table: Table, chunk_count: int, chunk_no: int) -> DataFrame:
        """Generate one chunk of a table independently of the others."""
        return self.rows(table, self.units(table, chunk_count, [chunk_no])).select(
            *table.columns
        )

    def unit_count(self, table: Table) -> int:
        """Return a table's unit count. Partsupp has one unit per part, lineitem one per order."""
        return {
            REGION: len(self.vocabulary.entries("regions")),
            NATION: len(self.vocabulary.entries("nations")),
            SUPPLIER: self.scale.suppliers,
            CUSTOMER: self.scale.customers,
            PART: self.scale.parts,
            PARTSUPP: self.scale.parts,
            ORDERS: self.scale.orders,
            LINEITEM: self.scale.orders,
        }[table]

    def units(
        self, table: Table, chunk_count: int = 1, chunk_nos: Iterable[int] | None = None
    ) -> DataFrame:
        """Return `chunk_no` and `unit_no` for a table's units in the given chunks (all by default)."""
        if chunk_count < 1:
            raise ValueError("there must be at least one chunk")
        selected_chunks = range(1, chunk_count + 1) if chunk_nos is None else chunk_nos
        total_units = self.unit_count(table)
        spans = [
            (chunk_no, chunk_span(total_units, chunk_count, chunk_no))
            for chunk_no in selected_chunks
        ]
        return generate_units(self.spark, spans, "chunk_no")

    def rows(self, table: Table, units: DataFrame, *extra_cols: str) -> DataFrame:
        """Generate a table's rows for the given units, with the columns of `units` first.

        Partsupp rows also include `slot`. Order units may supply their own `orderkey`, and orders
        support `line_count` and `quantity` as `extra_cols`.
        """
        df = _TABLE_BUILDERS[table](
            units.withColumn("state", state_at(F.col("unit_no"))), self.recipe
        )
        slot_cols = ["slot"] if table == PARTSUPP else []
        return df.select(*units.columns, *slot_cols, *table.columns, *extra_cols)
