"""Refresh sets for a generated warehouse. Each set inserts and deletes 0.1% of the orders."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import integer_divide
from orderhouse.generation.orders import order_key
from orderhouse.generation.scale import generate_units
from orderhouse.generation.tables import WarehouseGenerator
from orderhouse.schema import LINEITEM, ORDERS, Table
from orderhouse.sources.formats import DELIMITED
from orderhouse.sources.refresh_files import delete_segment, insert_segment, write_sets

# Number of gaps in the sparse order keys. Once a gap's orders are all deleted, sets use the next gap.
KEY_GAP_COUNT = 3


def generate_insert_rows(
    generator: WarehouseGenerator,
    table: Table,
    set_nos: Iterable[int],
    segments: int = 1,
    *extra_cols: str,
) -> DataFrame:
    """Generate the orders or line items inserted by the given sets, with `set_no` and `segment`.

    Rows continue the warehouse's order sequence, using keys from the gaps next to the keys that
    the set deletes. A set's rows are the same whether it is generated alone or with others.
    """
    units = _changed_orders(generator, set_nos, insert_segment, segments, gaps_ahead=1)
    offset_units = units.withColumn(
        "unit_no", generator.scale.orders + F.col("unit_no")
    )
    df = generator.rows(table, offset_units, *extra_cols)
    return df.select("set_no", "segment", *table.columns, *extra_cols)


def deleted_keys(
    generator: WarehouseGenerator, set_nos: Iterable[int], segments: int = 1
) -> DataFrame:
    """Return the order keys deleted by the given sets: the lowest not deleted by earlier sets."""
    units = _changed_orders(generator, set_nos, delete_segment, segments, gaps_ahead=0)
    return units.select("set_no", "segment", "orderkey")


def write_refresh_sets(
    generator: WarehouseGenerator,
    output_dir: str,
    set_nos: Iterable[int],
    insert_segments: int = 1,
    delete_segments: int = 1,
    file_format: str = DELIMITED,
) -> None:
    """Write the given refresh sets as segmented files. Each set is written atomically."""
    set_nos = list(set_nos)
    changes = {
        "order": generate_insert_rows(generator, ORDERS, set_nos, insert_segments),
        "line": generate_insert_rows(generator, LINEITEM, set_nos, insert_segments),
        "delete": deleted_keys(generator, set_nos, delete_segments),
    }
    write_sets(changes, output_dir, file_format, gather=False)


def _changed_orders(
    generator: WarehouseGenerator,
    set_nos: Iterable[int],
    assign_segment: Callable[[Column, Column, int], Column],
    segments: int,
    gaps_ahead: int,
) -> DataFrame:
    set_size = generator.scale.orders_per_refresh
    order_count = max(1, generator.scale.orders)
    spans = [
        (set_no, range((set_no - 1) * set_size + 1, set_no * set_size + 1))
        for set_no in sorted(set(set_nos))
    ]
    if not all(
        set_no >= 1 and set_no * set_size <= KEY_GAP_COUNT * order_count
        for set_no, _ in spans
    ):
        raise ValueError(
            f"set numbers run from 1 to {KEY_GAP_COUNT * order_count // max(1, set_size)}"
        )
    unit_no = F.col("unit_no")
    gap = integer_divide(unit_no - 1, order_count) + gaps_ahead
    return generate_units(generator.spark, spans, "set_no", apart=False).withColumns(
        {
            "segment": assign_segment(
                (unit_no - 1) % max(1, set_size), F.lit(set_size), segments
            ),
            "orderkey": order_key((unit_no - 1) % order_count + 1, gap),
        }
    )
