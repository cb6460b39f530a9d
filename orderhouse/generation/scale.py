"""Table sizes for a generated warehouse, and partitioning of its rows into chunks and tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import integer_divide
from orderhouse.functions.literals import complex_literal

SUPPLIERS_PER_SCALE_FACTOR = 10_000
MIN_UNITS_PER_TASK = 2_000
MAX_UNITS_PER_TASK = 1_000_000
MAX_PADDING_FRACTION = 0.05

# A tag, such as a chunk number, and its range of consecutive unit numbers.
Span = tuple[int, range]


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


@dataclass(frozen=True)
class Scale:
    """Warehouse size as a supplier count, from which the other table sizes are derived."""

    suppliers: int

    def __post_init__(self):
        if self.suppliers < 0:
            raise ValueError("a scale cannot be negative")

    @classmethod
    def of_factor(cls, factor: float | Decimal | str) -> Scale:
        """Create a scale from a scale factor. Factor 1 is 1.5 million orders, about 1 GB of text."""
        return cls(math.ceil(Decimal(str(factor)) * SUPPLIERS_PER_SCALE_FACTOR))

    @classmethod
    def holding(cls, order_count: int) -> Scale:
        """Return the smallest scale with at least `order_count` orders."""
        return cls(_ceil_div(order_count, cls(1).orders))

    @property
    def customers(self) -> int:
        return 15 * self.suppliers

    @property
    def parts(self) -> int:
        return 20 * self.suppliers

    @property
    def orders(self) -> int:
        return 150 * self.suppliers

    @property
    def clerks(self) -> int:
        return max(1000, self.suppliers // 10)

    @property
    def orders_per_refresh(self) -> int:
        return _ceil_div(self.orders, 1000)


def chunk_span(unit_count: int, chunk_count: int, chunk_no: int) -> range:
    """Return a chunk's unit numbers. Chunks are equal in size, except the last includes the remainder."""
    if not 1 <= chunk_no <= chunk_count:
        raise ValueError(f"chunk {chunk_no} is outside 1 to {chunk_count}")
    chunk_size = unit_count // chunk_count
    last_unit_no = unit_count if chunk_no == chunk_count else chunk_no * chunk_size
    return range((chunk_no - 1) * chunk_size + 1, last_unit_no + 1)


def generate_units(
    spark: SparkSession, spans: Sequence[Span], tag_col: str, apart: bool = True
) -> DataFrame:
    """Generate one row per `unit_no` in each span, with the span's tag in `tag_col`.

    A unit is the smallest item generated: a row, a part's partsupp rows or an order's line items.
    Long spans are split across partitions; if `apart` is set, no partition contains multiple spans.
    Spark knows the output is partitioned by `id`, so grouping by it does not require a shuffle.
    """
    cell_length = _cell_length([len(unit_range) for _, unit_range in spans])
    cells = [
        {"tag": tag, "start": start, "stop": unit_range.stop}
        for tag, unit_range in spans
        for start in unit_range[::cell_length]
    ]
    padded_count = len(cells) * cell_length
    max_useful_tasks = max(len(cells), _ceil_div(padded_count, MIN_UNITS_PER_TASK))
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(parallelism, max_useful_tasks),
        _ceil_div(padded_count, MAX_UNITS_PER_TASK),
    )
    if apart and cells:
        num_partitions = len(cells) * _ceil_div(num_partitions, len(cells))
    cell_lookup = complex_literal(
        cells, "array<struct<tag: int, start: bigint, stop: bigint>>"
    )
    cell = cell_lookup[integer_divide(F.col("id"), cell_length)]
    unit_no = cell["start"] + F.col("id") % cell_length
    return (
        spark.range(0, padded_count, numPartitions=num_partitions)
        .filter(unit_no < cell["stop"])
        .select("id", cell["tag"].alias(tag_col), unit_no.alias("unit_no"))
    )


def _cell_length(span_lengths: Sequence[int]) -> int:
    """Choose the length of the fixed-size cells that spans are split into, limiting padding."""
    length = max([1, *span_lengths])
    while length > MAX_UNITS_PER_TASK:
        if sum(
            -span_length % length for span_length in span_lengths
        ) <= MAX_PADDING_FRACTION * sum(span_lengths):
            break
        length = _ceil_div(length, 2)
    return length
