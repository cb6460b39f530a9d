"""Arrow UDF helpers for text that bound Python worker memory, needed on top of the JVM heap."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderhouse.llm.arrays import split_text_batches

# Sending a batch to Python holds several copies, so Spark's 64 MB default is too large for text.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4000k"

Batches = Iterator[pa.RecordBatch]
BatchFunction = Callable[[pa.RecordBatch], Mapping[str, object]]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that a task's output batches must have."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    texts: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with small batches, releasing worker memory after each task."""

    def process_partition(batches: Batches) -> Batches:
        yield from function(batches)
        _release_memory()

    _set_default_batch_size(texts.sparkSession)
    return texts.mapInArrow(process_partition, schema)


def map_in_batches(
    spark: SparkSession,
    make_batch_fn: Callable[[], BatchFunction],
    ddl: str,
    *inputs: Column,
) -> dict[str, Column]:
    """Compute the `ddl` columns from `inputs` with an Arrow UDF, in batches bounded by `text` size.

    Each task calls `make_batch_fn` once to build the function to apply. Columns not in `inputs`
    stay in the JVM.
    """
    schema = arrow_schema(ddl)

    @F.arrow_udf(ddl)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            chunks = split_text_batches([pa.RecordBatch.from_struct_array(batch)])
            results = [
                pa.record_batch(batch_fn(chunk), schema=schema) for chunk in chunks
            ]
            yield pa.concat_batches(results).to_struct_array()
        del batch_fn
        _release_memory()

    _set_default_batch_size(spark)
    result = compute(F.struct(*inputs))
    return {name: result[name] for name in schema.names}


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size if unset. It is never restored, as evaluation is lazy."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def _release_memory() -> None:
    """Return unused memory to the OS. Spark reuses workers, whose allocators would retain it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
