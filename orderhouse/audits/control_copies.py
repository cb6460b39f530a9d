"""Reconcile stored rows against control copies delivered as delimited text."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.fields import parse_strictly
from orderhouse.operators.joins import join_summary
from orderhouse.operators.sizing import materialize_for_join
from orderhouse.schema import Table
from orderhouse.sources import delimited
from orderhouse.sources.lines import ORIGIN_COLUMNS


def verify_copies(lines: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Classify each line as `unreadable`, `missing` from the table, `equal` or `different`.

    Fields are compared as strings in their export format. `differing` lists the mismatched
    columns.
    """
    raw_fields = {
        field: F.get("fields", index) for index, field in enumerate(table.fields)
    }
    key_exprs = {
        field.name: parse_strictly(text, field)
        for field, text in raw_fields.items()
        if field.name in table.key
    }
    mismatched_columns = (
        F.when(text != delimited.render_field(field.name), field.name)
        for field, text in raw_fields.items()
        if field.name not in table.key
    )
    differing = F.col("differing")
    verdict = (
        F.when(reduce(or_, (F.col(name).isNull() for name in key_exprs)), "unreadable")
        .when(F.col("is_stored").isNull(), "missing")
        .when(differing == "", "equal")
        .otherwise("different")
    )
    control_rows = delimited.with_fields(lines, table).withColumns(key_exprs)
    # There are usually few control rows, so semi-join first to avoid shuffling the full table.
    control_keys = materialize_for_join(
        control_rows.select(*key_exprs).distinct(), "copied_keys"
    )
    matched_rows = stored.join(control_keys, list(key_exprs), "left_semi")
    return (
        join_summary(
            control_rows,
            matched_rows.withColumn("is_stored", F.lit(True)),
            list(key_exprs),
            "left",
        )
        .withColumn("differing", F.concat_ws(",", *mismatched_columns))
        .select(*ORIGIN_COLUMNS, *key_exprs, verdict.alias("verdict"), differing)
        .withColumn("differing", F.when(F.col("verdict") == "different", differing))
    )
