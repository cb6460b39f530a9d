"""Find orphaned child rows and unreferenced parent rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.audits.primary_keys import KEY_COLUMNS, normalized_key_exprs
from orderhouse.functions.arithmetic import sum_or_zero
from orderhouse.functions.literals import complex_literal
from orderhouse.operators.frames import create_literal_df
from orderhouse.operators.joins import equi_join_condition
from orderhouse.operators.membership import join_with_prefilter
from orderhouse.schema import CUSTOMER, FOREIGN_KEYS, ORDERS, PART, SUPPLIER, ForeignKey
from orderhouse.storage.workspace import stage
from orderhouse.warehouse import Warehouse

# Parent tables whose rows are expected to be referenced, unlike nation or partsupp.
ENTITY_TABLES = (CUSTOMER, ORDERS, PART, SUPPLIER)


def parent_join_condition(fk: ForeignKey) -> list[Column]:
    """Return the join condition between a child table and its parent."""
    return equi_join_condition(**dict(zip(fk.columns, fk.parent.key)))


def orphan_rows(wh: Warehouse, fk: ForeignKey) -> DataFrame:
    """Return child rows that reference a missing parent, ignoring null foreign keys."""
    children = wh[fk.child].dropna(subset=fk.columns)
    child_keys = children.groupBy(*fk.columns).count()
    missing_keys = stage(
        child_keys.join(wh[fk.parent], parent_join_condition(fk), "left_anti"),
        "missing_keys",
    )
    return join_with_prefilter(
        children, missing_keys, fk.columns, "left_semi", salted=True
    )


def audit_foreign_keys(wh: Warehouse) -> DataFrame:
    """Count child rows, rows with a null key and non-null orphans for each foreign key."""
    child_count = F.col("children")
    has_null = _has_null_key()
    is_orphan = (child_count > 0) & (F.col("parents") == 0) & ~has_null
    return _aggregate_per_foreign_key(
        wh,
        FOREIGN_KEYS,
        F.sum(child_count).alias("child_rows"),
        sum_or_zero(F.when(has_null, child_count)).alias("null_rows"),
        sum_or_zero(F.when(is_orphan, child_count)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def audit_unreferenced_parents(wh: Warehouse) -> DataFrame:
    """Count unreferenced parent rows for each foreign key.

    `unreferenced` follows SQL NOT EXISTS semantics. `surely_unreferenced` follows NOT IN semantics:
    it is zero if any child has a null key, since that child could refer to any parent.
    """
    unreferenced = sum_or_zero(F.when(F.col("children") == 0, F.col("parents")))
    counts = _aggregate_per_foreign_key(
        wh,
        [fk for fk in FOREIGN_KEYS if fk.parent in ENTITY_TABLES],
        F.sum("parents").alias("parent_rows"),
        unreferenced.alias("unreferenced"),
        F.when(F.bool_or(_has_null_key()), 0)
        .otherwise(unreferenced)
        .alias("surely_unreferenced"),
    )
    return counts.select("parent_table", "child_table", *counts.columns[2:])


def _has_null_key() -> Column:
    return F.col(KEY_COLUMNS[0]).isNull() | F.col(KEY_COLUMNS[1]).isNull()


def _aggregate_per_foreign_key(
    wh: Warehouse, foreign_keys: Sequence[ForeignKey], *aggregates: Column
) -> DataFrame:
    """Count `children` and `parents` per key value, then apply `aggregates` per foreign key.

    The counts come from one groupBy over both sides of all foreign keys. Using map-side partial
    aggregation instead of a join avoids skew from hot keys. A placeholder row of zeros keeps
    foreign keys with no data in the output.
    """
    placeholder_rows = [(fk_index, 0, 0, 0, 0) for fk_index in range(len(foreign_keys))]
    schema = "link_no int, key_1 bigint, key_2 bigint, children bigint, parents bigint"
    key_counts = create_literal_df(wh.spark, placeholder_rows, schema)
    for fk_index, fk in enumerate(foreign_keys):
        child_key = normalized_key_exprs(fk.columns)
        parent_key = normalized_key_exprs(fk.parent.key)
        children = _child_rows(wh, fk).selectExpr(
            str(fk_index), *child_key, "children", "0"
        )
        parents = wh[fk.parent].selectExpr(str(fk_index), *parent_key, "0", "1")
        key_counts = key_counts.union(children).union(parents)
    names = [
        {"child_table": fk.child.name, "parent_table": fk.parent.name}
        for fk in foreign_keys
    ]
    tables = complex_literal(
        names, "array<struct<child_table: string, parent_table: string>>"
    )
    counts = (
        key_counts.groupBy("link_no", *KEY_COLUMNS)
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
        .groupBy("link_no")
        .agg(*aggregates)
    )
    labeled_counts = counts.withColumn("tables", tables[F.col("link_no")])
    return labeled_counts.select("tables.*", *counts.columns[1:])


def _child_rows(wh: Warehouse, fk: ForeignKey) -> DataFrame:
    """Return the child side of a foreign key with a `children` count column.

    A composite key is aggregated once, and Spark reuses those counts for the keys it implies.
    """
    for other_fk in FOREIGN_KEYS:
        if len(other_fk.columns) > 1 and set(fk.columns) <= set(other_fk.columns):
            return (
                wh[fk.child]
                .groupBy(*other_fk.columns)
                .agg(F.count("*").alias("children"))
            )
    return wh[fk.child].withColumn("children", F.lit(1))
