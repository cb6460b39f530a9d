"""Save all rows that violate a constraint for later investigation."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.audits.columns import is_oversized_sql
from orderhouse.audits.foreign_keys import orphan_rows
from orderhouse.audits.primary_keys import repeated_keys
from orderhouse.operators.frames import union_all
from orderhouse.operators.membership import join_with_prefilter
from orderhouse.schema import FOREIGN_KEYS, TABLES, Table
from orderhouse.session import run_in_parallel
from orderhouse.storage.snapshots import Snapshot, SnapshotFolder
from orderhouse.warehouse import Warehouse

FINDINGS = "findings"


def offenders_name(table: Table) -> str:
    """Return the name under which an audit snapshot stores a table's invalid rows."""
    return f"{table.name}_offenders"


def save_violations(wh: Warehouse, folder: str) -> Snapshot:
    """Publish each table's invalid rows, once per violated rule, and the `findings` per key.

    No rows are removed, so an invalid parent still satisfies foreign key checks. A rerun replaces
    the previous snapshot.
    """
    wh, snapshots = wh.pinned(), SnapshotFolder(wh.spark, folder)
    duplicate_keys = repeated_keys(wh)
    violation_dfs = run_in_parallel(
        wh.spark, lambda t: union_all(_offenders(wh, t, duplicate_keys)), TABLES
    )
    stored = snapshots.write(dict(zip(map(offenders_name, TABLES), violation_dfs)))
    keys = union_all(
        _keys(stored[offenders_name(table)].read(wh.spark), table) for table in TABLES
    )
    findings = keys.groupBy(*keys.columns).agg(F.count("*").alias("row_count"))
    return snapshots.publish(
        stored | snapshots.write({FINDINGS: findings}), snapshots.latest()
    )


def _offenders(
    wh: Warehouse, table: Table, duplicate_keys: dict
) -> Iterator[DataFrame]:
    df, violations = wh[table], []
    for field in table.fields:
        if not field.nullable:
            violations.append(
                F.when(
                    F.col(field.name).isNull(), _violation_struct("null", field.name)
                )
            )
        violations.append(
            F.when(
                F.expr(is_oversized_sql(df, field)),
                _violation_struct("size", field.name),
            )
        )
    invalid_rows = df.filter(F.coalesce(*violations).isNotNull())
    yield invalid_rows.select("*", F.inline(F.array_compact(F.array(*violations))))
    if table in duplicate_keys:
        duplicates = join_with_prefilter(
            df, duplicate_keys[table], table.key, "left_semi", salted=True
        )
        yield duplicates.select(
            "*", F.inline(F.array(_violation_struct("repeated_key", "primary_key")))
        )
    for fk in (fk for fk in FOREIGN_KEYS if fk.child == table):
        violation = _violation_struct("orphan", fk.parent.name)
        yield orphan_rows(wh, fk).select("*", F.inline(F.array(violation)))


def _violation_struct(rule_name: str, subject: str) -> Column:
    return F.struct(
        F.lit(rule_name).alias("rule_name"), F.lit(subject).alias("subject")
    )


def _keys(violations: DataFrame, table: Table) -> DataFrame:
    key1, key2, *_ = *table.key, "NULL"
    key_exprs = f"bigint({key1}) AS key1", f"bigint({key2}) AS key2"
    return violations.selectExpr(
        f"'{table.name}' AS table_name", *key_exprs, "rule_name", "subject"
    )
