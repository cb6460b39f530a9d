"""Copy the warehouse to a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row, SparkSession

from orderhouse.operators.frames import create_literal_df
from orderhouse.plans.reports import row_counts
from orderhouse.schema import TABLES, Table
from orderhouse.storage.files import Folder
from orderhouse.storage.workspace import is_local_mode, new_work_folder
from orderhouse.warehouse import Warehouse

URL_SETTING = "spark.orderhouse.jdbc.url"
CREDENTIAL_SETTINGS = {
    "user": "spark.orderhouse.jdbc.user",
    "password": "spark.orderhouse.jdbc.password",
}
MAX_LOAD_ATTEMPTS = 3
TABLE_STATS_DDL = (
    "table_name string, row_count bigint, key_sum decimal(38,0), null_comments bigint"
)


@dataclass(frozen=True)
class JdbcTarget:
    """A target database. `options`, including credentials, are passed to Spark's JDBC source."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 5000

    @classmethod
    def from_session(cls, spark: SparkSession) -> JdbcTarget:
        """Build a target from the session config, falling back to an embedded database."""
        url = spark.conf.get(URL_SETTING, None)
        if url is None:
            return cls.embedded(spark)
        credentials = {
            name: spark.conf.get(key, None) for name, key in CREDENTIAL_SETTINGS.items()
        }
        return cls(
            url,
            {name: value for name, value in credentials.items() if value is not None},
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> JdbcTarget:
        """Build a target for a new embedded Derby database, accessible only from this process."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {URL_SETTING}"
            )
        derby_home = urlsplit(
            Folder(spark, new_work_folder(spark, "embedded")).make("")
        ).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{derby_home}derby.log"
        )
        return cls(f"jdbc:derby:{derby_home}warehouse;create=true")

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        reader = spark.read.format("jdbc").options(**self.options)
        return reader.options(url=self.url, query=statement).load()

    def replace(self, table: Table, df: DataFrame) -> None:
        """Truncate or create a table and insert `df`, using at most `connections` connections."""
        writer = df.write.format("jdbc").mode("overwrite").options(**self.options)
        writer.options(
            url=self.url,
            dbtable=table.name,
            truncate=True,
            batchsize=self.batch_size,
            numPartitions=self.connections,
        ).save()


def copy_warehouse(warehouse: Warehouse, target: JdbcTarget) -> DataFrame:
    """Overwrite all eight tables in the target database and return their post-load statistics.

    Missing tables are created without key constraints and with unbounded text columns, so dirty
    rows load intact. Child tables are truncated before their parents and loaded after them.
    """
    warehouse = warehouse.pinned()
    expected_counts = dict(row_counts(warehouse).collect())
    for table in reversed(TABLES):
        target.replace(table, warehouse[table].limit(0))
    table_stats = [
        (
            table.name,
            *_copy_table(warehouse[table], expected_counts[table.name], table, target),
        )
        for table in TABLES
    ]
    return create_literal_df(warehouse.spark, table_stats, TABLE_STATS_DDL)


def _copy_table(
    df: DataFrame, expected_count: int, table: Table, target: JdbcTarget
) -> Row:
    """Load a table, retrying on a row count mismatch, and return its statistics.

    If an executor is lost just after a task commits, Spark reruns the task and inserts duplicates.
    """
    for _ in range(MAX_LOAD_ATTEMPTS):
        target.replace(table, df)
        stats = _query_table_stats(df.sparkSession, table, target)
        if stats[0] == expected_count:
            return stats
    raise RuntimeError(
        f"the database holds {stats[0]} rows of {table.name}, not {expected_count}"
    )


def _query_table_stats(spark: SparkSession, table: Table, target: JdbcTarget) -> Row:
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        target.url
    ).quoteIdentifier
    statement = f"""
        SELECT COUNT(*) AS row_count,
               COALESCE(SUM(CAST({quote(table.columns[0])} AS DECIMAL(31, 0))), 0) AS key_sum,
               COUNT(CASE WHEN {quote(table.comment_column)} IS NULL THEN 1 END) AS null_comments
        FROM {table.name}
    """
    return target.query(spark, statement).first()
