"""Schemas of the eight warehouse tables: columns, primary keys and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

BIGINT = "bigint"
INT = "int"
DECIMAL = "decimal(15,2)"
DATE = "date"
TEXT = "string"


@dataclass(frozen=True)
class Field:
    """A column definition. `length` and `nullable` are checked by the audits, not by storage."""

    name: str
    type: str
    length: int | None = None
    nullable: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition, with its fields in file order.

    `grows` is true if the row count depends on the scale factor.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    grows: bool = True

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.type == TEXT]

    @property
    def comment_column(self) -> str:
        return self.fields[-1].name

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


@dataclass(frozen=True)
class ForeignKey:
    """Columns of `child` that reference the primary key of `parent`.

    An `implied` key follows transitively from two others, so it is audited but need not be
    enforced.
    """

    child: Table
    columns: tuple[str, ...]
    parent: Table
    implied: bool = False


REGION = Table(
    "region",
    key=("r_regionkey",),
    fields=(
        Field("r_regionkey", BIGINT),
        Field("r_name", TEXT, 25),
        Field("r_comment", TEXT, 152, nullable=True),
    ),
    grows=False,
)
NATION = Table(
    "nation",
    key=("n_nationkey",),
    fields=(
        Field("n_nationkey", BIGINT),
        Field("n_name", TEXT, 25),
        Field("n_regionkey", BIGINT),
        Field("n_comment", TEXT, 152, nullable=True),
    ),
    grows=False,
)
SUPPLIER = Table(
    "supplier",
    key=("s_suppkey",),
    fields=(
        Field("s_suppkey", BIGINT),
        Field("s_name", TEXT, 25),
        Field("s_address", TEXT, 40),
        Field("s_nationkey", BIGINT),
        Field("s_phone", TEXT, 15),
        Field("s_acctbal", DECIMAL),
        Field("s_comment", TEXT, 101),
    ),
)
PART = Table(
    "part",
    key=("p_partkey",),
    fields=(
        Field("p_partkey", BIGINT),
        Field("p_name", TEXT, 55),
        Field("p_mfgr", TEXT, 25),
        Field("p_brand", TEXT, 10),
        Field("p_type", TEXT, 25),
        Field("p_size", INT),
        Field("p_container", TEXT, 10),
        Field("p_retailprice", DECIMAL),
        Field("p_comment", TEXT, 23),
    ),
)
PARTSUPP = Table(
    "partsupp",
    key=("ps_partkey", "ps_suppkey"),
    fields=(
        Field("ps_partkey", BIGINT),
        Field("ps_suppkey", BIGINT),
        Field("ps_availqty", INT),
        Field("ps_supplycost", DECIMAL),
        Field("ps_comment", TEXT, 199),
    ),
)
CUSTOMER = Table(
    "customer",
    key=("c_custkey",),
    fields=(
        Field("c_custkey", BIGINT),
        Field("c_name", TEXT, 25),
        Field("c_address", TEXT, 40),
        Field("c_nationkey", BIGINT),
        Field("c_phone", TEXT, 15),
        Field("c_acctbal", DECIMAL),
        Field("c_mktsegment", TEXT, 10),
        Field("c_comment", TEXT, 117),
    ),
)
ORDERS = Table(
    "orders",
    key=("o_orderkey",),
    fields=(
        Field("o_orderkey", BIGINT),
        Field("o_custkey", BIGINT),
        Field("o_orderstatus", TEXT, 1),
        Field("o_totalprice", DECIMAL),
        Field("o_orderdate", DATE),
        Field("o_orderpriority", TEXT, 15),
        Field("o_clerk", TEXT, 15),
        Field("o_shippriority", INT),
        Field("o_comment", TEXT, 79),
    ),
)
LINEITEM = Table(
    "lineitem",
    key=("l_orderkey", "l_linenumber"),
    fields=(
        Field("l_orderkey", BIGINT),
        Field("l_partkey", BIGINT),
        Field("l_suppkey", BIGINT),
        Field("l_linenumber", INT),
        Field("l_quantity", DECIMAL),
        Field("l_extendedprice", DECIMAL),
        Field("l_discount", DECIMAL),
        Field("l_tax", DECIMAL),
        Field("l_returnflag", TEXT, 1),
        Field("l_linestatus", TEXT, 1),
        Field("l_shipdate", DATE),
        Field("l_commitdate", DATE),
        Field("l_receiptdate", DATE),
        Field("l_shipinstruct", TEXT, 25),
        Field("l_shipmode", TEXT, 10),
        Field("l_comment", TEXT, 44),
    ),
)

# Listed in load order: parent tables before their children.
TABLES = (REGION, NATION, SUPPLIER, PART, PARTSUPP, CUSTOMER, ORDERS, LINEITEM)

# Optional year partitioning per table, as (partition column, source date column).
YEAR_PARTITIONS = {
    ORDERS: ("o_orderyear", "o_orderdate"),
    LINEITEM: ("l_shipyear", "l_shipdate"),
}

FOREIGN_KEYS = (
    ForeignKey(NATION, ("n_regionkey",), REGION),
    ForeignKey(SUPPLIER, ("s_nationkey",), NATION),
    ForeignKey(CUSTOMER, ("c_nationkey",), NATION),
    ForeignKey(PARTSUPP, ("ps_partkey",), PART),
    ForeignKey(PARTSUPP, ("ps_suppkey",), SUPPLIER),
    ForeignKey(ORDERS, ("o_custkey",), CUSTOMER),
    ForeignKey(LINEITEM, ("l_orderkey",), ORDERS),
    ForeignKey(LINEITEM, ("l_partkey", "l_suppkey"), PARTSUPP),
    ForeignKey(LINEITEM, ("l_partkey",), PART, implied=True),
    ForeignKey(LINEITEM, ("l_suppkey",), SUPPLIER, implied=True),
)


def table_named(name: str) -> Table:
    """Look up a table definition by name."""
    for table in TABLES:
        if table.name == name:
            return table
    raise ValueError(
        f"unknown table {name!r}; choose from {[table.name for table in TABLES]}"
    )
