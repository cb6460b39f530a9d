"""Equality and tolerance rules for comparing answer set cells.

| Class        | Compared as             | Tolerated difference        |
| ------------ | ----------------------- | --------------------------- |
| `str`        | text                    | none                        |
| `cnt`, `int` | exact numbers           | none                        |
| `num`        | numbers, to the cent    | none                        |
| `sum`        | numbers, to the cent    | 100                         |
| `rat`        | numbers, to the cent    | 1                           |
| `avg`        | numbers, to the cent    | 1% of the expected value    |

Non-numeric cells are compared as text regardless of class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.operators.frames import create_literal_df
from orderhouse.sources.answer_sets import is_number

EXACT_CLASSES = ("cnt", "int")
ROUNDED_CLASSES = ("num", "sum", "rat", "avg")
KNOWN_CLASSES = ("str", *EXACT_CLASSES, *ROUNDED_CLASSES)
CLASSES_DDL = "query_no int, col_no int, class string"

# The comparison class of each result column in the 22 business queries.
STANDARD_CLASSES = {
    1: "str str sum sum sum sum avg avg avg cnt",
    2: "num str str int str str str str",
    3: "int sum str int",
    4: "str cnt",
    5: "str sum",
    6: "sum",
    7: "str str int sum",
    8: "int rat",
    9: "str int sum",
    10: "int str sum num str str str str",
    11: "int sum",
    12: "str cnt cnt",
    13: "cnt cnt",
    14: "rat",
    15: "int str str str sum",
    16: "str str int cnt",
    17: "avg",
    18: "str int int str num sum",
    19: "sum",
    20: "str str",
    21: "str cnt",
    22: "str cnt sum",
}


def standard_classes(spark: SparkSession) -> DataFrame:
    """Return the built-in comparison `class` for each `query_no` and `col_no`."""
    classes = (
        (query_no, col_no, name)
        for query_no, names in STANDARD_CLASSES.items()
        for col_no, name in enumerate(names.split(), start=1)
    )
    return create_literal_df(spark, classes, CLASSES_DDL)


def classes_from_lists(named_lists: DataFrame) -> DataFrame:
    """Extract the `class` for each `query_no` and `col_no` from the `classes_<query_no>` lists."""
    query_no = F.regexp_extract("list_name", r"\Aclasses_([1-9][0-9]*)\z", 1).try_cast(
        "int"
    )
    classes = named_lists.select(query_no, "pos", "token").toDF(
        "query_no", "col_no", "class"
    )
    return classes.filter(F.col("query_no").isNotNull())


def comparable_number(cell: Column, cell_class: Column) -> Column:
    """Normalize a numeric cell to a canonical string for comparison; return null for text."""
    digits = F.ltrim(cell, F.lit(" -"))
    with_decimal_point = F.concat(
        digits, F.when(digits.contains("."), "").otherwise(".")
    )
    magnitude = F.btrim(with_decimal_point, F.lit("0"))
    sign = F.when(cell.contains("-") & (magnitude != "."), "-0").otherwise("0")
    exact = F.concat(sign, magnitude, F.lit("0"))
    rounded = cell.try_cast("decimal(21,2)").cast("string")
    number = F.when(cell_class.isin(*EXACT_CLASSES), exact).otherwise(rounded)
    return F.when((cell_class != "str") & is_number(cell), number)


def is_within_tolerance(
    cell_class: Column, expected: Column, difference: Column
) -> Column:
    """Check whether the absolute `difference` from `expected` is within the class's tolerance."""
    return (
        ((cell_class == "sum") & (difference <= 100))
        | ((cell_class == "rat") & (difference <= 1))
        | ((cell_class == "avg") & (100 * difference <= F.abs(expected)))
    )
