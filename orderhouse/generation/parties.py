"""Generation of the region, nation, supplier and customer tables."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import from_cents
from orderhouse.functions.draws import MODULUS
from orderhouse.functions.literals import complex_literal
from orderhouse.generation.recipe import (
    GenerationConfig,
    draw,
    numbered_name,
    state_before_unit,
)
from orderhouse.generation.standard_values import ADDRESS_ALPHABET, NATION_COUNT
from orderhouse.schema import CUSTOMER, NATION, REGION, SUPPLIER, Table

PHONE_GROUP_RANGES = ((100, 999), (100, 999), (1000, 9999))
BALANCE_RANGE_CENTS = (-99_999, 999_999)


def make_regions(units: DataFrame, recipe: GenerationConfig) -> DataFrame:
    """Generate one region per vocabulary entry, with zero-based keys."""
    key = F.col("unit_no") - 1
    names = [name for name, _ in recipe.vocabulary.entries("regions")]
    columns = {
        "r_regionkey": key,
        "r_name": complex_literal(names, "array<string>")[key],
    }
    return recipe.with_comment(units.withColumns(columns), REGION)


def make_nations(units: DataFrame, recipe: GenerationConfig) -> DataFrame:
    """Generate one nation per vocabulary entry. Entry weights are delta-encoded region keys."""
    key = F.col("unit_no") - 1
    nations = recipe.vocabulary.entries("nations")
    region_keys = list(accumulate(delta for _, delta in nations))
    columns = {
        "n_nationkey": key,
        "n_name": complex_literal([name for name, _ in nations], "array<string>")[key],
        "n_regionkey": complex_literal(region_keys, "array<bigint>")[key],
    }
    return recipe.with_comment(units.withColumns(columns), NATION)


def make_suppliers(units: DataFrame, recipe: GenerationConfig) -> DataFrame:
    """Generate suppliers, overlaying a customer review on about 0.1% of the comments."""
    comment = F.col("s_comment")
    review_prefix = "Customer "
    review_kind = F.when(draw("review_kind", 0, 100) < 50, "Complaints").otherwise(
        "Recommends"
    )
    max_offset = F.length(comment) - len(review_prefix) - F.length(review_kind)
    positions = [
        F.pmod(F.hash("unit_no", F.lit(salt)), max_offset + 1) + 1 for salt in range(2)
    ]
    comment_with_prefix = F.overlay(comment, F.lit(review_prefix), F.least(*positions))
    review_comment = F.overlay(
        comment_with_prefix, review_kind, F.greatest(*positions) + len(review_prefix)
    )
    is_reviewed = draw("is_reviewed", 1, 10_000) <= 10
    suppliers = recipe.with_comment(_with_party_columns(units, SUPPLIER, "s"), SUPPLIER)
    return suppliers.withColumn(
        "s_comment", F.when(is_reviewed, review_comment).otherwise(comment)
    )


def make_customers(units: DataFrame, recipe: GenerationConfig) -> DataFrame:
    """Generate customers and assign each a market segment."""
    segment = recipe.code("c_mktsegment")
    customers = _with_party_columns(units, CUSTOMER, "c").withColumn(
        "c_mktsegment", segment
    )
    return recipe.with_comment(customers, CUSTOMER)


def _with_party_columns(units: DataFrame, table: Table, prefix: str) -> DataFrame:
    """Add the columns common to suppliers and customers."""
    unit_no = F.col("unit_no")
    nation_key = draw(f"{prefix}_nationkey", 0, NATION_COUNT - 1)
    digit_groups = (
        draw(f"{prefix}_phone", low, high, "phone_state", ahead)
        for ahead, (low, high) in enumerate(PHONE_GROUP_RANGES, start=1)
    )
    states = {
        "phone_state": state_before_unit(len(PHONE_GROUP_RANGES)),
        "address_state": state_before_unit(9),
    }
    return units.withColumns(states).withColumns(
        {
            table.key[0]: unit_no,
            f"{prefix}_name": numbered_name(table.name.capitalize(), unit_no),
            f"{prefix}_address": _address(f"{prefix}_address"),
            f"{prefix}_nationkey": nation_key,
            f"{prefix}_phone": F.concat_ws("-", 10 + nation_key, *digit_groups),
            f"{prefix}_acctbal": from_cents(
                draw(f"{prefix}_acctbal", *BALANCE_RANGE_CENTS)
            ),
        }
    )


def _address(stream: str) -> Column:
    """Generate an address from nine draws: one for its length and eight of five characters each."""
    shifts = complex_literal([0, 6, 12, 18, 24], "array<int>")
    alphabet = complex_literal(list(ADDRESS_ALPHABET), "array<string>")

    def decode_chars(value: Column) -> Column:
        return F.transform(
            shifts,
            lambda shift: alphabet[
                F.call_function("shiftright", -value, shift).bitwiseAND(63)
            ],
        )

    random_values = F.array(
        *(draw(stream, 0, MODULUS, "address_state", n) for n in range(2, 10))
    )
    chars = F.concat_ws("", F.flatten(F.transform(random_values, decode_chars)))
    return F.left(chars, draw(stream, 10, 40, "address_state", 1))
