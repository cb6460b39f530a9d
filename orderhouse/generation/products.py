"""Generation of the part and partsupp tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import from_cents, integer_divide
from orderhouse.functions.draws import advance_state
from orderhouse.functions.literals import complex_literal
from orderhouse.generation.recipe import GenerationConfig, draw, state_before_unit
from orderhouse.generation.scale import Scale
from orderhouse.generation.standard_values import (
    COLOUR_COUNT,
    COLOURS_PER_NAME,
    OFFERS_PER_PART,
)
from orderhouse.schema import PART, PARTSUPP


def retail_price_cents(part_key_col: str) -> Column:
    """Derive a part's price in cents from its key, so line items can be priced without a join."""
    return F.expr(
        f"90000 + {part_key_col} div 10 % 20001 + 100 * ({part_key_col} % 1000)"
    )


def supplier_in_slot(part_key: Column, slot: Column, scale: Scale) -> Column:
    """Return the supplier key for a part's slot. The stride is about a quarter of the supplier count."""
    supplier_count = max(1, scale.suppliers)
    stride = supplier_count // OFFERS_PER_PART + integer_divide(
        part_key - 1, supplier_count
    )
    return (part_key + slot * stride) % supplier_count + 1


def make_parts(units: DataFrame, recipe: GenerationConfig) -> DataFrame:
    """Generate parts, each with a name of five distinct colours and one of its manufacturer's brands."""
    colours = complex_literal(
        recipe.vocabulary.tokens("colours", COLOUR_COUNT), "array<string>"
    )
    positions = range(1, COLOURS_PER_NAME + 1)
    swaps = {
        f"swap_{n}": draw("p_name", n, COLOUR_COUNT, "name_state", ahead=n)
        for n in positions
    }
    colour_indices = F.array(*map(_shuffled_colour_index, positions))
    manufacturer = draw("p_mfgr", 1, 5)
    columns = {
        "p_partkey": F.col("unit_no"),
        "p_name": F.concat_ws(
            " ", F.transform(colour_indices, lambda index: colours[index - 1])
        ),
        "p_mfgr": F.concat(F.lit("Manufacturer#"), manufacturer),
        "p_brand": F.concat(F.lit("Brand#"), 10 * manufacturer + draw("p_brand", 1, 5)),
        "p_type": recipe.code("p_type"),
        "p_size": draw("p_size", 1, 50).cast("int"),
        "p_container": recipe.code("p_container"),
        "p_retailprice": from_cents(retail_price_cents("unit_no")),
    }
    units_with_swaps = units.withColumn(
        "name_state", state_before_unit(COLOUR_COUNT)
    ).withColumns(swaps)
    return recipe.with_comment(units_with_swaps.withColumns(columns), PART)


def make_offers(units: DataFrame, recipe: GenerationConfig) -> DataFrame:
    """Generate one partsupp row per part and supplier `slot`."""
    slot = F.col("slot")
    part_slots = (
        units.withColumn("before_offers", state_before_unit(OFFERS_PER_PART))
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(OFFERS_PER_PART - 1))))
        .withColumn("state", advance_state("before_offers", slot + 1, OFFERS_PER_PART))
    )
    columns = {
        "ps_partkey": F.col("unit_no"),
        "ps_suppkey": supplier_in_slot(F.col("unit_no"), slot, recipe.scale),
        "ps_availqty": draw("ps_availqty", 1, 9999).cast("int"),
        "ps_supplycost": from_cents(draw("ps_supplycost", 100, 100_000)),
    }
    return recipe.with_comment(part_slots.withColumns(columns), PARTSUPP, "slot")


def _shuffled_colour_index(place: int) -> Column:
    """Find the colour index a Fisher-Yates shuffle moves to position `place` by undoing earlier swaps."""
    source_index = F.col(f"swap_{place}")
    for prev_position in reversed(range(1, place)):
        source_index = F.coalesce(
            F.nullif(source_index, f"swap_{prev_position}"), F.lit(prev_position)
        )
    return source_index
