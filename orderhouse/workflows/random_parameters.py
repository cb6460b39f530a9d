"""Sample random parameters for the business queries from their allowed ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from random import Random

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderhouse.functions.dates import add_months
from orderhouse.generation import standard_lists as lists
from orderhouse.generation.standard_values import NATION_COUNT
from orderhouse.operators.joins import equi_join_condition
from orderhouse.plans.catalogue import Parameters
from orderhouse.plans.sweeps import (
    FORECAST_DISCOUNTS,
    FORECAST_QUANTITIES,
    FORECAST_YEARS,
)
from orderhouse.warehouse import Warehouse

NATIONS_PER_SET = 8
COLOURS_PER_SET = 2


@dataclass(frozen=True)
class ParameterChoices:
    """The parameter values that differ between warehouses: (nation, region) pairs and colours."""

    places: tuple[tuple[str, str], ...] = tuple(lists.NATION_TO_REGION.items())
    colours: tuple[str, ...] = lists.COLOURS

    @classmethod
    def drawn_from(cls, wh: Warehouse, seed: int | str) -> ParameterChoices:
        """Sample enough (nation, region) pairs and colours from a warehouse for one parameter set.

        A colour is the first word of a part name, provided it contains only lowercase letters.
        """

        def sample_distinct(df: DataFrame, count: int) -> list[Row]:
            return (
                df.distinct().orderBy(F.xxhash64(F.lit(seed), *df.columns)).take(count)
            )

        nation_regions = wh.nation.join(
            wh.region, equi_join_condition(n_regionkey="r_regionkey")
        ).select("n_name", "r_name")
        colours = wh.part.select(
            F.regexp_extract("p_name", r"^(\p{Ll}+)( |$)", 1).alias("colour")
        )
        return cls(
            tuple(map(tuple, sample_distinct(nation_regions.dropna(), NATIONS_PER_SET)))
            or cls.places,
            tuple(
                row.colour
                for row in sample_distinct(
                    colours.filter("colour != ''"), COLOURS_PER_SET
                )
            )
            or cls.colours,
        )


def sample_parameters(rng: Random, choices: ParameterChoices) -> Parameters:
    """Return one random parameter set covering all 22 queries."""
    choose = rng.choice

    def sample_nation() -> str:
        return choose(choices.places)[0]

    def sample_region() -> str:
        return choose(choices.places)[1]

    def sample_brand() -> str:
        return f"Brand#{rng.randint(1, 5)}{rng.randint(1, 5)}"

    def sample_year_start() -> date:
        return date(choose(FORECAST_YEARS), 1, 1)

    def sample_month_start(
        num_months: int, first_month: date = date(1993, 1, 1)
    ) -> date:
        return add_months(first_month, rng.randrange(num_months))

    trading_nation = sample_nation()
    partner_nations = [
        name for name, _ in choices.places if name != trading_nation
    ] or [trading_nation]
    supplier_nation, supplier_region = choose(choices.places)
    return {
        1: {"days_back": rng.randint(60, 120)},
        2: {
            "size": rng.randint(1, 50),
            "metal": choose(lists.TYPES).split()[-1],
            "region": sample_region(),
        },
        3: {
            "segment": choose(lists.SEGMENTS),
            "day": date(1995, 3, rng.randint(1, 31)),
        },
        4: {"start": sample_month_start(58)},
        5: {"region": sample_region(), "start": sample_year_start()},
        6: {
            "start": sample_year_start(),
            "discount": choose(FORECAST_DISCOUNTS),
            "quantity": choose(FORECAST_QUANTITIES),
        },
        7: {"nation": trading_nation, "partner": choose(partner_nations)},
        8: {
            "nation": supplier_nation,
            "region": supplier_region,
            "part_type": choose(lists.TYPES),
        },
        9: {"colour": choose(choices.colours)},
        10: {"start": sample_month_start(24, date(1993, 2, 1))},
        11: {"nation": sample_nation()},
        12: {"modes": rng.sample(lists.MODES, 2), "start": sample_year_start()},
        13: {
            "first_word": choose(lists.REMARK_ADJECTIVES),
            "second_word": choose(lists.REMARK_NOUNS),
        },
        14: {"start": sample_month_start(60)},
        15: {"start": sample_month_start(58)},
        16: {
            "other_than_brand": sample_brand(),
            "other_than_type": choose(lists.TYPES).rsplit(" ", 1)[0],
            "sizes": rng.sample(range(1, 51), 8),
        },
        17: {"brand": sample_brand(), "container": choose(lists.CONTAINERS)},
        18: {"quantity": rng.randint(312, 315)},
        19: {
            "brands": [sample_brand(), sample_brand(), sample_brand()],
            "quantities": [
                rng.randint(1, 10),
                rng.randint(10, 20),
                rng.randint(20, 30),
            ],
        },
        20: {
            "colour": choose(choices.colours),
            "start": sample_year_start(),
            "nation": sample_nation(),
        },
        21: {"nation": sample_nation()},
        22: {"codes": [str(10 + key) for key in rng.sample(range(NATION_COUNT), 7)]},
    }
