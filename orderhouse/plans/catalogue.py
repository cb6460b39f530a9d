"""Registry of the 22 business queries, with parameter validation against their signatures."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from orderhouse.plans import customers, fulfilment, pricing, suppliers, trade

# Parameter overrides, keyed by query number.
Parameters = Mapping[int, Mapping[str, Any]]

QUERIES: dict[int, Callable[..., DataFrame]] = {
    1: pricing.pricing_summary,
    2: suppliers.min_cost_supplier,
    3: fulfilment.shipping_priority,
    4: fulfilment.order_priority,
    5: trade.local_supplier_volume,
    6: pricing.forecast_revenue,
    7: trade.volume_shipping,
    8: trade.market_share,
    9: trade.product_profit,
    10: customers.returned_items,
    11: suppliers.important_stock,
    12: fulfilment.shipping_modes,
    13: customers.customer_distribution,
    14: pricing.promotion_effect,
    15: suppliers.top_supplier,
    16: suppliers.part_supplier_counts,
    17: pricing.small_quantity_revenue,
    18: customers.large_volume_customer,
    19: pricing.discounted_revenue,
    20: suppliers.part_promotion,
    21: fulfilment.waiting_suppliers,
    22: customers.sales_opportunity,
}

# Nation and region parameters for a warehouse generated from the built-in lists.
STANDARD_GEO_PARAMETERS: Parameters = {
    2: {"region": "EUROPE"},
    5: {"region": "ASIA"},
    7: {"nation": "FRANCE", "partner": "GERMANY"},
    8: {"nation": "BRAZIL", "region": "AMERICA"},
    11: {"nation": "GERMANY"},
    20: {"nation": "CANADA"},
    21: {"nation": "SAUDI ARABIA"},
}


def validate_parameters(query_no: int, parameters: Mapping[str, Any]) -> None:
    """Reject unknown parameters and type mismatches, such as a float in place of a Decimal."""
    _get_parameter_types(query_no)
    for name, value in parameters.items():
        expected_type = _get_parameter_type(query_no, name)
        if not _matches_type(value, expected_type):
            raise TypeError(
                f"query {query_no}: {name} must be {expected_type}, not {value!r}"
            )


def parse_parameter(query_no: int, name: str, text: str) -> Any:
    """Parse a parameter value from text. Dates use ISO format and lists are comma-separated."""
    return _parse(text, _get_parameter_type(query_no, name))


def _get_parameter_types(query_no: int) -> dict[str, Any]:
    if query_no not in QUERIES:
        raise ValueError(
            f"there is no query {query_no!r}; they run from 1 to {len(QUERIES)}"
        )
    hints = get_type_hints(QUERIES[query_no])
    return {name: hint for name, hint in hints.items() if name not in ("wh", "return")}


def _get_parameter_type(query_no: int, name: str) -> Any:
    types = _get_parameter_types(query_no)
    if name not in types:
        raise TypeError(
            f"query {query_no} has no parameter {name!r}; it takes {list(types)}"
        )
    return types[name]


def _matches_type(value: Any, expected_type: Any) -> bool:
    if get_origin(expected_type) is UnionType:
        return any(
            _matches_type(value, member_type) for member_type in get_args(expected_type)
        )
    if get_origin(expected_type) is Sequence:
        (element_type,) = get_args(expected_type)
        return isinstance(value, list | tuple) and all(
            _matches_type(item, element_type) for item in value
        )
    return type(value) is expected_type


def _parse(text: str, expected_type: Any) -> Any:
    if get_origin(expected_type) is UnionType:
        return _parse(text, get_args(expected_type)[0])
    if get_origin(expected_type) is Sequence:
        return [_parse(item, *get_args(expected_type)) for item in text.split(",")]
    return date.fromisoformat(text) if expected_type is date else expected_type(text)
