"""Parse query requests: a business query, its parameters and the refresh sets visible to it."""

from __future__ import annotations

import inspect
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from orderhouse.plans.catalogue import QUERIES, validate_parameters
from orderhouse.plans.pricing import LAST_SHIP_DATE

# Each request triggers its own Spark jobs, so a larger table is assumed to be a mistake.
MAX_REQUESTS = 100_000
REQUIRED_COLUMNS = ("request_id", "session_no", "query_no", "after_set")

# Maps each query's parameters to request table columns. A tuple names one column per list element.
PARAMETER_COLUMNS: Mapping[int, Mapping[str, str | tuple[str, ...]]] = {
    1: {"days_back": "day"},
    2: {"size": "size", "metal": "type_text", "region": "region"},
    3: {"segment": "segment", "day": "day"},
    4: {"start": "day"},
    5: {"region": "region", "start": "day"},
    6: {"start": "day", "discount": "discount", "quantity": "quantity"},
    7: {"nation": "nation", "partner": "nation2"},
    8: {"nation": "nation", "region": "region", "part_type": "type_text"},
    9: {"colour": "colour"},
    10: {"start": "day"},
    11: {"nation": "nation"},
    12: {"modes": "modes", "start": "day"},
    13: {"first_word": "word1", "second_word": "word2"},
    14: {"start": "day"},
    15: {"start": "day"},
    16: {"other_than_brand": "brand", "other_than_type": "type_text", "sizes": "sizes"},
    17: {"brand": "brand", "container": "container"},
    18: {"quantity": "quantity"},
    19: {
        "brands": ("brand", "brand2", "brand3"),
        "quantities": ("quantity", "quantity2", "quantity3"),
    },
    20: {"colour": "colour", "start": "day", "nation": "nation"},
    21: {"nation": "nation"},
    22: {"codes": "codes"},
}


class Request(NamedTuple):
    """A query to run as of refresh set `after_set`, or before any refresh if that is None."""

    request_id: int
    session_no: int
    query_no: int
    after_set: int | None
    parameters: Mapping[str, Any]


def read_requests(table: DataFrame) -> list[Request]:
    """Parse a request table into a list sorted by ID. An `after_set` of 0 means no refresh sets.

    Rows with a null required column or an unknown query number are rejected here, before any query
    runs.
    """
    if (count := table.count()) > MAX_REQUESTS:
        raise ValueError(
            f"{count} requests are more than the {MAX_REQUESTS} of one replay"
        )
    requests = [_parse_request(row.asDict()) for row in table.collect()]
    return sorted(requests, key=lambda request: request.request_id)


def parse_query_parameters(query_no: int, row: Mapping[str, Any]) -> dict[str, Any]:
    """Extract and validate a query's parameters from a request row.

    Null values fall back to the query's defaults, and unused columns are ignored. Array values are
    deduplicated and sorted, with nulls dropped.
    """
    non_null_values = {
        column: value for column, value in row.items() if value is not None
    }
    parameters = {}
    for name, source in PARAMETER_COLUMNS.get(query_no, {}).items():
        if isinstance(source, tuple):
            defaults = inspect.signature(QUERIES[query_no]).parameters[name].default
            parameters[name] = [
                non_null_values.get(column, default)
                for column, default in zip(source, defaults)
            ]
        elif source in non_null_values:
            parameters[name] = _normalize_parameter(name, non_null_values[source])
    validate_parameters(query_no, parameters)
    return parameters


def _normalize_parameter(name: str, value: Any) -> Any:
    if name == "days_back":
        return (LAST_SHIP_DATE - value).days
    return sorted(set(value) - {None}) if isinstance(value, list) else value


def _parse_request(row: Mapping[str, Any]) -> Request:
    if missing := [name for name in REQUIRED_COLUMNS if row[name] is None]:
        raise ValueError(f"request {row['request_id']} has no {', '.join(missing)}")
    request_id, session_no, query_no, after_set = (
        row[name] for name in REQUIRED_COLUMNS
    )
    parameters = parse_query_parameters(query_no, row)
    return Request(request_id, session_no, query_no, after_set or None, parameters)
