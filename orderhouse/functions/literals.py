"""Literals for complex types such as arrays and maps."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def complex_literal(value: object, ddl: str) -> Column:
    """Convert a list or dictionary to a single literal of type `ddl`.

    The value is passed to Spark as one JSON string, which the optimizer constant-folds. `F.lit`
    would require one JVM call and one plan node per element.
    """
    return F.from_json(F.lit(json.dumps(value, default=str)), ddl, {"mode": "FAILFAST"})
