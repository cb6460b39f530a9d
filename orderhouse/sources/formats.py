"""Registry of the line-based output formats, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column

from orderhouse.schema import Table
from orderhouse.sources import delimited, insert_script

DELIMITED = "delimited"
WITHOUT_FINAL_PIPE = "delimited-without-final-pipe"
INSERT = "insert"
RENDERERS = {
    DELIMITED: delimited.render,
    WITHOUT_FINAL_PIPE: partial(delimited.render, final_pipe=False),
    INSERT: insert_script.render,
}


def get_renderer(file_format: str) -> Callable[[Table], Column]:
    """Return the function that serializes a table's rows as lines in the given format."""
    if file_format not in RENDERERS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {list(RENDERERS)}"
        )
    return RENDERERS[file_format]
