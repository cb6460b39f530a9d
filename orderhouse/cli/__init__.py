"""Command-line interface: `python -m orderhouse <command> ...`."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from orderhouse.cli.arguments import build_parser
from orderhouse.session import build_session
from orderhouse.warehouse import MissingTableError

USAGE_ERROR = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a check fails, 2 for invalid input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("orderhouse").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        return args.run(spark, args) or 0
    except (ValueError, FileExistsError, FileNotFoundError, MissingTableError) as error:
        print(f"orderhouse: {error}", file=sys.stderr)
        return USAGE_ERROR
