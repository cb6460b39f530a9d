"""Date range helpers that use literal bounds to allow Parquet predicate pushdown."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months(start: date, months: int) -> date:
    """Add `months` to a date, clamping to the last day of the resulting month."""
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return date(
        year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
    )


def date_literal(value: date) -> Column:
    """Return a date literal that is independent of any process's time zone."""
    return F.expr(f"DATE'{value.isoformat()}'")


def in_period(date_col: str, start: date, months: int) -> Column:
    """Check whether a date is in the half-open range [start, start + months)."""
    value = F.col(date_col)
    return (value >= date_literal(start)) & (
        value < date_literal(add_months(start, months))
    )


@dataclass(frozen=True)
class RollingPeriods:
    """`count` rolling periods of `months` months each, sliding by one month from `first`."""

    first: date
    count: int
    months: int = 3

    @property
    def extent(self) -> tuple[date, int]:
        """The start date and total number of months spanned by all periods."""
        return self.first.replace(day=1), self.count + self.months - 1

    def month_of(self, date_col: str) -> Column:
        """Return the zero-based month offset from `first`. Periods are indexed by start month."""
        return (
            12 * (F.year(date_col) - self.first.year)
            + F.month(date_col)
            - self.first.month
        )

    def holding(self, month_col: str) -> Column:
        """Return the indices of the periods containing a month, which must be within `extent`."""
        first_period = F.greatest(F.col(month_col) - (self.months - 1), F.lit(0))
        return F.sequence(first_period, F.least(month_col, F.lit(self.count - 1)))

    def start_of(self, period_col: str) -> Column:
        """Return the start date for a period index."""
        return F.add_months(date_literal(self.first.replace(day=1)), period_col)
