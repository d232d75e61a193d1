"""Reporting periods and calendar keys, based on the business date, not the till timestamp."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must start before it ends: {self.start} to {self.end}"
            )

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(date(year, month, 1), date(year + month // 12, month % 12 + 1, 1))

    def contains(self, date_col: str = "business_date") -> Column:
        return (F.col(date_col) >= self.start) & (F.col(date_col) < self.end)

    def touches(self, month: Column) -> Column:
        """Check whether the period overlaps ``month``, given as a :func:`month_key`."""
        last_day = self.end - timedelta(days=1)
        return month.between(
            self.start.year * 100 + self.start.month,
            last_day.year * 100 + last_day.month,
        )


def till_time(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; a plain literal would use the session time zone."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def month_label(date_col: Column | str = "business_date") -> Column:
    """Format the date as a ``yyyy-MM`` string."""
    return F.date_format(date_col, "yyyy-MM")


def month_key(date_col: Column | str = "business_date") -> Column:
    """Return the month as a ``yyyyMM`` integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: Column | str = "business_date") -> Column:
    """Return the date as a ``yyyyMMdd`` integer."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)
