"""Strict date parsing expressions that return null on invalid input, and inclusive date ranges."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    date_add,
    dayofmonth,
    lit,
    make_date,
    sequence,
    sin,
    when,
)

ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def iso_day(text: Column) -> Column:
    """Parse a string as a date, returning null unless it is exactly a valid yyyy-MM-dd date."""
    return when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def compact_day(number: Column) -> Column:
    """Parse an eight-digit yyyyMMdd integer as a date, returning null if it is invalid.

    Uses only arithmetic, which avoids the cost of building strings and of exceptions on invalid values.
    """
    year = when(number.between(10000101, 99991231), (number / 10000).cast("int"))
    month = (number % 10000 / 100).cast("int")
    day = (number % 100).cast("int")
    candidate = date_add(
        make_date(year, when(month.between(1, 12), month), lit(1)), day - 1
    )
    return when(dayofmonth(candidate) == day, candidate)


def encode_cyclical(name: str, position: Column, period: int) -> dict[str, Column]:
    """Encode a cyclical feature as ``<name>_sin`` and ``<name>_cos``, so values stay close across the wraparound."""
    angle = position * (2 * math.pi) / period
    return {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}


def parse_iso_date(text: str | None) -> date:
    """Parse a job's date argument, raising ``ValueError`` unless it is a valid yyyy-MM-dd date."""
    if not isinstance(text, str) or not re.fullmatch(ISO_DATE_PATTERN, text):
        raise ValueError(f"expected a day as yyyy-MM-dd, got {text!r}")
    return date.fromisoformat(text)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def parse(cls, first: str | None, last: str | None) -> DayRange:
        return cls(parse_iso_date(first), parse_iso_date(last))

    def holds(self, day: Column) -> Column:
        return day.between(self.first, self.last)

    def spans_compact(self, number: Column) -> Column:
        """Build a range predicate on raw yyyyMMdd integers that supports pushdown. Invalid dates may still match."""
        return number.between(int(f"{self.first:%Y%m%d}"), int(f"{self.last:%Y%m%d}"))

    def days(self) -> Column:
        return sequence(lit(self.first), lit(self.last))

    def touches(self, period: str) -> bool:
        """Return whether a year (yyyy), month (yyyy-MM) or day (yyyy-MM-dd) overlaps the range."""
        return self.first.isoformat()[: len(period)] <= period <= self.last.isoformat()
