"""Strict parsers for numbers and dates in string columns.

Each parser trims surrounding spaces and returns null for invalid input. Spark's built-in casts
are too lenient for feed validation: they accept signs, exponents, tabs and partial dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, NumericType

_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

# Two-digit years below the pivot map to the 2000s, the rest to the 1900s.
_CENTURY_PIVOT = "70"


@dataclass(frozen=True)
class DateFormat:
    """A date format, defined by a regex and a replacement that yields year-month-day."""

    name: str
    pattern: str
    year_month_day: str
    two_digit_year: bool = False

    def parse(self, text: Column) -> Column:
        """Parse a date. Return null unless the text fully matches and is a valid calendar date."""
        trimmed = F.trim(text)
        anchored_pattern = rf"^{self.pattern}\z"
        reordered = F.regexp_replace(trimmed, anchored_pattern, self.year_month_day)
        if self.two_digit_year:
            century = F.when(reordered < _CENTURY_PIVOT, "20").otherwise("19")
            reordered = F.concat(century, reordered)
        return F.when(trimmed.rlike(anchored_pattern), reordered.try_cast("date"))


LONG_YEAR = DateFormat(
    "long_year", "([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})", "$3-$1-$2"
)
SHORT_YEAR = DateFormat(
    "short_year", "([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", "$3-$1-$2", True
)
ISO = DateFormat("iso", "(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})", "$1-$2-$3")


def parse_date(text: Column, formats: Sequence[DateFormat] = (LONG_YEAR,)) -> Column:
    """Parse a date using the first of ``formats`` that succeeds."""
    return F.coalesce(*(date_format.parse(text) for date_format in formats))


def parse_number(text: Column, target_type: NumericType) -> Column:
    """Parse an unsigned decimal as ``target_type``, rounding half up. Return null on overflow."""
    trimmed = F.trim(text)
    number = (
        trimmed.try_cast(DecimalType(19, 0))
        if isinstance(target_type, IntegralType)
        else trimmed
    )
    return F.when(trimmed.rlike(_NUMBER_PATTERN), number.try_cast(target_type))


def parse_as(text: Column, target_type: DataType) -> Column:
    """Parse text as a number or a month/day/year date, depending on ``target_type``."""
    if isinstance(target_type, NumericType):
        return parse_number(text, target_type)
    if isinstance(target_type, DateType):
        return parse_date(text)
    raise TypeError(f"text cannot be parsed as {target_type.simpleString()}")


def is_unparseable(text: Column, parsed: Column) -> Column:
    """Return whether parsing failed. Null and blank inputs do not count as failures."""
    return text.isNotNull() & (F.trim(text) != "") & parsed.isNull()
