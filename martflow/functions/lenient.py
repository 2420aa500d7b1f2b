"""Parse strings as timestamps and numbers. Invalid input returns null instead of raising."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_TIMESTAMP_PATTERN = (
    rf"\A *({_DATE_PATTERN}(?:{_TIME_PATTERN}|(?= *\z))){_TIMEZONE_PATTERN}? *\z"
)
_NUMBER_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def read_time(text: Column) -> Column:
    """Parse a full ISO date with an optional time. Any UTC offset is dropped, not applied."""
    return F.nullif(F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), F.lit("")).try_cast(
        "timestamp_ntz"
    )


def read_day(text: Column) -> Column:
    """Parse a timestamp and return its date."""
    return read_time(text).cast("date")


def read_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, fraction and exponent."""
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def read_integer(text: Column) -> Column:
    """Parse a number and round half away from zero. Return null on 32-bit overflow."""
    magnitude = F.abs(read_number(text))
    # Decimal rounding is exact. The magnitude checks guard the cast against extreme exponents.
    rounded = F.when(magnitude < 0.25, F.lit(0)).when(
        magnitude < 2**32, text.try_cast("decimal(10,0)")
    )
    return rounded.try_cast("int")


# Parsers keyed by the type names used in configuration.
PARSERS: dict[str, Callable[[Column], Column]] = {
    "text": lambda text: text,
    "time": read_time,
    "date": read_day,
    "integer": read_integer,
    "number": read_number,
}
