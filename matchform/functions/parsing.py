"""Parse raw strings into numbers and timestamps, returning null for malformed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. Spark's own casts also accept values such as `2d`, `0x1p3` and `Infinity`.
_DECIMAL = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+\s*+\z"
_DAY_FIRST_DATE = r"\A\s*+\d\d?/\d\d?/(?:[12]\d)?\d\d\s*+\z"
_CLOCK_TIME = r"\A\s*+(?:[01]?\d|2[0-3]):[0-5]\d\s*+\z"

# Two-digit years at or above the pivot map to the 1900s, the rest to the 2000s.
_CENTURY_PIVOT = 69
# Years that fit entirely in the nanosecond timestamp range, so kickoffs can be exported safely.
_FIRST_YEAR, _LAST_YEAR = 1678, 2261


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def decimal_number(text: Column) -> Column:
    """Parse a decimal string such as ` 2.5` or `2.50e+00` as a finite double."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def whole_number(text: Column) -> Column:
    """Parse a decimal string as a 32-bit integer: `2.0` becomes 2, but `2.5` becomes null."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL) & (number == F.rint(number)), number.try_cast("int")
    )


def kickoff(date: Column, time: Column | None = None) -> Column:
    """Parse day/month/year and hour:minute strings into a TIMESTAMP_NTZ.

    A null time produces a null kickoff. Omit `time` for data without a time column;
    kickoffs then default to midnight.
    """
    time = F.lit("0:00") if time is None else time
    day, month = _parse_first_last_ints(F.substring_index(date, "/", 2), "/")
    hour, minute = _parse_first_last_ints(time, ":")
    year = _expand_year(_parse_first_last_ints(date, "/")[1])
    return F.when(
        date.rlike(_DAY_FIRST_DATE) & time.rlike(_CLOCK_TIME),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)),
    )


def _parse_first_last_ints(text: Column, separator: str) -> tuple[Column, Column]:
    first, last = (
        F.substring_index(text, separator, count).try_cast("int") for count in (1, -1)
    )
    return first, last


def _expand_year(year: Column) -> Column:
    return (
        F.when(year.between(_FIRST_YEAR, _LAST_YEAR), year)
        .when(year < _CENTURY_PIVOT, year + 2000)
        .when(year < 100, year + 1900)
    )
