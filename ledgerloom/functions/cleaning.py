"""Cleaning rules that each standardise a single raw column.

Unparseable values become null; they are never inferred and never fail the job. Spark's casts accept
many date formats, so each date or timestamp conversion first validates the exact format. Timestamps
are parsed as UTC regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"


def _convert_if_matches(input_expr: str, pattern: str, cast_expr: str) -> Column:
    return expr(rf"CASE WHEN {input_expr} RLIKE r'\A{pattern}\z' THEN {cast_expr} END")


def identifier(column: str) -> Column:
    """Return the ID unchanged. IDs are compared exactly, so case and padding are preserved."""
    return expr(column)


def name(column: str) -> Column:
    """Trim leading and trailing spaces, preserving case."""
    return expr(f"trim({column})")


def code(column: str) -> Column:
    """Trim and uppercase a categorical value."""
    return expr(f"upper(trim({column}))")


def gender(column: str) -> Column:
    """Normalise with `code`, then abbreviate MALE, FEMALE and OTHER to M, F and O."""
    value = code(column)
    return when(value.isin("MALE", "FEMALE", "OTHER"), value.substr(1, 1)).otherwise(
        value
    )


def money(column: str) -> Column:
    """Cast to ``DECIMAL(18, 2)``, rounding half away from zero. NaN and overflows become null."""
    return expr(f"try_cast({column} AS DECIMAL(18, 2))")


def iso_date(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, allowing leading and trailing spaces."""
    return _convert_if_matches(f"trim({column})", _DATE, f"try_cast({column} AS DATE)")


def iso_time(column: str) -> Column:
    """Parse a timestamp from ``yyyy-MM-dd``, alone (midnight) or followed by a space or T and ``HH:mm:ss``."""
    trimmed = f"trim({column})"
    return _convert_if_matches(
        trimmed,
        f"{_DATE}([ T]{_TIME})?",
        f"try_cast(rpad({trimmed}, 19, ' 00:00:00') || 'Z' AS TIMESTAMP)",
    )


def payment_time(column: str) -> Column:
    """Parse a payment system timestamp: ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss``."""
    return _convert_if_matches(
        column,
        rf"{_YEAR}([-/])\d\d\1\d\d {_TIME}",
        f"try_cast(replace({column}, '/', '-') || 'Z' AS TIMESTAMP)",
    )
