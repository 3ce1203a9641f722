"""Monetary and volume measures. All arithmetic is decimal, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

# Maps each valid transaction status to the name of its count column.
STATUS_COUNTS = {
    "SUCCESS": "successful_transactions",
    "FAILED": "failed_transactions",
    "PENDING": "pending_transactions",
    "REVERSED": "reversed_transactions",
}


def successful_amount(status_column: str = "status") -> Column:
    """Return the amount for successful transactions and null otherwise."""
    return expr(f"CASE WHEN {status_column} = 'SUCCESS' THEN amount END")


def count_with_status(id_column: str, status: str) -> Column:
    """Count non-null IDs with the given ``status``. IDs are unique in silver, so no DISTINCT is needed."""
    return expr(f"count(CASE WHEN status = '{status}' THEN {id_column} END)")


def is_high(column: str) -> Column:
    """Return whether a risk rating or severity is HIGH or CRITICAL."""
    return expr(f"{column} IN ('HIGH', 'CRITICAL')")


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def percentage(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator`` to two decimals; null on division by zero."""
    return try_divide((col(numerator) * 100).cast("decimal(20,0)"), denominator).cast(
        "decimal(5,2)"
    )


def mean_amount(sum_column: str, count_column: str) -> Column:
    """Compute the mean from a pre-aggregated sum and count, to six decimals; null when the count is 0.

    Dividing at maximum precision yields a scale of exactly six, which avoids double rounding.
    """
    return try_divide(col(sum_column).cast("decimal(38,2)"), count_column).cast(
        "decimal(22,6)"
    )
