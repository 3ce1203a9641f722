"""UTC date and time functions. Epoch arithmetic keeps results independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_seconds, trunc, unix_date

SECONDS_PER_DAY = 86_400


def day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({column}) / {SECONDS_PER_DAY})))"
    )


def month_start(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC month."""
    return timestamp_seconds(
        unix_date(trunc(day(column), "month")).cast("long") * SECONDS_PER_DAY
    )


def to_timestamp_ntz(column: str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as ``TIMESTAMP_NTZ``."""
    return expr(
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
