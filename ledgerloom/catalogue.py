"""Registry of all jobs and reports that run on a directory of raw extracts, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import queries as analytics
from ledgerloom.bronze import queries as bronze
from ledgerloom.gold import queries as gold
from ledgerloom.incremental import queries as incremental
from ledgerloom.quality import queries as quality
from ledgerloom.risk import queries as risk
from ledgerloom.silver import queries as silver

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (bronze, silver, gold, analytics, quality, incremental, risk)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
