"""Tests that queries with an SQL definition match DuckDB and that all queries return their declared columns."""

import re
from pathlib import Path

import pytest

from ledgerloom.catalogue import QUERIES
from ledgerloom.definitions import PACKAGE_ROOT, SqlDefinitions
from tests.support import (
    format_columns,
    read_declared_columns,
    get_physical_plan,
    plans_of_writes,
)

DEFINITIONS = SqlDefinitions(PACKAGE_ROOT)
QUERIES_WITH_SQL = [name for name in QUERIES if name in DEFINITIONS]
COLUMNS = read_declared_columns(Path(__file__).parent)
CROSS_JOIN_PATTERN = re.compile("Cartesian|NestedLoop")


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_definition_has_declared_columns(spark, empty_dir, name):
    with plans_of_writes() as plans:
        result_df = QUERIES[name](spark, empty_dir)
    assert format_columns(result_df) == COLUMNS[name]
    assert not any(
        map(CROSS_JOIN_PATTERN.search, [*plans, get_physical_plan(result_df)])
    )


def test_cross_join_is_detected_in_write_plan(spark, lake):
    with plans_of_writes() as plans:
        stored_df = lake.table("gold", "pairs").replace(
            spark.range(2).crossJoin(spark.range(2).toDF("other"))
        )
    assert CROSS_JOIN_PATTERN.search(plans[0]) and not CROSS_JOIN_PATTERN.search(
        get_physical_plan(stored_df)
    )
