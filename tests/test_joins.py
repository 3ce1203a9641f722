"""Tests that skew-aware joins match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from ledgerloom.operators.joins import skew_aware_join, prune_lookup, plan_salting
from tests.support import bag, get_physical_plan

ROW_COUNT = 60_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key"
    return spark.range(ROW_COUNT).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    keys = ["hot", None, *map(str, range(500))]
    return spark.createDataFrame(
        [(key, f"about {key}") for key in keys], "key string, detail string"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, as_if_large, how):
    assert bag(skew_aware_join(facts, {"key": lookup}, how, row_id="id")) == bag(
        facts.join(lookup, "key", how)
    )


def test_only_hot_keys_are_salted(facts):
    skewed_plan, uniform_plan = plan_salting(
        facts.withColumn("other", expr("string(id)")), ["key", "other"], "id"
    )
    assert (list(skewed_plan.salts), list(uniform_plan.salts)) == (["hot"], [])


def test_salted_join_balances_partition_sizes(facts, lookup, as_if_large):
    def get_max_partition_size(joined_df):
        return max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )

    assert get_max_partition_size(facts.join(lookup, "key", "left")) > ROW_COUNT / 3
    assert (
        get_max_partition_size(skew_aware_join(facts, {"key": lookup}, row_id="id"))
        < 1.5 * ROW_COUNT / 8
    )


def test_small_lookup_is_broadcast(spark, facts):
    small_df = spark.range(5).selectExpr("string(id) AS key")
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_aware_join(facts, {"key": small_df}, row_id="id")
    )


def test_large_lookup_is_never_broadcast(spark, facts):
    large_df = spark.range(10**12).selectExpr("string(id) AS key", "id")
    assert "Broadcast" not in get_physical_plan(
        skew_aware_join(
            large_df, {"key": large_df.drop("id")}, row_id="id", measured_on=facts
        )
    )
    assert prune_lookup(facts, large_df, "key") is facts


def test_rejects_join_types_that_preserve_unmatched_lookup_rows(facts, lookup):
    with pytest.raises(ValueError, match="replicated"):
        skew_aware_join(facts, {"key": lookup}, "full", row_id="id")
