"""Tests that dictionary-encoding repeated labels for a lookup join's shuffle preserves their values."""

import pytest
from ledgerloom.execution import materialise
from ledgerloom.gold.layer import TRANSACTION_ANALYTICS
from ledgerloom.operators.joins import join_lookup_groups
from tests.support import bag, settings

ROW_COUNT = 12_000
SMALL_LIMITS = {"spark.sql.autoBroadcastJoinThreshold": "16k"}


def _make_stored_records(spark, entity, **column_exprs):
    """Materialise synthetic records, using null for columns not in ``column_exprs``."""
    columns = (
        f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in entity.raw_schema
    )
    return materialise(
        spark.range(0, ROW_COUNT, 1, 8).selectExpr(*columns), entity.name
    )


@pytest.mark.parametrize(
    "label",
    [
        "elt(int(id % 6) + 1, 'web', 'WEB', 'web ', '', 'é', NULL)",
        "string(id)",
        "IF(id < 4, repeat(md5(string(id)), 20000), NULL)",
    ],
    ids=["recurring", "unique", "too_large_to_broadcast"],
)
def test_lookup_join_preserves_labels(spark, label):
    exprs = f"IF(id < 200, {label}, NULL) AS label", "nullif(id % 3, 0) AS kind"
    df = materialise(
        spark.range(ROW_COUNT).selectExpr(
            "id", "nullif(id % 4000, 7) AS account", *exprs
        ),
        "rows",
    )
    accounts = spark.range(3900).selectExpr("id AS account", "md5(string(id)) AS about")
    expected_df = df.join(accounts, "account", "left")
    with settings(spark, SMALL_LIMITS):
        joined_df = join_lookup_groups(
            df,
            {"account": accounts},
            row_id="id",
            keys_from=df,
            labels=["label", "kind"],
        )
        assert sorted(joined_df.dtypes) == sorted(expected_df.dtypes)
        assert bag(joined_df.select(expected_df.columns)) == bag(expected_df)
