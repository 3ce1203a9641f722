"""Tests for duplicate classification and the data quality gate."""

import pytest

from ledgerloom.entities import BRANCHES, TRANSACTIONS
from ledgerloom.gold.layer import CUSTOMER_360, TRANSACTION_ANALYTICS
from ledgerloom.quality import duplicates, gate
from ledgerloom.silver.records import standardise
from tests.support import bag, make_df

VALID_TRANSACTION = {
    "transaction_id": "T1",
    "customer_id": "C1",
    "account_id": "A1",
    "status": "SUCCESS",
    "amount": 5.0,
}
BRANCH = {
    "branch_id": "B1",
    "branch_name": "Ash",
    "city": "ELM",
    "state": "NORTH",
    "branch_type": "URBAN",
}


def _make_transactions(spark, *overrides):
    df = make_df(
        spark,
        TRANSACTIONS.raw_schema,
        *({**VALID_TRANSACTION, **override} for override in overrides)
    )
    return standardise(df, TRANSACTIONS)


@pytest.mark.parametrize(
    ("first", "second", "by_column", "by_row"),
    [
        ({}, {"city": " elm "}, (1, 0), (1, 0)),
        ({}, {"city": "OAK"}, (0, 1), (0, 1)),
        ({}, {"city": None}, (1, 0), (0, 1)),
        ({"city": None}, {"city": None}, (0, 0), (1, 0)),
        ({"city": None}, {"city": "NORTH", "state": None}, (1, 0), (1, 0)),
    ],
)
def test_column_and_row_duplicate_classifications_differ_only_on_nulls(
    spark, first, second, by_column, by_row
):
    duplicates_df = make_df(
        spark, BRANCHES.raw_schema, {**BRANCH, **first}, {**BRANCH, **second}
    )
    assert bag(
        duplicates.classify_duplicates_by_column(duplicates_df, BRANCHES)
    ) == bag([(1, *by_column)])
    assert bag(duplicates.classify_duplicates_by_row({BRANCHES: duplicates_df})) == bag(
        [("branches", 1, *by_row)]
    )


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ([{}, {"transaction_id": "T2", "amount": -1.0}], ("PASS", "PASS")),
        ([{"amount": None}], ("PASS", "WARNING")),
        ([{}, {}], ("FAIL", "PASS")),
        ([{"transaction_id": None}], ("FAIL", "PASS")),
        ([{"customer_id": None}], ("FAIL", "PASS")),
        ([{"account_id": None}], ("FAIL", "PASS")),
        ([{"status": None}], ("FAIL", "PASS")),
        ([{"status": "SUCCESS\t"}], ("FAIL", "PASS")),
        ([], ("FAIL", "WARNING")),
    ],
)
def test_quality_gate_status(spark, changes, expected):
    result = gate.evaluate_gate(_make_transactions(spark, *changes)).first()
    assert (result.gate_status, result.amount_quality_status) == expected
    assert result.check_timestamp is not None
