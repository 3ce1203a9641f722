"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ledgerloom.analytics import estimates, queries
from ledgerloom.entities import TRANSACTIONS
from ledgerloom.silver.records import read_trusted
from ledgerloom.sources.extracts import read_extract, read_extracts


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def _is_close(estimate: int, values) -> bool:
    exact = len(set(values) - {None})
    return abs(estimate - exact) <= max(2, 0.05 * exact) if exact else estimate == 0


def _successful_transactions(spark, data_dir) -> list[dict]:
    return [
        row
        for row in _rows(read_trusted(spark, data_dir, TRANSACTIONS))
        if row["status"] == "SUCCESS"
    ]


def test_key_cardinality(spark, data_dir):
    tables = {
        entity.name: _rows(df) for entity, df in read_extracts(spark, data_dir).items()
    }
    report = queries.approx_key_cardinality(spark, data_dir).collect()
    assert len(report) == 13
    for table, column, non_null_count, distinct_count in report:
        values = [row[column] for row in tables[table] if row[column] is not None]
        assert non_null_count == len(values)
        assert _is_close(distinct_count, values)


def test_amount_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in _successful_transactions(spark, data_dir):
        if row["amount"] is not None:
            groups[row["transaction_type"], row["currency"]].append(row["amount"])
    report = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(report) == len(groups)
    for row in report:
        amounts = sorted(groups[row.transaction_type, row.currency])
        assert row.amount_count == len(amounts)
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.001 * len(amounts) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_active_customers(spark, data_dir):
    def to_year_month(timestamp):
        return timestamp and (timestamp.year, timestamp.month)

    groups = defaultdict(list)
    for row in _successful_transactions(spark, data_dir):
        groups[to_year_month(row["transaction_timestamp"]), row["channel"]].append(row)
    report = _rows(queries.approx_active_customers(spark, data_dir))
    assert len(report) == len(groups)
    for row in report:
        group = groups[to_year_month(row["transaction_month"]), row["channel"]]
        assert row["transaction_count"] == len(group)
        assert _is_close(
            row["active_customers"],
            [transaction["customer_id"] for transaction in group],
        )
        assert _is_close(
            row["active_accounts"], [transaction["account_id"] for transaction in group]
        )


def test_heavy_keys(spark, data_dir):
    rows = _rows(read_extract(spark, data_dir, TRANSACTIONS))
    key_columns = ("customer_id", "account_id", "merchant_id")
    exact = Counter(
        (column, row[column])
        for row in rows
        for column in key_columns
        if row[column] is not None
    )
    approx = {
        (column, value): count
        for column, value, count in queries.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {key for key, count in exact.items() if count >= 0.01 * len(rows)} <= set(
        approx
    )
    for key, estimate in approx.items():
        assert exact[key] >= 0.005 * len(rows)
        assert abs(estimate - exact[key]) <= 0.005 * len(rows)


def test_heavy_hitters_at_threshold_among_many_rare_keys(spark):
    key = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 201 = 1 THEN 'light' WHEN id % 7 > 0 THEN string(id) END"
    df = spark.range(400_000, numPartitions=20).selectExpr(f"{key} AS key")
    [heavy_hitter] = estimates.find_heavy_hitters(df, ["key"], share=0.01).collect()
    assert heavy_hitter.key_value == "heavy"
    assert heavy_hitter.estimated_rows == pytest.approx(4000, abs=2000)
