"""Unit tests for cleaning rules, UTC date functions and measures."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.functions import cleaning, measures
from ledgerloom.functions import utc as calendar
from tests.support import bag, utc

CLEANING_CASES = {
    cleaning.identifier: {" c1 ": " c1 "},
    cleaning.name: {"  van Élm ": "van Élm", "   ": "", "\tAsh": "\tAsh"},
    cleaning.code: {
        " érune ": "ÉRUNE",
        "straße": "STRASSE",
        "ok\N{NO-BREAK SPACE}": "OK\N{NO-BREAK SPACE}",
    },
    cleaning.gender: {
        " male": "M",
        "Female": "F",
        "other ": "O",
        "f": "F",
        "unknown": "UNKNOWN",
    },
    cleaning.iso_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        "9999-12-31": date(9999, 12, 31),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024": None,
        "2024-01-01 10:00:00": None,
        "2024-01-01\n": None,
        "0000-01-01": None,
    },
    cleaning.iso_time: {
        "2024-05-06": utc(2024, 5, 6),
        " 2024-05-06T07:08:09 ": utc(2024, 5, 6, 7, 8, 9),
        "2024-05-06 07:08:09": utc(2024, 5, 6, 7, 8, 9),
        "2024-05-06 07:08": None,
        "2024-05-06 07:08:09Z": None,
        "2024/05/06 07:08:09": None,
    },
    cleaning.payment_time: {
        "2024-05-06 07:08:09": utc(2024, 5, 6, 7, 8, 9),
        "2024/05/06 07:08:09": utc(2024, 5, 6, 7, 8, 9),
        "2024/05-06 07:08:09": None,
        "2024-05-06 07:08:09 ": None,
        "2024-05-06T07:08:09": None,
        "2024-05-06 24:00:00": None,
        "2024-05-06 23:59:60": None,
    },
    cleaning.money: {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        0.004: Decimal("0.00"),
        9999999999999998.0: Decimal("9999999999999998.00"),
        1e16: None,
        float("nan"): None,
        float("inf"): None,
    },
}


@pytest.mark.parametrize("rule", CLEANING_CASES, ids=lambda rule: rule.__name__)
def test_cleaning_rule(spark, rule):
    cases = {None: None, **CLEANING_CASES[rule]}
    df = spark.createDataFrame(
        [(value,) for value in cases],
        "raw double" if rule is cleaning.money else "raw string",
    )
    assert bag(df.select("raw", rule("raw").alias("clean"))) == bag(cases.items())


@pytest.mark.parametrize(
    "instant", [utc(2024, 1, 31, 23, 59, 59), utc(1969, 12, 31, 12), utc(2099, 3, 1)]
)
def test_utc_functions_ignore_session_time_zone(spark, instant):
    result_df = spark.createDataFrame([(instant,)], "at timestamp").select(
        calendar.day("at"),
        calendar.month_start("at"),
        calendar.to_timestamp_ntz("at").cast("string"),
    )
    expected = (
        instant.date(),
        utc(instant.year, instant.month, 1),
        f"{instant:%Y-%m-%d %H:%M:%S}",
    )
    assert bag(result_df) == bag([expected])


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    counts_df = spark.createDataFrame(
        [(1, 800), (2, 3), (5, 5), (0, 0)], "part long, whole long"
    )
    percentages = [
        value
        for (value,) in counts_df.select(measures.percentage("part", "whole")).collect()
    ]
    assert percentages == [Decimal("0.13"), Decimal("66.67"), Decimal("100.00"), None]


def test_mean_amount_avoids_double_rounding_for_large_counts(spark):
    below_midpoint = Decimal("5000.00"), 10**10 + 1
    df = spark.createDataFrame(
        [below_midpoint, (Decimal("-0.01"), 20_000)], "total decimal(28,2), n long"
    )
    assert [
        mean for (mean,) in df.select(measures.mean_amount("total", "n")).collect()
    ] == [0, Decimal("-1e-6")]
