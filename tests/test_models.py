"""Tests for model accuracy on held-out data, data leakage and edge-case inputs."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import array_repeat, col, explode, lit

from ledgerloom.analytics.clusters import cluster_customers_by_behaviour
from ledgerloom.analytics.forecast import forecast_daily_volume
from ledgerloom.analytics.queries import (
    customer_behaviour_clusters,
    daily_volume_forecast,
)
from ledgerloom.entities import ALERTS, TRANSACTIONS
from ledgerloom.gold.layer import TRANSACTION_ANALYTICS
from ledgerloom.risk import propensity
from ledgerloom.risk.queries import TRAINING_CUTOFF, alert_propensity_model
from ledgerloom.silver.records import read_all_trusted, read_trusted
from tests.support import bag, utc

DECEMBER = date(2024, 12, 1), date(2024, 12, 31)


def _area_under_curve(labels, scores) -> float:
    positives = labels.sum()
    concordant_pairs = (
        scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * (len(labels) - positives))


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_alert_scores_beat_amount_baseline_and_are_calibrated(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    transactions = read_trusted(spark, data_dir, TRANSACTIONS)
    amounts_df = transactions.selectExpr(
        "transaction_id", "coalesce(double(amount), double('-inf')) AS amount"
    )
    scored = (
        alert_propensity_model(spark, data_dir)
        .join(amounts_df, "transaction_id")
        .toPandas()
    )
    assert _area_under_curve(scored.is_alerted, scored.score) > _area_under_curve(
        scored.is_alerted, scored.amount
    )

    train_df = transactions.where(col("transaction_timestamp") < TRAINING_CUTOFF)
    alerted_df = train_df.join(
        read_trusted(spark, data_dir, ALERTS), "transaction_id", "left_semi"
    )
    assert scored.score.mean() == pytest.approx(
        alerted_df.count() / train_df.count(), rel=0.15
    )


def test_holdout_alerts_do_not_leak_and_saved_model_reproduces_scores(
    spark, odd_dir, tmp_path
):
    silver = read_all_trusted(spark, odd_dir)
    transactions = TRANSACTION_ANALYTICS.from_silver(silver)
    holdout_df = transactions.where(
        col("transaction_timestamp") >= TRAINING_CUTOFF
    ).dropna(subset="transaction_id")
    train_alerts = silver[ALERTS].join(holdout_df, "transaction_id", "left_anti")

    def get_scores(df):
        return {row.transaction_id: row.score for row in df.collect()}

    expected = get_scores(
        propensity.train_and_score(
            transactions, silver[ALERTS], TRAINING_CUTOFF, str(tmp_path / "full")
        )
    )
    no_leakage_df = propensity.train_and_score(
        transactions, train_alerts, TRAINING_CUTOFF, str(tmp_path / "blind")
    )
    saved_model = PipelineModel.load(str(tmp_path / "full"))

    assert len(expected) == holdout_df.count()
    assert all(0 <= score <= 1 for score in expected.values())
    assert get_scores(no_leakage_df) == pytest.approx(expected, abs=1e-6)
    assert get_scores(
        propensity.score(
            saved_model, propensity.build_labelled_features(holdout_df, train_alerts)
        )
    ) == pytest.approx(expected)


def test_alert_scores_without_training_data_or_without_alerts(
    spark, odd_dir, empty_dir, tmp_path
):
    assert alert_propensity_model(spark, empty_dir).isEmpty()
    no_history_df = alert_propensity_model(spark, odd_dir, cutoff=utc(1800, 1, 1))
    assert bag(no_history_df.select("score").distinct()) == bag([(0.5,)])
    transactions = TRANSACTION_ANALYTICS.from_silver(read_all_trusted(spark, odd_dir))
    empty_alerts = read_trusted(spark, empty_dir, ALERTS)
    scored_df = propensity.train_and_score(
        transactions, empty_alerts, TRAINING_CUTOFF, str(tmp_path / "model")
    )
    assert bag(scored_df.select("score").distinct()) == bag([(0.0,)])


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_clusters_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, request, tables
):
    customers = customer_behaviour_clusters(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    points = np.log(
        customers[["total_transactions", "average_transaction_amount"]].to_numpy(float)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(customers.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [points[customers.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.cluster_id).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), customers.cluster_id].sum()
        <= 0.5 * (points**2).sum()
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 4, 5])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct_points):
    counts = [1] * 200 * bool(distinct_points) + list(range(1, distinct_points + 1))
    rows = [(f"C{index}", count, Decimal(5)) for index, count in enumerate(counts)]
    inactive = [("idle", 0, None), ("refunded", 2, Decimal(-1)), (None, 3, None)]
    schema = "customer_id string, total_transactions long, average_transaction_amount decimal(22,6)"
    clustered = cluster_customers_by_behaviour(
        spark.createDataFrame(rows + inactive, schema), 4
    ).collect()
    assert len(clustered) == len(rows)
    assert {row.cluster_id for row in clustered} == set(range(min(distinct_points, 4)))


def test_forecast_beats_training_mean(spark, large_sample_dir):
    forecast = daily_volume_forecast(spark, large_sample_dir).toPandas()
    train_df = read_trusted(spark, large_sample_dir, TRANSACTIONS).where(
        col("transaction_timestamp") < utc(2024, 12, 1)
    )
    training_days = (DECEMBER[0] - date(2024, 1, 1)).days
    means = {
        source: count / training_days
        for source, count in train_df.groupBy("source_system").count().collect()
    }
    high_volume_sources = [source for source, mean in means.items() if mean >= 100]
    assert len(high_volume_sources) == 4
    for source in high_volume_sources:
        days = forecast[forecast.source_system == source]
        assert (days.actual_count - days.expected_count).abs().mean() < (
            days.actual_count - means[source]
        ).abs().mean()


def test_forecast_learns_weekly_seasonality_without_leakage_and_flags_outage(spark):
    days = [utc(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    rows = [
        ("STEADY", day)
        for day in days
        if day != utc(2024, 12, 10)
        for _ in range(4 if day.weekday() > 4 else 20)
    ]
    rows += [
        ("ANCIENT", utc(1901, 1, 1)),
        ("NEW", utc(2024, 12, 2)),
        ("STEADY", None),
        (None, utc(2024, 5, 5)),
    ]
    transactions = spark.createDataFrame(
        rows, "source_system string, transaction_timestamp timestamp"
    )
    forecast_df = forecast_daily_volume(transactions, *DECEMBER, tolerance=0.5)
    train_df = transactions.where(col("transaction_timestamp") < utc(2024, 12, 1))

    assert bag(forecast_df.groupBy("source_system").count()) == bag(
        [("STEADY", 31), ("ANCIENT", 31)]
    )
    assert bag(forecast_df.where("is_unexpected").select("transaction_date")) == bag(
        [(date(2024, 12, 10),)]
    )
    forecast_columns = "source_system", "transaction_date", "expected_count"
    no_leakage_df = forecast_daily_volume(train_df, *DECEMBER, tolerance=0.5)
    assert bag(no_leakage_df.select(*forecast_columns)) == bag(
        forecast_df.select(*forecast_columns)
    )


def _december_forecasts(spark, volumes):
    """Return December forecasts by source, given synthetic daily ``volumes`` ending on 2024-12-31."""
    rows = [
        (source, utc(2024, 12, 31) - timedelta(days_back), int(count))
        for source, counts in volumes.items()
        for days_back, count in enumerate(reversed(counts))
    ]
    daily_df = spark.createDataFrame(
        rows, "source_system string, transaction_timestamp timestamp, count int"
    )
    transactions = daily_df.withColumn("copy", explode(array_repeat(lit(0), "count")))
    forecast = (
        forecast_daily_volume(transactions, *DECEMBER, tolerance=0.5)
        .toPandas()
        .sort_values("transaction_date")
    )
    return {
        source: days.expected_count.to_numpy()
        for source, days in forecast.groupby("source_system")
    }


def test_forecast_is_no_worse_than_mean_for_flat_sources_and_after_outage(spark):
    volumes = {
        f"FLAT_{seed}": np.random.default_rng(seed).poisson(150, 366)
        for seed in range(20)
    }
    for start in (305, 312, 321):
        volumes[f"OUTAGE_{start}"] = np.array(
            [0 if start <= day < start + 14 else 200 for day in range(366)]
        )
    for source, predicted in _december_forecasts(spark, volumes).items():
        history, actual = np.split(volumes[source], [-31])
        assert (
            np.abs(actual - predicted).mean()
            <= np.abs(actual - history.mean()).mean() + 1e-9
        ), source


def test_forecast_uses_history_older_than_one_year(spark):
    recent_counts = np.random.default_rng(0).poisson(150, 400).tolist()
    volumes = {"OLD": [170] * 20 + recent_counts, "YOUNG": recent_counts}
    for source, predicted in _december_forecasts(spark, volumes).items():
        assert predicted == pytest.approx(np.mean(volumes[source][:-31]))


def test_forecast_is_finite_on_edge_case_data(spark, odd_dir, empty_dir):
    predicted = daily_volume_forecast(spark, odd_dir).toPandas().expected_count
    assert len(predicted) > 0
    assert (np.isfinite(predicted) & (predicted >= 0)).all()
    assert daily_volume_forecast(spark, empty_dir).isEmpty()
