"""Forecast each source system's daily volume to detect unexpected drops and spikes."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    lead,
    lit,
    percentile,
    posexplode,
    sequence,
    sqrt,
    stddev,
    try_divide,
    when,
)

from ledgerloom.functions import utc
from ledgerloom.functions.measures import coalesce_zero

# Salaries and standing orders increase volume in the first days of a month.
MONTH_START_DAYS = 3
# Smooth each seasonal factor with this many pseudo-observations at the mean, to stabilise it on a short history.
PRIOR_DAYS = 2
# In the backtest, the model must beat the mean baseline by this many standard errors.
MODEL_SELECTION_THRESHOLD = 3

_SERIES_KEYS = ("source_system", "origin")


def forecast_daily_volume(
    transactions: DataFrame,
    first_day: date,
    last_day: date,
    tolerance: float,
    half_life_days: float = 45,
    num_backtests: int = 3,
) -> DataFrame:
    """Return expected and actual counts from ``first_day`` to ``last_day`` for each source with prior history.

    The model multiplies a level by day-of-week and start-of-month factors, all fitted on the source's full history.
    The level is a weighted median, which is robust to outages, with weights that halve every ``half_life_days``.
    The model is evaluated with a rolling-origin backtest over the last ``num_backtests`` periods before
    ``first_day``. Unless it significantly outperforms the historical mean, the forecast falls back to that mean.

    A day is flagged as unexpected if its absolute error exceeds ``tolerance`` times the forecast. After the daily
    aggregation, each source has one row per calendar day and forecast origin.
    """
    horizon_days = max((last_day - first_day).days + 1, 28)
    origins = [
        first_day - timedelta(horizon_days * i) for i in range(num_backtests + 1)
    ]
    day = col("transaction_date")
    actual = col("actual_count")
    origin = col("origin")
    series_df = _build_daily_series(transactions, first_day, last_day).withColumn(
        "origin", explode(lit(origins))
    )
    forecast_df = _with_forecasts(series_df, half_life_days).filter(
        datediff(day, origin).between(0, horizon_days - 1)
    )

    error_reduction = when(
        origin < first_day,
        F.abs(actual - col("mean")) - F.abs(actual - col("modelled")),
    )
    window = Window.partitionBy("source_system")
    beats_baseline = F.sum(error_reduction).over(
        window
    ) > MODEL_SELECTION_THRESHOLD * stddev(error_reduction).over(window) * sqrt(
        count(error_reduction).over(window)
    )
    expected = col("expected_count")
    return (
        forecast_df.withColumn(
            "expected_count",
            when(beats_baseline, col("modelled")).otherwise(col("mean")),
        )
        .filter(origin == first_day)
        .select("source_system", day, actual, expected)
        .withColumn("is_unexpected", F.abs(actual - expected) > expected * tolerance)
    )


def _build_daily_series(
    transactions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return daily counts per source from its first observed day to ``last_day``, filling gaps with 0."""
    day = col("transaction_date")
    daily_counts_df = (
        transactions.dropna(subset=["source_system", "transaction_timestamp"])
        .groupBy(
            "source_system", utc.day("transaction_timestamp").alias("transaction_date")
        )
        .count()
        .filter(day <= last_day)
    )
    window = Window.partitionBy("source_system").orderBy(day)
    fill_end_date = coalesce(date_sub(lead(day).over(window), 1), lit(last_day))
    return (
        daily_counts_df.withColumns(
            {"since": F.min(day).over(window), "until": fill_end_date}
        )
        .filter(col("since") < first_day)
        .select(
            "source_system",
            "count",
            posexplode(sequence(day, "until")).alias("silence", "transaction_date"),
        )
        .selectExpr(
            "source_system",
            "transaction_date",
            "IF(silence = 0, count, 0) AS actual_count",
        )
    )


def _with_forecasts(series_df: DataFrame, half_life_days: float) -> DataFrame:
    """Add the ``mean`` baseline and ``modelled`` forecast, both fitted on the days before each row's ``origin``."""
    age_days = datediff("origin", "transaction_date")
    series_window = Window.partitionBy(*_SERIES_KEYS)
    weekday_factor = _seasonal_factor(dayofweek("transaction_date"))
    month_start_factor = _seasonal_factor(
        dayofmonth("transaction_date") <= MONTH_START_DAYS
    )
    # F.percentile requires integer frequencies, so scale the weights and round up.
    weight = ceil(1e9 * F.pow(0.5, F.abs(age_days) / half_life_days))
    level = percentile(try_divide("known_count", "effect"), 0.5, weight).over(
        series_window
    )
    return (
        series_df.withColumn("known_count", when(age_days > 0, col("actual_count")))
        .withColumn("mean", avg("known_count").over(series_window))
        .withColumn("effect", weekday_factor * month_start_factor)
        .withColumn("modelled", coalesce_zero(level * col("effect")))
    )


def _seasonal_factor(season_key: Column) -> Column:
    """Return the smoothed ratio of a source's mean volume per ``season_key`` value to its overall daily mean."""
    mean = col("mean")
    season_window = Window.partitionBy(*_SERIES_KEYS, season_key)
    return try_divide(
        coalesce_zero(F.sum("known_count").over(season_window)) + mean * PRIOR_DAYS,
        mean * (count("known_count").over(season_window) + PRIOR_DAYS),
    )
