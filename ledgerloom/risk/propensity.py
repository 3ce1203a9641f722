"""Alert propensity model that predicts which transactions raise an alert, to prioritise them for investigation."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, hour, lit, log1p, rint

from ledgerloom.execution import materialise
from ledgerloom.functions import utc

CATEGORICAL_FEATURES = (
    "transaction_type",
    "channel",
    "currency",
    "customer_risk_rating",
    "merchant_risk_rating",
)
FEATURES = (*CATEGORICAL_FEATURES, "time_of_day", "amount_band", "log_amount")
NUM_HASHED_FEATURES = 4096
HOURS_PER_PERIOD = 3
# The log amount is rounded to this step to limit the number of distinct feature rows.
LOG_AMOUNT_STEP = 0.25
# L2 regularisation strength, expressed in rows, so its effect decreases as the training set grows.
PENALTY_ROWS = 100
# Fallback score when there is no training data.
DEFAULT_SCORE = 0.5


def build_labelled_features(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build the `FEATURES` and ``is_alerted`` label for each transaction mart row with a non-null id and timestamp."""
    positive_labels = (
        alerts.select("transaction_id").distinct().withColumn("is_alerted", lit(1))
    )
    log_amount = log1p(greatest(col("amount").cast("double"), lit(0.0)))
    period = floor(
        hour(utc.to_timestamp_ntz("transaction_timestamp")) / HOURS_PER_PERIOD
    )
    features = transactions.dropna(
        subset=["transaction_id", "transaction_timestamp"]
    ).select(
        "transaction_id",
        "transaction_timestamp",
        *CATEGORICAL_FEATURES,
        period.cast("string").alias("time_of_day"),
        floor(log_amount).cast("string").alias("amount_band"),
        (rint(log_amount / LOG_AMOUNT_STEP) * LOG_AMOUNT_STEP).alias("log_amount"),
    )
    return features.join(positive_labels, "transaction_id", "left").fillna(
        0, "is_alerted"
    )


def fit(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression to all ``examples``, or return None if there are none.

    Identical examples are first aggregated into one weighted row. The fit is the same, but the training
    iterations run over a table whose size is bounded regardless of the number of transactions.
    """
    columns = [*FEATURES, "is_alerted"]
    weighted_examples = materialise(
        examples.groupBy(columns).count().sortWithinPartitions(columns),
        "weighted-examples",
    )
    [(example_count,)] = weighted_examples.agg(F.sum("count")).collect()
    if not example_count:
        return None
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        labelCol="is_alerted",
        weightCol="count",
        regParam=PENALTY_ROWS / example_count,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return ``examples`` with the predicted alert probability as ``score``."""
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias("score")
    )


def train_and_score(
    transactions: DataFrame, alerts: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the transactions before ``cutoff``, save the model, and score those at or after ``cutoff``."""
    examples = materialise(
        build_labelled_features(transactions, alerts), "alert-examples"
    )
    is_before_cutoff = col("transaction_timestamp") < cutoff
    model = fit(examples.filter(is_before_cutoff))
    if model is None:
        scored_df = examples.withColumn("score", lit(DEFAULT_SCORE))
    else:
        model.save(model_path)
        scored_df = score(model, examples.filter(~is_before_cutoff))
    return scored_df.select("transaction_id", "is_alerted", "score")
