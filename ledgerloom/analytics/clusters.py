"""Cluster customers by transaction frequency and average amount."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, lit, ln, stddev_pop

from ledgerloom.execution import map_concurrently, materialise

MEASURES = ("total_transactions", "average_transaction_amount")
SEEDS = (1, 2, 3)
# Convergence tolerance for centroid movement, in standard deviations.
TOLERANCE = 0.01


def cluster_customers_by_behaviour(
    customers: DataFrame, num_clusters: int
) -> DataFrame:
    """Assign a ``cluster_id`` to each customer mart row with transactions and a positive average amount.

    Both measures are long-tailed, so they are log-transformed and standardised. A single extreme outlier
    can trap k-means in a poor local optimum, so it is fitted with several seeds and the best model is kept.
    """
    is_active = " AND ".join(f"{measure} > 0" for measure in MEASURES)
    active_df = materialise(
        customers.filter(is_active).select("customer_id", *MEASURES), "active-customers"
    )
    if active_df.isEmpty():
        return active_df.withColumn("cluster_id", lit(0))
    features_df = active_df.withColumn(
        "features", _build_scaled_log_features(active_df)
    )

    def fit_model(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            tol=TOLERANCE,
            maxIter=100,
        )
        return kmeans.setPredictionCol("cluster_id").fit(features_df)

    best_model = min(
        map_concurrently(customers.sparkSession, fit_model, SEEDS),
        key=_model_selection_key,
    )
    return best_model.transform(features_df).drop("features")


def _build_scaled_log_features(customers: DataFrame) -> Column:
    log_features = [ln(measure) for measure in MEASURES]
    [stats] = customers.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).collect()
    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    return array_to_vector(array(*scaled_features))


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return model.summary.clusterSizes.count(0), model.summary.trainingCost
