"""Graph analysis of customers connected through shared accounts and merchant payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from ledgerloom.execution import materialise
from ledgerloom.functions.measures import is_high, coalesce_zero
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.frames import union_labelled
from ledgerloom.operators.joins import skew_aware_join
from ledgerloom.operators.pagerank import bipartite_pagerank


def account_sharing_links(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return edges between known customers where one (``node``) used an account owned by the other (``neighbour``)."""
    account_usage = materialise(
        transactions.selectExpr("customer_id AS node", "account_id")
        .dropna()
        .distinct(),
        "account-uses",
    )
    customer_ids = customers.select("customer_id")
    owned_accounts = skew_aware_join(
        accounts, {"customer_id": customer_ids}, "left_semi", row_id="account_id"
    )
    lookups = {
        "account_id": owned_accounts.selectExpr(
            "account_id", "customer_id AS neighbour"
        ),
        "node": customer_ids.toDF("node"),
    }
    edges = skew_aware_join(account_usage, lookups, "inner", row_id=struct(*lookups))
    return edges.filter("node <> neighbour").select("node", "neighbour")


def build_customer_groups(
    customers: DataFrame, edges: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return each customer's connected component with its id (the smallest customer id), size and alert count."""
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    alert_counts = alerts.groupBy("customer_id").agg(count("*").alias("alerts"))
    members = materialise(
        customers.select("customer_id")
        .dropna()
        .join(components, "customer_id", "left")
        .join(alert_counts, "customer_id", "left")
        .withColumn("component", coalesce("component", "customer_id")),
        "group-members",
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        coalesce_zero(F.sum("alerts")).alias("group_alerts"),
    )
    return skew_aware_join(members, {"component": groups}, row_id="customer_id").drop(
        "component", "alerts"
    )


def propagate_risk(
    transactions: DataFrame, alerts: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Score customers and merchants by proximity to high-severity alerts, using personalised PageRank.

    Successful payments form the edges. Risk is seeded equally across the customers with a HIGH or CRITICAL
    alert and propagated along the edges, so the scores sum to 1, or are all 0 if there are no seed customers.
    """
    payments = (
        transactions.filter("status = 'SUCCESS'")
        .select("customer_id", "merchant_id")
        .dropna()
    )
    edges = materialise(
        payments.groupBy(payments.columns).agg(count("*").alias("weight")),
        "payment-links",
    )
    seed_customers = (
        alerts.filter(is_high("severity"))
        .select("customer_id")
        .distinct()
        .withColumn("seed", lit(1.0))
    )
    payers = materialise(
        edges.select("customer_id")
        .distinct()
        .join(seed_customers, "customer_id", "left"),
        "payers",
    )
    seed_count = payers.dropna(subset="seed").count()
    personalisation = payers.select(
        col("customer_id").alias("node"),
        (coalesce_zero("seed") / max(seed_count, 1)).alias("base"),
    )

    customer_scores, merchant_scores = bipartite_pagerank(
        edges, "customer_id", "merchant_id", personalisation, iterations, damping
    )
    scores = union_labelled(
        "party_type", {"CUSTOMER": customer_scores, "MERCHANT": merchant_scores}
    )
    return scores.withColumnsRenamed({"node": "party_id", "score": "risk_score"})
