"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of every value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgerloom.entities import EntityTables
from ledgerloom.functions import utc
from ledgerloom.functions.measures import coalesce_zero
from ledgerloom.operators.frames import union_labelled

# 2**14 registers give distinct counts a standard error of 0.8 percent.
HLL_PRECISION = 14
# A KLL sketch of this size has a normalised rank error within 0.02 percent, at 99 percent confidence.
QUANTILE_SKETCH_SIZE = 16_384
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of tasks that partially merge a table's sketches before the final single-task merge.
MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return pmod(spark_partition_id(), MERGE_BUCKETS).alias("lane")


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashed first because the sketch would skip empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_PRECISION)


def estimate_id_cardinality(raw_tables: EntityTables) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of every id column."""
    estimates = {}
    for entity, df in raw_tables.items():
        id_columns = [entity.key, *(parent.key for parent in entity.parents)]
        partial_df = df.groupBy(_merge_bucket()).agg(
            *(count(column).alias(f"{column}_count") for column in id_columns),
            *(
                _distinct_sketch(column).alias(f"{column}_sketch")
                for column in id_columns
            ),
        )
        column_stats = [
            struct(
                lit(column).alias("column_name"),
                coalesce_zero(F.sum(f"{column}_count")).alias("present_records"),
                hll_sketch_estimate(hll_union_agg(f"{column}_sketch")).alias(
                    "approx_distinct"
                ),
            )
            for column in id_columns
        ]
        estimates[entity.name] = partial_df.agg(
            array(*column_stats).alias("ids")
        ).select(inline("ids"))
    return union_labelled("table_name", estimates)


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of successful amounts per transaction type and currency."""
    sketch = kll_sketch_agg_bigint(
        (col("amount") * 100).cast("long"), QUANTILE_SKETCH_SIZE
    )
    quantiles_in_cents = kll_sketch_get_quantile_bigint(
        "sketch", lit(list(QUANTILES.values()))
    )
    return (
        transactions.filter("status = 'SUCCESS' AND amount IS NOT NULL")
        .groupBy("transaction_type", "currency", _merge_bucket())
        .agg(count("*").alias("amounts"), sketch.alias("sketch"))
        .groupBy("transaction_type", "currency")
        .agg(
            F.sum("amounts").alias("amount_count"),
            kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumn("cents", quantiles_in_cents)
        .withColumns(
            {
                name: expr(f"CAST(cents[{i}] * 0.01 AS DECIMAL(18, 2))")
                for i, name in enumerate(QUANTILES)
            }
        )
        .drop("sketch", "cents")
    )


def active_customers(transactions: DataFrame) -> DataFrame:
    """Estimate the distinct customers and accounts with a successful transaction per month and channel."""
    return (
        transactions.filter("status = 'SUCCESS'")
        .groupBy(
            utc.month_start("transaction_timestamp").alias("transaction_month"),
            "channel",
            _merge_bucket(),
        )
        .agg(
            count("*").alias("transactions"),
            _distinct_sketch("customer_id").alias("customers"),
            _distinct_sketch("account_id").alias("accounts"),
        )
        .groupBy("transaction_month", "channel")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find the values of ``columns`` that occur in at least ``share`` of all rows, and none below ``share / 2``.

    A frequent-items sketch tracking ``n`` values has an error of at most ``3.5 / n`` of the row count. It is
    sized to keep that error under ``share / 5``, and the threshold is set midway between the two bounds.
    """
    max_items = round(20 / share)
    sketches = (
        expr(f"approx_top_k_accumulate({column}, {max_items}) AS {column}")
        for column in columns
    )
    merge_expr = f"approx_top_k_combine(sketch, {max_items})"
    return (
        df.groupBy(_merge_bucket())
        .agg(count("*").alias("row_count"), *sketches)
        .unpivot("row_count", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr(f"approx_top_k_estimate({merge_expr}, {max_items}) AS top"),
        )
        .selectExpr(
            "column_name", "row_count", "inline(top) AS (key_value, estimated_rows)"
        )
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") >= col("row_count") * 0.75 * share)
        )
        .drop("row_count")
    )
