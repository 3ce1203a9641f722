"""Data profiling: row counts, nulls, categorical values, amounts and dates.

Each profile scans a table once, regardless of how many columns it covers.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
)

from ledgerloom.entities import (
    ACCOUNTS,
    ALERTS,
    BRANCHES,
    CUSTOMERS,
    MERCHANTS,
    TRANSACTIONS,
    Entity,
    EntityTables,
)
from ledgerloom.execution import map_concurrently
from ledgerloom.functions.cleaning import money
from ledgerloom.operators.frames import (
    from_values,
    combine_summaries,
    union_all,
    union_labelled,
)
from ledgerloom.sources.tables import Lakehouse

# The most business-critical column of each entity, apart from its key.
BUSINESS_COLUMNS = {
    CUSTOMERS: "kyc_status",
    ACCOUNTS: "customer_id",
    TRANSACTIONS: "amount",
    MERCHANTS: "risk_rating",
    ALERTS: "case_status",
}

# The categorical columns to monitor in the raw data and after cleaning.
RAW_CATEGORIES = {
    TRANSACTIONS: ("currency", "status", "source_system"),
    MERCHANTS: ("merchant_category",),
    ALERTS: ("severity",),
}
CLEAN_CATEGORIES = {
    CUSTOMERS: ("kyc_status", "risk_rating", "customer_segment", "gender"),
    ACCOUNTS: ("account_type", "status", "currency"),
    TRANSACTIONS: ("transaction_type", "channel", "status"),
    MERCHANTS: ("merchant_category",),
    BRANCHES: ("branch_type",),
    ALERTS: ("alert_type", "severity", "case_status"),
}


def table_totals(
    lake: Lakehouse, tables_by_layer: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Compute the current ``layer, table_name, row_count, control_total`` for the given tables in one job.

    The control total is the sum of a table's first amount column. It is null for bronze tables, which are uncleaned.
    """

    def read_amounts(table_index: int) -> tuple[DataFrame, bool]:
        layer, name = tables[table_index]
        df = lake.table(layer, name).read()
        amount_col = next(
            (
                column
                for column in df.columns
                if column.endswith("amount") and layer != "bronze"
            ),
            None,
        )
        amounts_df = df.selectExpr(
            f"{table_index} AS place",
            f"CAST({amount_col or 'NULL'} AS DECIMAL(38, 2)) AS amount",
        )
        return amounts_df, amount_col is not None

    tables = [
        (layer, name) for layer in tables_by_layer for name in tables_by_layer[layer]
    ]
    amount_dfs, has_control_total = zip(
        *map_concurrently(lake.spark, read_amounts, range(len(tables)))
    )
    totals = (
        union_all(amount_dfs)
        .groupBy("place")
        .agg(count("*").alias("count"), F.sum("amount").alias("total"))
    )
    table_metadata = from_values(
        lake.spark,
        [
            (table_index, *table, has_control_total[table_index])
            for table_index, table in enumerate(tables)
        ],
        "place int, layer string, table_name string, is_totalled boolean",
    )
    return table_metadata.join(totals, "place", "left").selectExpr(
        "layer",
        "table_name",
        "nvl(count, 0) AS row_count",
        "IF(is_totalled, nvl(total, 0), NULL) AS control_total",
    )


def row_counts(
    lake: Lakehouse, tables_by_layer: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return `table_totals` without the control total, so that no columns need to be read."""
    return table_totals(lake, tables_by_layer).drop("control_total")


def null_business_count_expr(entity: Entity) -> str:
    """Return a SQL aggregate expression that counts nulls in the entity's business-critical column."""
    null_predicate = (
        f"{BUSINESS_COLUMNS[entity]} IS NULL" if entity in BUSINESS_COLUMNS else "false"
    )
    return f"count_if({null_predicate}) AS null_business_records"


def load_profile(raw_tables: EntityTables) -> DataFrame:
    """Count rows, null keys and nulls in the business-critical column for each table."""
    profiles = {}
    for entity, df in raw_tables.items():
        profiles[entity.name] = df.selectExpr(
            "count(*) AS total_records",
            f"count_if({entity.key} IS NULL) AS null_key_records",
            null_business_count_expr(entity),
        )
    return union_labelled("table_name", profiles)


def null_profile(raw_tables: EntityTables) -> DataFrame:
    """Count nulls per column before and after cleaning. The difference is the number of values lost in conversion."""
    profiles = {}
    for entity, df in raw_tables.items():
        raw_and_clean_df = df.withColumns(
            {
                f"clean_{column}": rule(column)
                for column, rule in entity.cleaning.items()
            }
        )
        column_stats_sql = ", ".join(
            f"""struct(
                '{column}' AS column_name,
                count(*) AS total_records,
                count({column}) AS present_records,
                count(*) - count({column}) AS raw_nulls,
                count(*) - count(clean_{column}) AS standardised_nulls)"""
            for column in entity.columns
        )
        profiles[entity.name] = raw_and_clean_df.selectExpr(
            f"inline(array({column_stats_sql}))"
        )
    return union_labelled("table_name", profiles)


def value_distributions(
    tables: EntityTables, columns_by_entity: Mapping[Entity, Sequence[str]]
) -> DataFrame:
    """Count the occurrences of each value, including null, in the given columns of each table."""
    values = {
        entity.name: tables[entity].unpivot(
            [], list(columns), "column_name", "category_value"
        )
        for entity, columns in columns_by_entity.items()
    }
    return (
        union_labelled("table_name", values)
        .groupBy("table_name", "column_name", "category_value")
        .agg(count("*").alias("record_count"))
    )


def category_cardinality(raw_tables: EntityTables) -> DataFrame:
    """Count the distinct values in each categorical column before and after cleaning."""
    profiles = {}
    for entity, columns in CLEAN_CATEGORIES.items():
        column_name = col("column_name")
        clean_value = coalesce(
            *(
                when(column_name == column, entity.cleaning[column]("category_value"))
                for column in columns
            )
        )
        value_counts = value_distributions(raw_tables, {entity: columns}).withColumn(
            "clean_value", clean_value
        )
        profiles[entity.name] = value_counts.drop("table_name")
    return (
        union_labelled("table_name", profiles)
        .groupBy("table_name", "column_name")
        .agg(
            count("category_value").alias("raw_values"),
            count_distinct("clean_value").alias("clean_values"),
            expr(
                "sum(IF(category_value <> clean_value, record_count, 0)) AS respelled_records"
            ),
        )
    )


def amount_range(raw_transactions: DataFrame) -> DataFrame:
    """Return one row with counts of negative and zero raw amounts, and statistics for those that convert to money."""
    return raw_transactions.withColumn("money", money("amount")).selectExpr(
        "count_if(amount < 0) AS negative_amounts",
        "count_if(amount = 0) AS zero_amounts",
        "min(money) AS minimum_amount",
        "max(money) AS maximum_amount",
        "avg(money) AS average_amount",
        "count_if(money <= 0) AS non_positive_amounts",
    )


def count_domain_violations(silver_tables: EntityTables, now: datetime) -> DataFrame:
    """Return one row counting birth dates, account openings and alerts after ``now``, and negative credit limits."""
    today = now.astimezone(timezone.utc).date()
    is_invalid_account = (col("opening_date") > today) | (col("credit_limit") < 0)
    return combine_summaries(
        silver_tables[CUSTOMERS].agg(
            F.min("date_of_birth").alias("earliest_dob"),
            F.max("date_of_birth").alias("latest_dob"),
            count_if(col("date_of_birth") > today).alias("future_dob_records"),
        ),
        silver_tables[ACCOUNTS].agg(
            count_if(is_invalid_account).alias("invalid_account_records")
        ),
        silver_tables[ALERTS].agg(
            count_if(col("alert_timestamp") > now).alias("future_alerts")
        ),
    )
