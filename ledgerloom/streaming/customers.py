"""Maintain current customer details from a stream of updates that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.incremental.customers import KEY, NEWEST_UPDATE, customer_details
from ledgerloom.operators.merge import upsert_by_rank
from ledgerloom.sources.tables import Lakehouse, Table
from ledgerloom.streaming.runner import start_stream


def _table(lake: Lakehouse) -> Table:
    return lake.table("silver", "live_customer_details")


def maintain_customers(
    lake: Lakehouse, updates: DataFrame, customers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of ``updates`` into a table seeded from the silver ``customers`` on the first run.

    Each row stores its update timestamp, so a late-arriving older update never overwrites a newer
    one. Any update, even one with a null timestamp, takes precedence over the seed row.
    """
    target = _table(lake)
    if not target.exists():
        seed_columns = {
            "update_timestamp": lit(None).cast("timestamp"),
            "is_starting_row": lit(True),
        }
        target.replace(customer_details(customers).withColumns(seed_columns))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_by_rank(target, batch_df, [KEY], ["is_starting_row", *NEWEST_UPDATE])

    return start_stream(
        lake,
        "maintain_customers",
        updates.withColumn("is_starting_row", lit(False)),
        upsert_batch,
        every,
    )


def current_customers(lake: Lakehouse) -> DataFrame:
    """Return each customer's current details and the timestamp of the update that set them."""
    return _table(lake).read().drop("is_starting_row")
