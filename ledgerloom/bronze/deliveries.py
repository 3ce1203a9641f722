"""Ingest the transaction files that source systems deliver between full loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from ledgerloom.sources.delivery_lines import numbered, parse_lines, scan_files
from ledgerloom.sources.tables import Lakehouse, Table


def loaded_table(lake: Lakehouse) -> Table:
    """Return the bronze table of delivered transactions, with their ``source_file`` and ingestion timestamp."""
    return lake.table("bronze", "delivered_transactions")


def malformed_table(lake: Lakehouse) -> Table:
    """Return the quarantine table of malformed lines, with their position and rejection reason."""
    return lake.table("quarantine", "malformed_lines")


def route_lines(lake: Lakehouse, lines_df: DataFrame) -> dict[Table, DataFrame]:
    """Parse numbered lines and return the valid and rejected rows, keyed by target table."""
    valid_df, rejected_df = parse_lines(lines_df)
    return {
        loaded_table(lake): valid_df.withColumn(
            "ingestion_timestamp", current_timestamp()
        ),
        malformed_table(lake): rejected_df,
    }


def load_files(lake: Lakehouse, source_dir: str) -> None:
    """Overwrite the bronze and quarantine tables with the contents of all CSV files under ``source_dir``."""
    with numbered(scan_files(lake.spark.read, source_dir)) as lines_df:
        for table, df in route_lines(lake, lines_df).items():
            table.replace(df)
