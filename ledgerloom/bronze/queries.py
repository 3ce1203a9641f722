"""Bronze jobs that run on a directory of raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.bronze.deliveries import malformed_table
from ledgerloom.sources.delivery_lines import parse_lines
from ledgerloom.sources.extracts import read_file_lines
from ledgerloom.sources.tables import Lakehouse


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every malformed line in the delivered CSV files, with its position and rejection reason."""
    _, rejected_df = parse_lines(read_file_lines(spark, data_dir))
    return malformed_table(Lakehouse.fresh(spark)).replace(rejected_df)
