"""Read transaction CSV files line by line so that malformed lines can be quarantined intact.

Spark's CSV parser silently repairs stray quotes and drops blank lines. Ingestion needs to be stricter:
every line is either loaded exactly or rejected with its line number. Lines are therefore validated
and split with regular expressions generated from the declared transaction schema.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    split,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType

from ledgerloom.entities import TRANSACTIONS
from ledgerloom.execution import cached

# Possessive quantifiers keep matching time linear and avoid stack overflows on lines of any length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER = r" *+[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"
_NUMERIC_FIELD = rf'(?:"(?:{_NUMBER})?+"|(?:{_NUMBER})?+)'

_SCHEMA = TRANSACTIONS.raw_schema
_WELL_FORMED_LINE = ",".join(_FIELD for _ in _SCHEMA)
_LOADABLE_LINE = ",".join(
    _NUMERIC_FIELD if field.dataType == DoubleType() else _FIELD for field in _SCHEMA
)


def scan_files(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Read the lines of all files under ``input_dir``, each with its source file and input split offset."""
    lines_df = reader.schema("line_text string").text(
        input_dir, lineSep="\n", recursiveFileLookup=True
    )
    return lines_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text) AS line_text",
    )


@contextmanager
def numbered(scanned_df: DataFrame) -> Iterator[DataFrame]:
    """Add line numbers to the result of `scan_files` and yield ``file_name, line_number, line_text``.

    Lines are numbered within each split and offset by the line count of the preceding splits, so even a
    single large file is read in parallel and never sorted. The scan is cached for the duration of the
    ``with`` block because both steps must see the same splits.

    A large file may arrive as chunks with the same name, each in a ``first_line=<number>`` directory that gives
    its starting line in the original file. In that case, only the first chunk has the header.
    """
    first_line = regexp_extract("file_path", r"/first_line=(\d+)/[^/]*\z", 1).try_cast(
        "long"
    )
    chunk_offset = coalesce(first_line - 1, lit(0))
    split_window = Window.partitionBy("file_path").orderBy("split_start")
    with cached(
        scanned_df.withColumn("position", monotonically_increasing_id())
    ) as lines_df:
        split_offsets_df = (
            lines_df.groupBy("file_path", "split_start")
            .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
            .withColumn(
                "shift",
                chunk_offset + F.sum("lines").over(split_window) - col("last_position"),
            )
        )
        with cached(split_offsets_df):
            yield lines_df.join(
                split_offsets_df, ["file_path", "split_start"], "left"
            ).selectExpr("file_name", "position + shift AS line_number", "line_text")


def parse_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse numbered lines and return the raw transactions (with ``source_file``) and the rejected lines.

    Headers and empty lines are excluded from both. A rejected line keeps its line number and text, and
    gets a ``rejection_reason``: WRONG_FIELD_COUNT, which includes misplaced quotes, or BAD_AMOUNT.
    Rejected lines are rare, so they are rebalanced to avoid writing one small file per task.
    """
    line_text = col("line_text")
    records_df = lines_df.filter("line_number <> 1 AND line_text <> ''")
    is_valid = line_text.rlike(rf"\A{_LOADABLE_LINE}\z")
    reason = when(line_text.rlike(rf"\A{_WELL_FORMED_LINE}\z"), "BAD_AMOUNT").otherwise(
        "WRONG_FIELD_COUNT"
    )
    rejected_df = records_df.filter(~is_valid).withColumn("rejection_reason", reason)
    return _parse_transactions(records_df.filter(is_valid)), rejected_df.hint(
        "rebalance"
    )


def _parse_transactions(lines_df: DataFrame) -> DataFrame:
    text = col("line_text")
    quoted_fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD}),"))
    fields_df = lines_df.withColumn(
        "fields", when(text.contains('"'), quoted_fields).otherwise(split(text, ","))
    )
    column_exprs = [
        f"CAST({_unquote_field_expr(f'fields[{index}]')} AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(_SCHEMA)
    ]
    return fields_df.selectExpr(*column_exprs, "file_name AS source_file")


def _unquote_field_expr(field: str) -> str:
    return f"""
        CASE
            WHEN {field} IN ('', '""') THEN NULL
            WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
            ELSE {field}
        END"""
