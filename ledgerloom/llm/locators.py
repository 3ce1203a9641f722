"""Composite keys for documents whose ids may be null or non-unique.

A locator is a fixed-width string that combines a document's id with a hash of its text. Locators sort in id order
with nulls last, so the minimum locator in a group identifies its first document. Rows with the same id and text
share a locator and count as one document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    lower,
    lpad,
    min_by,
    nullif,
    struct,
    substring,
    to_json,
    xxhash64,
)

from ledgerloom.llm.tasks import text_or_empty

_SIGN_BIT = -(2**63)
_NULL_ID_SENTINEL = "n" * 16


def to_hex(column: Column | str) -> Column:
    """Format a 64-bit integer column as 16 lowercase hex digits."""
    return lower(lpad(F.hex(column), 16, "0"))


def locator() -> Column:
    """Build the ``locator`` column from ``doc_id`` and ``text``."""
    sortable_id = coalesce(
        to_hex(col("doc_id").cast("long").bitwiseXOR(_SIGN_BIT)), lit(_NULL_ID_SENTINEL)
    )
    return concat(sortable_id, to_hex(xxhash64(text_or_empty()))).alias("locator")


def extract_doc_id(column: str) -> Column:
    """Extract the document id from the locator in ``column``."""
    return (
        conv(nullif(substring(column, 1, 16), lit(_NULL_ID_SENTINEL)), 16, -10)
        .cast("long")
        .bitwiseXOR(_SIGN_BIT)
    )


def lookup_by_locator(documents: DataFrame, locators: DataFrame) -> DataFrame:
    """Return one full row of ``documents`` for each ``locator`` in ``locators``. Texts are shuffled only once.

    If several rows share a locator, the one whose non-text columns sort first as JSON is returned.
    """
    non_text_columns = [
        col("`" + name.replace("`", "``") + "`")
        for name in documents.columns
        if name != "text"
    ]
    keyed = documents.select(
        locator(),
        struct("*").alias("row"),
        to_json(struct(*non_text_columns)).alias("others"),
    )
    deduplicated = keyed.groupBy("locator").agg(min_by("row", "others").alias("row"))
    return deduplicated.join(locators.select("locator").distinct(), "locator").select(
        "row.*"
    )
