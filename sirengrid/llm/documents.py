"""Helpers for selecting the ID and text columns that the text operators read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from sirengrid.functions.parsing import quoted


def quoted_col(name: str) -> Column:
    """Return a column by its literal name, which may contain dots or backticks."""
    return col(quoted(name))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return docs.select(
        quoted_col(id_column).cast("bigint").alias("doc_id"),
        quoted_col(text_column).cast("string").alias("text"),
    )


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a null-safe join key that distinguishes different texts with the same ID."""
    return struct(
        quoted_col(id_column).cast("bigint").alias("doc_id"),
        xxhash64(quoted_col(text_column)).alias("text_hash"),
    )
