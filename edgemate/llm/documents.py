"""Helpers for building document keys and passing the caller's extra columns through operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def document_key() -> Column:
    """Build a ``key`` struct from the document id and text hash. It sorts by id, nulls last.

    The key is never null, so it is safe to join on. The text hash keeps rows with duplicate or
    null ids from mixing their results or skewing one partition.
    """
    fields = (
        col("doc_id").isNull().alias("no_id"),
        doc_id(),
        xxhash64("text").alias("digest"),
    )
    return struct(*fields).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``, nesting the input columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))
