"""Compact join keys for texts and rows, used to avoid shuffling the full text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash128(column: str) -> Column:
    """Return a 128-bit hash of a column. It is never null, and all nulls hash to the same value."""
    return F.struct(
        F.xxhash64(column).alias("high"), F.xxhash64(F.lit(1), column).alias("low")
    )


def document_key() -> Column:
    """Return a key that identifies a row by id and text. It sorts by ``doc_id``, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def wrap_with_keys(df: DataFrame, **keys: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add the given keys."""
    return df.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )
