"""Rewrite stored tables and round-trip tables through CSV."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from coursepulse.sources.catalog import Database
from coursepulse.sources.exchange import read_csv, write_csv
from coursepulse.sources.store import Store


def rewrite_table(
    store: Store, table_name: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Overwrite a table with the result of applying ``transform`` to it, and return the new rows.

    Use this in place of ``UPDATE`` and ``ALTER``. On failure, the table is left unchanged. An
    identity transform compacts a table with many appends into a single directory.
    """
    with store.commit() as commit:
        return commit.replace(table_name, transform(commit.read(table_name)))


def csv_roundtrip(
    df: DataFrame, folder: str, database: Database, table_name: str
) -> DataFrame:
    """Export a DataFrame as CSV to a new folder, load it into a catalog table, and return that table."""
    write_csv(df, folder)
    return database.create_table(
        table_name, read_csv(df.sparkSession, folder, df.schema)
    )
