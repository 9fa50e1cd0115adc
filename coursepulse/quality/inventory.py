"""Inventory of loaded tables and columns, with row and non-null counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.columns import profile_columns
from coursepulse.sources.catalog import Database


def count_rows(table: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the table's ``row_count``."""
    return table.agg(F.count("*").alias("row_count"))


def table_inventory(database: Database) -> DataFrame:
    """Return the name and row count of every table registered in the database."""
    counts = [
        count_rows(table).select(F.lit(name).alias("table_name"), "row_count")
        for name, table in database.tables().items()
    ]
    if not counts:
        return database.spark.createDataFrame([], "table_name string, row_count long")
    return reduce(DataFrame.unionByName, counts)


def column_inventory(table: DataFrame) -> DataFrame:
    """Return each column's position, name, data type and non-null count."""
    data_types = dict(table.dtypes)
    positions = {
        column: position for position, column in enumerate(data_types, start=1)
    }

    def build_metrics(column: str) -> Mapping[str, Column]:
        return {
            "position": F.lit(positions[column]),
            "data_type": F.lit(data_types[column]),
            "non_null_count": F.count(column),
        }

    return profile_columns(table, table.columns, build_metrics).select(
        "position",
        F.lower("column_name").alias("column_name"),
        "data_type",
        "non_null_count",
    )
