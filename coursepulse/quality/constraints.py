"""Type and key constraints that an export must satisfy before it is loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursepulse.functions.predicates import all_not_null
from coursepulse.operators.columns import profile_columns
from coursepulse.operators.records import (
    validate_records,
    parse_fields,
    is_valid,
    drop_headers,
)
from coursepulse.schemas import DEPARTMENT_SCHEMA


def find_key_violations(
    df: DataFrame,
    key_columns: Sequence[str],
    within: Sequence[str] = (),
    counted: Column | None = None,
) -> DataFrame:
    """Find null or duplicate keys in each ``within`` group, with their ``row_count``.

    If ``counted`` is given, only rows that satisfy that condition are considered.
    """
    row_count = F.count("*") if counted is None else F.count_if(counted)
    key_counts = df.groupBy(*within, *key_columns).agg(row_count.alias("row_count"))
    return key_counts.filter(
        F.col("row_count") > F.when(all_not_null(*key_columns), 1).otherwise(0)
    )


def primary_key_violations(lines: DataFrame) -> DataFrame:
    """Find null and duplicate ids among the valid records of each department export."""
    records = validate_records(drop_headers(lines), DEPARTMENT_SCHEMA)
    return find_key_violations(records, ["id"], within=["file_id"], counted=is_valid())


def type_violations(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count type mismatches per column, over the records that can be split into fields."""
    return profile_columns(
        parse_fields(drop_headers(lines), schema),
        schema.names,
        lambda name: {
            "bad_count": F.count_if(F.get("misfits", schema.names.index(name)))
        },
    )
