"""Builders for small test tables and files. All values are synthetic."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursepulse.schemas import LOG_COLUMNS, RAW_LOG_SCHEMA, UPDATE_SCHEMA

SEMESTER_START = datetime(2024, 2, 5, tzinfo=timezone.utc)


def log(courseid=None, userid=None, num_week=None, s_all=None, **others) -> dict:
    """Build a log row. Unspecified columns are null."""
    base_fields = {
        "courseid": courseid,
        "userid": userid,
        "num_week": num_week,
        "s_all": s_all,
    }
    return dict.fromkeys(LOG_COLUMNS) | base_fields | others


def update(update_id: int, day: float | None, row: dict, batch_id: int = 1) -> dict:
    """Build an update made on the given semester day. ``day=None`` gives a null ``changed_at``."""
    changed_at = None if day is None else SEMESTER_START + timedelta(days=day)
    timestamps = {
        "changed_at": changed_at,
        "received_at": SEMESTER_START + timedelta(days=30),
    }
    return {"update_id": update_id, "batch_id": batch_id, **timestamps, **row}


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_log_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, RAW_LOG_SCHEMA)


def make_update_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, UPDATE_SCHEMA)


def write_parquet(path: Path, rows: Iterable, schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def csv_line(values: Iterable, quote_all: bool = False) -> str:
    """Format the values as one correctly quoted CSV record."""

    def format_field(value) -> str:
        if value is None:
            return ""
        text = str(value)
        needs_quotes = quote_all or not text or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, values))


def write_export(
    path: Path, records: Iterable, header: str = "header", end: str = "\n"
) -> None:
    """Write a CSV file from log rows (dicts) or preformatted lines."""
    lines = [
        header,
        *(r if isinstance(r, str) else csv_line(r.values()) for r in records),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override session config for the duration of the block."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
