"""Readers for the input tables of a data directory.

A table is a Parquet file or directory named ``<table>.parquet``. The root of a ``Store`` is also a
valid data directory, so every batch query can run on the output of the load jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coursepulse import schemas
from coursepulse.sources.files import SharedPath, escape_glob_path
from coursepulse.sources.store import Store

LOGS = "user_logs"
DEPARTMENTS = "departments"
UPDATES = "log_updates"
LOG_LINES = "log_csv_lines"
DEPARTMENT_LINES = "department_csv_lines"
REVIEWED_LOGS = "reviewed_logs"
ACCOUNT_REVIEWS = "account_reviews"
TYPED_LOGS = "typed_logs"
REJECTED_LOGS = "rejected_logs"

# Store tables that are registered in the Spark catalog for analysts.
NAMED_TABLES = (LOGS, DEPARTMENTS, TYPED_LOGS, REJECTED_LOGS)


def table_path(data_dir: str, table: str) -> str:
    """Return the table's path in a plain data directory."""
    return f"{data_dir}/{table}.parquet"


def resolve_table_locations(
    spark: SparkSession, data_dir: str, table: str
) -> list[str]:
    """Return the Parquet paths of a table in a data directory or store."""
    parquet_path = SharedPath(spark, table_path(data_dir, table))
    return (
        [str(parquet_path)]
        if parquet_path.exists()
        else Store(spark, data_dir).current().folders(table)
    )


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full log as stored. The averages are strings if raw and floats if cleaned."""
    return read_table(spark, data_dir, LOGS)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log without its averages. The remaining columns are unchanged by cleaning."""
    return read_table(spark, data_dir, LOGS, schemas.FACT_SCHEMA)


def read_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the department lookup table."""
    return read_table(spark, data_dir, DEPARTMENTS, schemas.DEPARTMENT_SCHEMA)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the late-arriving and corrected log rows."""
    return read_table(spark, data_dir, UPDATES, schemas.UPDATE_SCHEMA)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of the log CSV exports."""
    return read_table(spark, data_dir, LOG_LINES, schemas.EXPORT_LINE_SCHEMA)


def read_department_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of the department CSV exports."""
    return read_table(spark, data_dir, DEPARTMENT_LINES, schemas.EXPORT_LINE_SCHEMA)


def read_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table from a data directory or store, projected to ``schema`` if given."""
    parquet_path = SharedPath(spark, table_path(data_dir, table))
    if not parquet_path.exists():
        stored_df = Store(spark, data_dir).read(table)
        return stored_df if schema is None else stored_df.select(*schema.names)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(escape_glob_path(parquet_path))
