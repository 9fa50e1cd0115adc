"""Run each streaming job on a table in a data directory until all available input is processed.

When rerun with the same ``target``, a query reads only the files added since the last run. Without
a target it uses a new store in the scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from coursepulse.schemas import FACT_SCHEMA, UPDATE_SCHEMA
from coursepulse.sources.store import Store
from coursepulse.sources.tables import LOGS, UPDATES, read_departments, table_path
from coursepulse.streaming import ingest, monitors
from coursepulse.streaming.runner import read_parquet_stream


def _read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, LOGS), FACT_SCHEMA)


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, UPDATES), UPDATE_SCHEMA)


def stream_clean_updates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the deduplicated valid updates, with the averages cast to float."""
    store = Store(spark, target)
    ingest.start_update_cleaning(
        _read_update_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(ingest.CLEAN_UPDATES)


def stream_latest_log_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the latest version received for each course, student and week."""
    store = Store(spark, target)
    ingest.start_latest_log_rows_stream(
        _read_update_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(ingest.LATEST_LOG_ROWS)


def stream_daily_intake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return update counts and arrival delays per change date."""
    store = Store(spark, target)
    monitors.start_daily_intake_stream(
        _read_update_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(monitors.DAILY_INTAKE)


def stream_funding_week_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the current mean activity by funding type and week."""
    store = Store(spark, target)
    monitors.start_funding_week_activity_stream(
        _read_log_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(monitors.FUNDING_WEEK_ACTIVITY)


def stream_department_grades(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the current student count by department and grade."""
    store = Store(spark, target)
    departments_df = read_departments(spark, data_dir)
    monitors.start_department_grades_stream(
        _read_log_stream(spark, data_dir), departments_df, store
    ).awaitTermination()
    return store.read(monitors.DEPARTMENT_GRADES)


def stream_shared_courses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the current list of jointly taught courses."""
    store = Store(spark, target)
    departments_df = read_departments(spark, data_dir)
    monitors.start_shared_courses_stream(
        _read_log_stream(spark, data_dir), departments_df, store
    ).awaitTermination()
    return store.read(monitors.SHARED_COURSES)


def stream_idle_enrolments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the current list of idle enrolments."""
    store = Store(spark, target)
    monitors.start_idle_enrolments_stream(
        _read_log_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(monitors.IDLE_ENROLMENTS)
