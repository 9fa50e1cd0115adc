"""Batch jobs that read their input tables from a data directory.

Jobs that write output take a ``target`` store, which defaults to a new store in the shared
directory. Jobs that read CSV files are in ``loading`` and ``reporting``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coursepulse.plans import cleaning, loading, reporting, tables, updates
from coursepulse.schemas import DETAIL_AVERAGES, TOTAL_AVERAGE
from coursepulse.sources.catalog import Database
from coursepulse.sources.scratch import create_scratch_dir
from coursepulse.sources.store import Store
from coursepulse.sources.tables import (
    LOGS,
    TYPED_LOGS,
    read_departments,
    read_facts,
    read_log_lines,
    read_logs,
    read_updates,
)


def quarantine_log_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the valid records of the archived log exports, and return the invalid ones."""
    return loading.load_valid_log_records(
        Store(spark, target), read_log_lines(spark, data_dir)
    )


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log to a table in a new database, and read it back by name."""
    return Database.new(spark).create_table(LOGS, read_logs(spark, data_dir))


def logs_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as CSV, load it into a table in a new database, and read it back."""
    export_dir = create_scratch_dir(spark, "export")
    database = Database.new(spark)
    try:
        return tables.csv_roundtrip(
            read_logs(spark, data_dir), str(export_dir), database, LOGS
        )
    finally:
        export_dir.remove()


def fix_decimal_comma_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with decimal commas replaced by dots in ``s_all_avg`` only."""
    return cleaning.fix_decimal_commas(read_logs(spark, data_dir), [TOTAL_AVERAGE])


def fix_decimal_comma_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with decimal commas replaced by dots in the four detail averages."""
    return cleaning.fix_decimal_commas(read_logs(spark, data_dir), DETAIL_AVERAGES)


def fix_decimal_comma_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with decimal commas replaced by dots in all five averages, without writing it."""
    return cleaning.fix_decimal_commas(read_logs(spark, data_dir))


def to_real_strict(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the log with ``s_all_avg`` cast to float.

    Rows with empty or malformed values are quarantined, or fail the job if ``strict``.
    """
    return _cast_and_store_logs(
        Store(spark, target), read_logs(spark, data_dir), [TOTAL_AVERAGE], strict
    )


def to_real_blank_as_null(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the log with the four detail averages cast to float.

    Rows with malformed values are quarantined, or fail the job if ``strict``.
    """
    return _cast_and_store_logs(
        Store(spark, target), read_logs(spark, data_dir), DETAIL_AVERAGES, strict
    )


def retype_with_fault_report(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Cast the total average, then the detail averages, and return each cast error with its reason."""
    logs = read_logs(spark, data_dir)
    return cleaning.cast_averages_in_steps(
        Store(spark, target), logs=logs, strict=strict
    )


def rebuild_running_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolment's weekly counters, with all five averages recomputed from them."""
    return cleaning.rebuild_running_averages(read_facts(spark, data_dir))


def repair_decimal_commas(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the log with decimal commas replaced by dots."""
    return cleaning.repair_decimal_commas(
        Store(spark, target), read_logs(spark, data_dir)
    )


def clean_logs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the log with averages cast to float, quarantining invalid rows."""
    return cleaning.clean_logs(Store(spark, target), read_logs(spark, data_dir)).typed


def clean_batches_strict(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean or reject each update batch atomically, and return the batch audit table."""
    return cleaning.clean_batches(Store(spark, target), read_updates(spark, data_dir))


def merge_log_updates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge late-arriving and corrected rows into the log, then write and return it."""
    updates_df = read_updates(spark, data_dir)
    logs = read_logs(spark, data_dir)
    return updates.merge_log_updates(Store(spark, target), updates_df, logs)


def refresh_weekly_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the updates to the stored weekly report per department, and return it."""
    logs = read_facts(spark, data_dir)
    updates_df = read_updates(spark, data_dir)
    return updates.refresh_weekly_activity(Store(spark, target), logs, updates_df)


def semester_report_pack(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the standard semester reports, and return their headline metrics."""
    logs = read_facts(spark, data_dir)
    departments = read_departments(spark, data_dir)
    return reporting.semester_report_pack(Store(spark, target), logs, departments)


def _cast_and_store_logs(
    store: Store, logs: DataFrame, columns: Sequence[str], strict: bool
) -> DataFrame:
    with store.commit() as commit:
        cleaning.write_cleaned_logs(commit, logs, columns, strict)
        return commit.read(TYPED_LOGS)
