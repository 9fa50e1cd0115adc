"""Entry points that run each audit on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from coursepulse.quality import (
    averages,
    consistency,
    constraints,
    deliveries,
    inventory,
)
from coursepulse.schemas import DETAIL_AVERAGES, RAW_LOG_SCHEMA, TOTAL_AVERAGE
from coursepulse.sources.catalog import Database
from coursepulse.sources.tables import (
    DEPARTMENTS,
    LOGS,
    read_department_lines,
    read_departments,
    read_facts,
    read_log_lines,
    read_logs,
    read_table,
    read_updates,
    resolve_table_locations,
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the log."""
    return inventory.count_rows(read_facts(spark, data_dir))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the log and department tables in a database and count the rows of each table."""
    database = Database.for_folder(spark, data_dir)
    for table in (LOGS, DEPARTMENTS):
        columns = read_table(spark, data_dir, table).columns
        database.register(
            table, resolve_table_locations(spark, data_dir, table), columns
        )
    return inventory.table_inventory(database)


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log's columns with their data types and non-null counts."""
    return inventory.column_inventory(read_logs(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate ids that prevent an archived department export from loading."""
    return constraints.primary_key_violations(read_department_lines(spark, data_dir))


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type mismatches per column in the archived log exports."""
    return constraints.type_violations(read_log_lines(spark, data_dir), RAW_LOG_SCHEMA)


def rows_with_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full log rows with a comma in ``s_all_avg``."""
    return averages.filter_rows_with_comma(read_logs(spark, data_dir), [TOTAL_AVERAGE])


def rows_with_any_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full log rows with a comma in any of the four detail averages."""
    return averages.filter_rows_with_comma(read_logs(spark, data_dir), DETAIL_AVERAGES)


def rows_with_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that the decimal comma repair would change."""
    return averages.rows_with_decimal_comma(read_logs(spark, data_dir))


def retype_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each string-typed average can be cast to float as is."""
    return averages.retype_audit(read_logs(spark, data_dir))


def running_average_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported averages that are inconsistent with the weekly counts."""
    return averages.running_average_audit(read_logs(spark, data_dir))


def duplicate_log_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (course, student, week) keys that are duplicated or contain a null."""
    return consistency.duplicate_log_weeks(read_logs(spark, data_dir))


def department_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the log and the department lookup table."""
    logs = read_facts(spark, data_dir)
    departments = read_departments(spark, data_dir)
    return consistency.department_link_audit(logs, departments)


def missing_log_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each enrolment's sequence of weeks."""
    return consistency.missing_log_weeks(read_facts(spark, data_dir))


def student_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students whose rows have conflicting attribute values."""
    return consistency.student_attribute_conflicts(read_facts(spark, data_dir))


def update_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of updates into the log and count the outcomes per batch."""
    logs = read_logs(spark, data_dir)
    updates = read_updates(spark, data_dir)
    return deliveries.update_outcome_audit(logs, updates)
