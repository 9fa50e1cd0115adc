"""Validate CSV exports and load them into tables.

Each file is loaded completely or not at all, and a manifest records its status.

All log loads share one manifest. It identifies a file by its file ID, or by its path relative to
the export folder if it has no ID, so an export is loaded only once even if its folder moves.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from coursepulse import schemas
from coursepulse.operators.joins import Lookup
from coursepulse.operators.records import validate_records, is_record, is_valid
from coursepulse.quality.constraints import find_key_violations
from coursepulse.quality.inventory import count_rows
from coursepulse.sources.catalog import Database
from coursepulse.sources.exports import summarize_files, list_exports, read_export_lines
from coursepulse.sources.scratch import materialize, scratch_scope
from coursepulse.sources.store import Commit, Store, Snapshot
from coursepulse.sources.tables import DEPARTMENTS, LOGS, NAMED_TABLES

LOG_MANIFEST = "log_files"
CONFLICTING_FILES = "clashing_log_files"
DEPARTMENT_MANIFEST = "department_files"
INVALID_RECORDS = "invalid_log_records"

# SALVAGED means a permissive load stored the file's valid records and quarantined the rest.
LOADED = "loaded"
REFUSED = "refused"
SALVAGED = "salvaged"

MANIFEST_SCHEMA = schemas.build_schema(
    export=StringType(),
    file=StringType(),
    name=StringType(),
    bytes=LongType(),
    file_id=LongType(),
    record_count=LongType(),
    invalid_count=LongType(),
    first_invalid_line=LongType(),
    status=StringType(),
)

_MAX_LOGGED_FILES = 10

logger = logging.getLogger(__name__)


def load_logs(store: Store, folder: str) -> DataFrame:
    """Append a folder's valid log exports to the raw log table, and return that table.

    Files that are already loaded are not read. Rejected files are revalidated, so they can be fixed
    in place. Files that share a file ID, or reuse the ID of a loaded file with a different name or
    size, are skipped, logged and listed in ``CONFLICTING_FILES``.
    """
    with store.commit() as commit:
        add_log_files(commit, folder)
        return commit.read(LOGS)


def load_departments(store: Store, folder: str) -> DataFrame:
    """Overwrite the department lookup table with the folder's latest valid export, and return it."""
    with store.commit() as commit:
        add_department_files(commit, folder)
        return commit.read(DEPARTMENTS)


def bootstrap_database(
    store: Store,
    log_folder: str,
    department_folder: str,
    database: Database | None = None,
) -> DataFrame:
    """Load the log and department exports, register both tables, and return ``load_audit``.

    The catalog tables then stay in sync with every load, merge and repair in the store, and the
    cleaned log is registered too. Rerunning loads only new files.
    """
    with store.commit() as commit:
        add_log_files(commit, log_folder)
        add_department_files(commit, department_folder)
        database = (
            database
            or store.refresh_names()
            or Database.for_folder(store.spark, store.root)
        )
        commit.name_tables(database, NAMED_TABLES)
    return load_audit(commit)


@scratch_scope()
def load_valid_log_records(store: Store, lines: DataFrame) -> DataFrame:
    """Load permissively: append valid records to the raw log and quarantine the rest.

    ``lines`` must match ``schemas.EXPORT_LINE_SCHEMA``. Files ingested by any earlier load are
    skipped, while previously rejected files have their valid records loaded. Returns the quarantine
    table, which holds each invalid record with its location and rejection reason.
    """
    with store.commit() as commit:
        if LOG_MANIFEST in commit.tables:
            loaded_ids_df = (
                commit.read(LOG_MANIFEST)
                .filter(F.col("status") != REFUSED)
                .select("file_id")
            )
            lines = Lookup.of(loaded_ids_df, ["file_id"]).join(lines, "left_anti")
        validated_df = materialize(validate_records(lines, schemas.RAW_LOG_SCHEMA))
        is_invalid = is_record() & ~is_valid()
        commit.append(
            LOGS,
            validated_df.filter(is_record() & is_valid()).select(*schemas.LOG_COLUMNS),
        )
        quarantined_df = validated_df.filter(is_invalid).select(
            *lines.columns, "reason", "column_name"
        )
        commit.append(INVALID_RECORDS, quarantined_df)
        file_stats_df = validated_df.groupBy("file_id").agg(
            F.count_if(is_record()).alias("record_count"),
            F.count_if(is_invalid).alias("invalid_count"),
            F.min(F.when(is_invalid, F.col("line_no"))).alias("first_invalid_line"),
            F.when(F.bool_or(is_invalid), SALVAGED).otherwise(LOADED).alias("status"),
        )
        entries_df = file_stats_df.withColumn(
            "export", F.col("file_id").cast("string")
        ).to(MANIFEST_SCHEMA)
        commit.upsert(LOG_MANIFEST, entries_df, ["export"])
        return commit.read(INVALID_RECORDS)


@scratch_scope()
def add_log_files(
    commit: Commit, folder: str, only: Sequence[str] | None = None
) -> None:
    """Validate the folder's log files that are not loaded yet, and append the valid ones.

    If ``only`` is given, only the files at those paths are considered.
    """
    files_df = materialize(
        _compare_with_manifest(commit, list_exports(commit.spark, folder, only))
    )
    # Safe to collect: these are file paths, which Spark holds on the driver for any scan.
    listed_files = (
        files_df.filter("clashes OR due").select("location", "clashes", "due").collect()
    )
    if any(file.clashes for file in listed_files):
        conflicts_df = files_df.filter("clashes").select("file", "file_id", "bytes")
        commit.upsert(CONFLICTING_FILES, conflicts_df, ["file"])
        _warn_about_files(conflicts_df, "claim another's number", CONFLICTING_FILES)
    pending_paths = [file.location for file in listed_files if file.due]
    if not pending_paths and LOG_MANIFEST in commit.tables:
        return

    validated_df = validate_records(
        read_export_lines(commit.spark, *pending_paths), schemas.RAW_LOG_SCHEMA
    )
    parts = commit.write_sections(
        LOGS, validated_df, F.when(is_valid(), "valid").otherwise("invalid")
    )
    validated_df = commit.scan(list(parts.values()), validated_df.schema)
    file_stats_df = materialize(validate_files(validated_df))
    if file_stats_df.filter(
        (F.col("status") == REFUSED) | F.col("passes_for_record")
    ).isEmpty():
        # The valid lines are exactly the rows to load, so reuse the parts already written.
        parts.pop("invalid", None)
        commit.append_parts(LOGS, schemas.RAW_LOG_SCHEMA, list(parts.values()))
    else:
        commit.append(
            LOGS,
            get_accepted_records(validated_df, file_stats_df).select(
                *schemas.LOG_COLUMNS
            ),
        )
        warn_rejected_files(file_stats_df, LOG_MANIFEST)
    entries_df = (
        files_df.drop("file_id")
        .join(file_stats_df, "file")
        .select(*MANIFEST_SCHEMA.names)
    )
    commit.upsert(LOG_MANIFEST, entries_df, ["export"])


@scratch_scope()
def add_department_files(commit: Commit, folder: str) -> None:
    """Validate the folder's department exports, and store the latest valid one.

    An export is valid if all its records are valid and its IDs are unique and non-null. If no
    export is valid, any existing lookup table is kept.
    """
    lines = read_export_lines(commit.spark, folder)
    validated_df = materialize(validate_records(lines, schemas.DEPARTMENT_SCHEMA))
    file_stats = Lookup.of(summarize_files(validated_df), ["file"])
    valid_df = file_stats.join(validated_df).filter(
        is_valid() & (F.col("serial") != F.col("header"))
    )
    key_violations_df = (
        find_key_violations(valid_df, ["id"], within=["file"]).groupBy("file").count()
    )
    manifest_df = file_stats.rows.drop("header", "passes_for_record").join(
        key_violations_df, "file", "left"
    )
    manifest_df = manifest_df.withColumn("bad_key_count", F.zeroifnull("count")).drop(
        "count"
    )
    manifest_df = _with_status(manifest_df, "invalid_count", "bad_key_count")
    manifest_df = commit.replace(DEPARTMENT_MANIFEST, manifest_df)
    warn_rejected_files(manifest_df, DEPARTMENT_MANIFEST)

    valid_files_df = manifest_df.filter(F.col("status") == LOADED)
    latest_file = valid_files_df.orderBy(
        F.desc_nulls_last("file_id"), F.desc("file")
    ).first()
    if latest_file or DEPARTMENTS not in commit.tables:
        departments_df = valid_df.filter(
            F.col("file") == (latest_file and latest_file.file)
        )
        commit.replace(
            DEPARTMENTS, departments_df.select(*schemas.DEPARTMENT_SCHEMA.names)
        )


def validate_files(validated_df: DataFrame) -> DataFrame:
    """Return the ``summarize_files`` output for validated log lines, with each file's ``status``."""
    return _with_status(summarize_files(validated_df), "invalid_count")


def get_accepted_records(
    validated_df: DataFrame, file_stats_df: DataFrame
) -> DataFrame:
    """Return the records of the files that ``validate_files`` accepted, excluding header lines."""
    headers_df = file_stats_df.filter(F.col("status") == LOADED).select(
        "file", "file_id", "header"
    )
    return (
        Lookup(headers_df, ["file"])
        .join(validated_df)
        .filter(F.col("serial") != F.col("header"))
    )


def warn_rejected_files(manifest_df: DataFrame, table_name: str) -> None:
    """Log a manifest's first few rejected files, if any, and the table that lists them all."""
    _warn_about_files(get_rejected_files(manifest_df), "were refused", table_name)


def get_rejected_files(manifest_df: DataFrame) -> DataFrame:
    """Return a manifest's rejected files, with their record counts and first invalid line."""
    return manifest_df.filter(F.col("status") == REFUSED)


def load_audit(tables: Snapshot) -> DataFrame:
    """Return load metrics for the log and department tables.

    Reports accepted and rejected files, row and column counts, and rows that match the other table.
    """
    logs = tables.read(LOGS)
    departments = tables.read(DEPARTMENTS)
    join_condition = F.col("depart") == F.col("id")

    def audit_table(
        table_name: str, manifest_name: str, df: DataFrame, other_df: DataFrame
    ) -> DataFrame:
        file_counts_df = tables.read(manifest_name).agg(
            F.count_if(F.col("status") == LOADED).alias("files_accepted"),
            F.count_if(F.col("status") == REFUSED).alias("files_refused"),
        )
        return file_counts_df.select(
            F.lit(table_name).alias("table_name"),
            "*",
            count_rows(df).scalar().alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            count_rows(df.join(other_df, join_condition, "left_semi"))
            .scalar()
            .alias("joined_rows"),
        )

    return audit_table(LOGS, LOG_MANIFEST, logs, departments).unionByName(
        audit_table(
            DEPARTMENTS,
            DEPARTMENT_MANIFEST,
            departments,
            logs.select("depart").distinct(),
        )
    )


def _compare_with_manifest(commit: Commit, files_df: DataFrame) -> DataFrame:
    """Add each file's manifest key (``export``), conflict flag (``clashes``) and pending flag (``due``)."""
    manifest_df = commit.read(LOG_MANIFEST, if_absent=MANIFEST_SCHEMA).filter(
        F.col("status") != REFUSED
    )
    loaded_df = manifest_df.select("export", F.struct("name", "bytes").alias("taken"))
    manifest_key = F.coalesce(
        F.col("file_id").cast("string"), F.concat(F.lit("/"), "name")
    )
    # Permissive loads read archived lines, so their manifest entries have no file name or size.
    metadata_differs = F.isnotnull("taken.name") & (
        F.col("taken") != F.struct("name", "bytes")
    )
    has_duplicate_key = F.isnull("taken.name") & (
        F.count("*").over(Window.partitionBy("export")) > 1
    )
    return (
        files_df.withColumn("export", manifest_key)
        .join(loaded_df, "export", "left")
        .withColumn("clashes", metadata_differs | has_duplicate_key)
        .withColumn("due", F.isnull("taken") & ~F.col("clashes"))
    )


def _with_status(file_stats_df: DataFrame, *error_count_columns: str) -> DataFrame:
    error_count = sum(F.col(column) for column in error_count_columns)
    return file_stats_df.withColumn(
        "status", F.when(error_count == 0, LOADED).otherwise(REFUSED)
    )


def _warn_about_files(files_df: DataFrame, reason: str, table_name: str) -> None:
    if sample_rows := files_df.take(_MAX_LOGGED_FILES):
        paths = "\n".join(row.file for row in sample_rows)
        logger.warning(
            "Files %s. The table %s lists all, among them:\n%s",
            reason,
            table_name,
            paths,
        )
