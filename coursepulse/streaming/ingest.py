"""Streaming ingestion and cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.operators.versions import VERSION_COLUMNS, get_latest_updates
from coursepulse.plans.cleaning import get_invalid_rows, cast_valid_rows
from coursepulse.plans.loading import (
    MANIFEST_SCHEMA,
    LOG_MANIFEST,
    REFUSED,
    add_log_files,
)
from coursepulse.schemas import LOG_COLUMNS, LOG_KEY
from coursepulse.sources.scratch import materialize
from coursepulse.sources.store import Commit, Store
from coursepulse.streaming.repeats import deduplicate_by_key
from coursepulse.streaming.runner import read_export_stream, start

CLEAN_UPDATES = "clean_updates"
INVALID_UPDATES = "faulty_updates"
LATEST_LOG_ROWS = "latest_log_rows"


def start_log_ingestion(
    landing_dir: str,
    store: Store,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append valid files from ``landing_dir`` to the raw log and record all files in the manifest.

    Writes to the same tables as the batch load. A backlog is processed in bounded micro-batches of
    whole files.
    """

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        add_log_files(
            commit,
            landing_dir,
            only=sorted({row.location for row in batch_df.collect()}),
        )

    new_files_df = read_export_stream(store.spark, landing_dir, files_per_batch)
    return start(new_files_df, "append", store, LOG_MANIFEST, write_batch, interval)


def get_file_status(store: Store) -> DataFrame:
    """Return the status and the total, invalid and stored row counts of each log file seen."""
    manifest_df = store.read(LOG_MANIFEST, if_absent=MANIFEST_SCHEMA)
    valid_count = F.col("record_count") - F.col("invalid_count")
    stored_rows = (
        F.when(F.col("status") == REFUSED, 0)
        .otherwise(valid_count)
        .alias("stored_rows")
    )
    return manifest_df.select(
        "file_id", "record_count", "invalid_count", "status", stored_rows
    )


def start_update_cleaning(
    updates_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated updates: cast to ``CLEAN_UPDATES``, or as is to ``INVALID_UPDATES``."""

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        materialized_df = materialize(batch_df)
        commit.append(CLEAN_UPDATES, cast_valid_rows(materialized_df))
        commit.append(INVALID_UPDATES, get_invalid_rows(materialized_df))

    deduplicated_df = deduplicate_by_key(
        updates_df.select("update_id", *LOG_COLUMNS), "update_id"
    )
    return start(deduplicated_df, "append", store, CLEAN_UPDATES, write_batch, interval)


def start_latest_log_rows_stream(
    updates_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest update and the version count for each fully non-null log key."""
    # Duplicates cannot change the latest update, so only the keys are deduplicated, for counting.
    # Key-only rows have no version and rank below every update. Full rows are shuffled only once.
    keys_df = deduplicate_by_key(
        updates_df.select("update_id", *LOG_KEY), "update_id"
    ).drop("update_id")
    combined_df = updates_df.select(*VERSION_COLUMNS, *LOG_COLUMNS).unionByName(
        keys_df, allowMissingColumns=True
    )
    latest_df = get_latest_updates(
        combined_df, F.count_if(F.isnull("update_id")).alias("version_count")
    )
    output_df = latest_df.select("update_id", *LOG_COLUMNS, "version_count")

    def write_batch(commit: Commit, changed_df: DataFrame) -> None:
        commit.upsert(LATEST_LOG_ROWS, changed_df, LOG_KEY)

    return start(output_df, "update", store, LATEST_LOG_ROWS, write_batch, interval)
