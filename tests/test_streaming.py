"""Test that streams match batch results despite incremental file arrival and repeated crashes."""

import os
import shutil
from pathlib import Path

import pytest

from coursepulse.definitions import load_sql_definitions
from coursepulse.plans.cleaning import get_invalid_rows
from coursepulse.plans.loading import load_logs, load_valid_log_records
from coursepulse.schemas import EXPORT_LINE_SCHEMA, LOG_COLUMNS, RAW_LOG_SCHEMA
from coursepulse.sources.store import Store
from coursepulse.sources.tables import LOGS, read_updates
from coursepulse.streaming import ingest, monitors, queries
from coursepulse.streaming.runner import read_parquet_stream
from tests.building import (
    csv_line,
    make_df,
    log,
    make_log_df,
    write_export,
    write_parquet,
)
from tests.comparing import assert_results_equal, run_sql, collect_sorted_rows
from tests.failing import dies_when_publishing

SQL_DEFINITIONS = load_sql_definitions("coursepulse.streaming")


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_restart_processes_rows_exactly_once(spark, odd_dir, tmp_path, name):
    data_dir = tmp_path / "data"
    target_dir = str(tmp_path / "target")
    shutil.copytree(
        Path(odd_dir, "departments.parquet"), data_dir / "departments.parquet"
    )

    def add_part_and_run(part):
        for table in ("user_logs.parquet", "log_updates.parquet"):
            (data_dir / table).mkdir(exist_ok=True)
            shutil.copy(Path(odd_dir, table, f"part-{part}.parquet"), data_dir / table)
        return getattr(queries, name)(spark, str(data_dir), target_dir)

    with dies_when_publishing(just_after=True):
        add_part_and_run(2)
    with dies_when_publishing():
        add_part_and_run(0)
    assert_results_equal(add_part_and_run(1), run_sql(odd_dir, SQL_DEFINITIONS[name]))
    assert list(Store(spark, target_dir).current().notes.values()) == [2]


def test_each_invalid_update_is_quarantined_once(spark, store, odd_dir):
    updates = read_updates(spark, odd_dir)
    stream = read_parquet_stream(
        spark, f"{odd_dir}/log_updates.parquet", updates.schema, 1
    )
    ingest.start_update_cleaning(stream, store).awaitTermination()
    expected = get_invalid_rows(updates.select("update_id", *LOG_COLUMNS).distinct())
    assert (
        collect_sorted_rows(store.read(ingest.INVALID_UPDATES))
        == collect_sorted_rows(expected)
        != []
    )


def test_late_activity_retracts_alert_in_running_stream(spark, store, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    stream = read_parquet_stream(spark, str(input_dir), RAW_LOG_SCHEMA)
    query = monitors.start_idle_enrolments_stream(
        stream, store, interval="100 milliseconds"
    )

    def ingest_and_get_alerts(*rows):
        staging_file = tmp_path / "draft.parquet"
        write_parquet(staging_file, rows, RAW_LOG_SCHEMA)
        staging_file.rename(input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
        query.processAllAvailable()
        return collect_sorted_rows(store.read(monitors.IDLE_ENROLMENTS))

    try:
        assert ingest_and_get_alerts(log(1, 1, 6, 0), log(1, 1, 8, 0)) == [
            (1, 1, 8, None, 3)
        ]
        assert ingest_and_get_alerts(log(1, 1, 7, 2)) == []
        assert ingest_and_get_alerts(log(1, 1, 10, 0), log(1, 1, 20, None)) == [
            (1, 1, 10, 7, 3)
        ]
    finally:
        query.stop()


def test_files_are_ingested_atomically_and_exactly_once(spark, store, tmp_path):
    input_dir = tmp_path / "in"

    def run_ingestion():
        ingest.start_log_ingestion(str(input_dir), store).awaitTermination()

    write_export(input_dir / "3.csv", [log(3), log(3)])
    write_export(input_dir / "2.csv", [log(2), ""])
    with dies_when_publishing(just_after=True):
        run_ingestion()
    write_export(input_dir / "4.csv", [])
    write_export(input_dir / "1.csv", [log(1)])
    # A new file can have a much older modification time than files already processed.
    os.utime(input_dir / "1.csv", (1e9, 1e9))
    with dies_when_publishing():
        run_ingestion()
    run_ingestion()

    assert_results_equal(store.read(LOGS), make_log_df(spark, [log(1), log(3), log(3)]))
    assert collect_sorted_rows(ingest.get_file_status(store)) == [
        (1, 1, 0, "loaded", 1),
        (2, 2, 1, "refused", 0),
        (3, 2, 0, "loaded", 2),
        (4, 0, 0, "loaded", 0),
    ]


def test_backlog_is_batched_by_whole_file_and_skips_loaded_files(
    spark, store, tmp_path
):
    for folder in ("earlier", "in"):
        write_export(tmp_path / folder / "1.csv", [log(1)])
    load_logs(store, str(tmp_path / "earlier"))
    write_export(tmp_path / "in" / "2.csv", [log(2)])
    archived_lines = [(2, 2, csv_line(log(2).values()))]
    load_valid_log_records(store, make_df(spark, archived_lines, EXPORT_LINE_SCHEMA))
    for part in range(3):
        write_export(
            tmp_path / "in" / "file_id=3" / str(part), [], csv_line(log(3).values())
        )

    ingest.start_log_ingestion(
        str(tmp_path / "in"), store, files_per_batch=2
    ).awaitTermination()
    assert list(store.current().notes.values()) == [2]
    assert_results_equal(store.read(LOGS), make_log_df(spark, map(log, [1, 2, 3, 3])))


def test_checkpoint_behind_last_committed_batch_raises(spark, store, odd_dir):
    with store.commit() as commit:
        commit.notes[f"last_batch.{monitors.DAILY_INTAKE}"] = 7
    with pytest.raises(Exception, match="older than its tables"):
        queries.stream_daily_intake(spark, odd_dir, store.root)


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, store, odd_dir
):
    stream = read_parquet_stream(spark, f"{odd_dir}/user_logs.parquet", RAW_LOG_SCHEMA)
    query = monitors.start_idle_enrolments_stream(stream, store)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
