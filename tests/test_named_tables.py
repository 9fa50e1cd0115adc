"""Tests that catalog tables stay in sync with the store and that jobs run on loaded data."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from coursepulse.cli import discover_queries
from coursepulse.models import queries as models
from coursepulse.plans import cleaning, consolidation, loading, updates
from coursepulse.plans import queries as jobs
from coursepulse.plans.named_tables import maintain_named_tables
from coursepulse.quality import queries as audits
from coursepulse.reports import queries as reports
from coursepulse.sources.catalog import Database
from tests.building import (
    log,
    make_log_df,
    settings,
    update,
    make_update_df,
    write_export,
)
from tests.comparing import collect_rows, collect_sorted_rows
from tests.failing import dies_when_publishing

# The invalid average is synthetic test data.
ROWS = [
    log(1, 1, 6, 3, s_all_avg="1,5", depart=1),
    log(1, 2, 6, 4, s_all_avg="1,2,3", depart=1),
]


@pytest.fixture
def folders(tmp_path):
    write_export(tmp_path / "logs" / "1.csv", ROWS)
    write_export(tmp_path / "departments" / "1.csv", ["1,Физика"])
    return str(tmp_path / "logs"), str(tmp_path / "departments")


def test_catalog_tables_reflect_repair_merge_and_clean(spark, store, folders):
    database = Database.new(spark)
    loading.bootstrap_database(store, *folders, database)

    def vacuum_and_read_averages(table):
        for folder in store.unused_folders():
            shutil.rmtree(urlparse(folder).path)
        return [
            value
            for (value,) in collect_sorted_rows(
                database.table(table).select("s_all_avg")
            )
        ]

    assert database.table("user_logs").columns == list(ROWS[0])
    with dies_when_publishing(just_after=True):
        cleaning.repair_decimal_commas(store)
    assert vacuum_and_read_averages("user_logs") == ["1.2.3", "1.5"]
    late_update = update(1, 1, log(1, 1, 7, s_all_avg="2"))
    updates.merge_log_updates(store, make_update_df(spark, [late_update]))
    assert database.table("user_logs").count() == 3
    cleaning.clean_logs(store)
    assert vacuum_and_read_averages("typed_logs") == [1.5, 2.0]


def test_all_log_and_lookup_batch_queries_run_on_loaded_store(spark, store, folders):
    loading.bootstrap_database(store, *folders)
    results = {}
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        for name, query in discover_queries((jobs, audits, reports, models)).items():
            try:
                results[name] = query(spark, store.root).collect()
            except LookupError as exc:
                assert "No table" in str(exc)
                assert "'user_logs'" not in str(exc) and "'departments'" not in str(exc)
    assert len(results) >= 80
    assert sorted(results["table_inventory"]) == [("departments", 1), ("user_logs", 2)]


def test_interrupted_stage_preserves_catalog_table_and_rerun_resumes(
    spark, store, folders
):
    database = Database.new(spark)
    with dies_when_publishing(skip=4):
        maintain_named_tables(store, *folders, database)
    assert collect_sorted_rows(database.table("user_logs").select("s_all_avg")) == [
        ("1.2.3",),
        ("1.5",),
    ]
    with dies_when_publishing(just_after=True):
        maintain_named_tables(store, *folders, database)

    for _ in range(2):
        assert collect_sorted_rows(
            maintain_named_tables(store, *folders, database)
        ) == [
            ("load", "departments", 1, 0, 0, None),
            ("load", "user_logs", 2, 0, 2, None),
            ("repair", "departments", 1, 0, 0, None),
            ("repair", "user_logs", 2, 0, 0, None),
            ("retype", "departments", 1, 0, 0, None),
            ("retype", "rejected_logs", 1, 0, 0, None),
            ("retype", "user_logs", 1, 5, 0, 1.5),
        ]
    assert collect_rows(database.table("user_logs").select("s_all_avg")) == [(1.5,)]


def test_consolidation_accounts_for_every_candidate(spark, store, folders):
    write_export(Path(folders[0], "2.csv"), [log(1, 1, 6, 99), "cut,off"])
    stored_rows = [
        log(1, 1, 6, 9),
        log(1, 2, 6, 5),
        log(1, 2, 6, 7),
        log(1, 3, 6),
        log(),
    ]
    logs_df = make_log_df(spark, stored_rows)
    updates_df = make_update_df(
        spark, [update(1, 2, log(1, 3, 6, 1)), update(2, 1, log(1, 3, 6, 2))]
    )
    with dies_when_publishing(just_after=True):
        consolidation.consolidate_logs(store, logs_df, folders[0], updates_df)
    consolidated_df = consolidation.consolidate_logs(
        store, logs_df, folders[0], updates_df
    )

    assert collect_sorted_rows(
        consolidated_df.select("userid", "s_all", "source", "candidate_count")
    ) == [
        (1, 3, "export", 2),
        (2, 7, "stored", 2),
        (3, 1, "update", 3),
    ]
    assert collect_sorted_rows(store.read(consolidation.OUTCOMES)) == [
        ("export", 2, 1, 0, 1),
        ("stored", 5, 1, 3, 1),
        ("update", 2, 1, 1, 0),
    ]
    rejected_rows_df = store.read(consolidation.CONSOLIDATION_REJECTS).select(
        "s_all_avg", "reason"
    )
    assert collect_sorted_rows(rejected_rows_df) == [
        ("1,2,3", "faulty_average"),
        (None, "incomplete_key"),
    ]
    rejected_files_df = loading.get_rejected_files(
        store.read(consolidation.EXPORT_FILES)
    )
    assert collect_rows(rejected_files_df.select("file_id")) == [(2,)]
