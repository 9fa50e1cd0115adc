"""Tests for atomic, idempotent CSV loading. The malformed files are synthetic."""

import gzip
import logging
import shutil
from pathlib import Path

import pytest

from coursepulse.plans import cleaning, loading
from coursepulse.plans.reporting import (
    DEPARTMENT_REPORT,
    build_department_report_from_exports,
)
from coursepulse.schemas import EXPORT_LINE_SCHEMA
from coursepulse.sources.catalog import Database
from coursepulse.sources.tables import LOGS, read_log_lines
from tests.building import csv_line, make_df, log, make_log_df, settings, write_export
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.failing import dies_when_publishing

VALID_ROWS = [
    log(
        1,
        2**40,
        6,
        3,
        s_all_avg="1,5",
        name_vatt=' a "b", \\ ',
        depart=1,
        namer_level="5",
    ),
    log(1, 2, 6, -1, s_all_avg="junk", name_vatt="", depart=1),
    log(2, 2, 7, 0, s_all_avg="2", depart=9),
    log(),
    log(),
]


@pytest.fixture
def logs_folder(tmp_path):
    folder = tmp_path / "log exports"
    write_export(
        folder / "logs_1.csv", VALID_ROWS, header="\N{BYTE ORDER MARK}courseid"
    )
    write_export(folder / "logs_2.csv", [VALID_ROWS[0], "", VALID_ROWS[0], "1,2"])
    write_export(folder / "logs_3.csv", [])
    return folder


@pytest.fixture
def departments_folder(tmp_path):
    folder = tmp_path / "departments"
    write_export(folder / "edition 9.csv", ["1,old"])
    write_export(folder / "edition 10.csv", ['" 01 ","А, Б"', "2,", '3,""'])
    write_export(folder / "edition 11.csv", ["1,a", "01,a"])
    write_export(folder / "edition 12.csv", ["1,a", ",b"])
    write_export(folder / "edition 13.csv", ["1,a", "x,b"])
    return folder


def read_manifest(store, table=loading.LOG_MANIFEST):
    columns = (
        "file_id",
        "record_count",
        "invalid_count",
        "first_invalid_line",
        "status",
    )
    return collect_sorted_rows(store.read(table).select(*columns))


def test_invalid_record_rejects_entire_file(spark, store, logs_folder, caplog):
    with caplog.at_level(logging.WARNING):
        assert_results_equal(
            loading.load_logs(store, str(logs_folder)), make_log_df(spark, VALID_ROWS)
        )
    assert read_manifest(store) == [
        (1, 5, 0, None, "loaded"),
        (2, 4, 2, 3, "refused"),
        (3, 0, 0, None, "loaded"),
    ]
    assert "logs_2.csv" in caplog.text and "logs_1.csv" not in caplog.text
    assert not store.unused_folders()


def test_header_line_is_skipped_regardless_of_content(spark, store, tmp_path):
    headers = ["", '"', csv_line(VALID_ROWS[0].values())]
    for file_id, header in enumerate(headers):
        write_export(
            tmp_path / "in" / f"{file_id}.csv",
            VALID_ROWS[:1],
            header=header,
            end="\r\n",
        )
    compressed = gzip.compress((tmp_path / "in" / "0.csv").read_bytes())
    (tmp_path / "in" / "7.csv.gz").write_bytes(compressed)
    assert_results_equal(
        loading.load_logs(store, str(tmp_path / "in")),
        make_log_df(spark, VALID_ROWS[:1] * 4),
    )
    assert [row[0] for row in read_manifest(store)] == [0, 1, 2, 7]


def test_only_header_is_skipped_when_file_spans_partitions(
    spark, store, tmp_path, as_if_huge
):
    rows = [log(1, student, 6) for student in range(400)]
    write_export(tmp_path / "in" / "1.csv", rows, header=csv_line(rows[0].values()))
    write_export(tmp_path / "in" / "2.csv", [*rows[:350], "cut,off", *rows[350:]])
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "999",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, small_partition_conf):
        loaded_df = loading.load_logs(store, str(tmp_path / "in"))
    assert_results_equal(loaded_df, make_log_df(spark, rows))
    assert read_manifest(store) == [
        (1, 400, 0, None, "loaded"),
        (2, 401, 1, 352, "refused"),
    ]


def test_multipart_export_is_treated_as_one_file(spark, store, tmp_path):
    for file_id, last_line in ((1, csv_line(log(4).values())), (2, "cut,off")):
        folder = tmp_path / "in" / f"file_id={file_id}"
        write_export(folder / "piece-9", [log(1)])
        write_export(
            folder / "piece-10", [log(3), last_line], header=csv_line(log(2).values())
        )
    loaded_df = loading.load_logs(store, str(tmp_path / "in"))
    assert_results_equal(
        loaded_df, make_log_df(spark, [log(1), log(2), log(3), log(4)])
    )
    assert read_manifest(store) == [(1, 4, 0, None, "loaded"), (2, 4, 1, 5, "refused")]


def test_reruns_load_only_new_and_repaired_files(spark, store, logs_folder):
    with dies_when_publishing():
        loading.load_logs(store, str(logs_folder))
    assert not store.current().tables
    with dies_when_publishing(just_after=True):
        loading.load_logs(store, str(logs_folder))

    write_export(logs_folder / "logs_2.csv", [log(20)])
    write_export(logs_folder / "logs_4.csv", [log(40)])
    expected_df = make_log_df(spark, [*VALID_ROWS, log(20), log(40)])
    assert_results_equal(loading.load_logs(store, str(logs_folder)), expected_df)
    assert_results_equal(loading.load_logs(store, str(logs_folder)), expected_df)
    assert [row[-1] for row in read_manifest(store)] == ["loaded"] * 4


def test_loads_latest_valid_lookup_version(store, departments_folder):
    lookup_df = loading.load_departments(store, str(departments_folder))
    assert collect_sorted_rows(lookup_df) == [(1, "А, Б"), (2, None), (3, "")]
    rejected_df = loading.get_rejected_files(store.read(loading.DEPARTMENT_MANIFEST))
    error_counts_df = rejected_df.select("file_id", "invalid_count", "bad_key_count")
    assert collect_sorted_rows(error_counts_df) == [(11, 0, 1), (12, 0, 1), (13, 1, 0)]


def test_lookup_is_unchanged_without_valid_version(store, departments_folder, tmp_path):
    write_export(tmp_path / "bad" / "20.csv", ["1,a", "1,a"])
    assert loading.load_departments(store, str(tmp_path / "bad")).isEmpty()
    loading.load_departments(store, str(departments_folder))
    assert loading.load_departments(store, str(tmp_path / "bad")).count() == 3


def test_bootstrap_is_atomic_and_idempotent(
    spark, store, logs_folder, departments_folder
):
    database = Database.new(spark)
    args = (store, str(logs_folder), str(departments_folder), database)
    with dies_when_publishing():
        loading.bootstrap_database(*args)
    assert not store.current().tables and not database.tables()

    for _ in range(2):
        assert collect_sorted_rows(loading.bootstrap_database(*args)) == [
            ("departments", 2, 3, 3, 2, 1),
            ("user_logs", 2, 1, 5, 22, 2),
        ]
        assert_results_equal(
            spark.table(f"{database.name}.user_logs"), make_log_df(spark, VALID_ROWS)
        )


def test_empty_folders_produce_empty_tables(store, tmp_path):
    Path(tmp_path, "in").mkdir()
    audit_df = loading.bootstrap_database(
        store, str(tmp_path / "in"), str(tmp_path / "in")
    )
    assert collect_sorted_rows(audit_df) == [
        ("departments", 0, 0, 0, 2, 0),
        ("user_logs", 0, 0, 0, 22, 0),
    ]


def test_builds_department_report_from_exports(store, logs_folder, departments_folder):
    args = (store, str(logs_folder), str(departments_folder))
    with dies_when_publishing(just_after=True):
        build_department_report_from_exports(*args)
    report_df = build_department_report_from_exports(*args)
    assert collect_sorted_rows(report_df) == [("А, Б", 1, 1, 1, 1, 0, 1.5)]
    assert_results_equal(store.read(DEPARTMENT_REPORT), report_df)
    row_counts = [
        store.read(name).count()
        for name in (LOGS, cleaning.TYPED_LOGS, cleaning.INVALID_LOGS)
    ]
    assert row_counts == [5, 4, 1]


def test_lenient_load_accounts_for_every_record_exactly_once(spark, store, odd_dir):
    lines_df = read_log_lines(spark, odd_dir)
    store.replace(LOGS, make_log_df(spark, VALID_ROWS))
    loading.load_valid_log_records(store, lines_df.filter("file_id < 30"))
    invalid_count = loading.load_valid_log_records(store, lines_df).count()
    loaded_count = store.read(LOGS).count() - len(VALID_ROWS)
    assert loaded_count + invalid_count == lines_df.filter("line_no > 1").count()
    totals_df = (
        store.read(loading.LOG_MANIFEST).groupBy().sum("record_count", "invalid_count")
    )
    assert collect_sorted_rows(totals_df) == [
        (loaded_count + invalid_count, invalid_count)
    ]


def test_moved_folder_is_not_reloaded_or_reread(spark, store, tmp_path, monkeypatch):
    for name, course in (
        ("logs 1.csv", 1),
        ("autumn/extra.csv", 2),
        ("spring/extra.csv", 3),
    ):
        write_export(tmp_path / "in" / name, [log(course)])
    loading.load_logs(store, str(tmp_path / "in"))
    assert len(list((tmp_path / "store" / LOGS).iterdir())) == 1
    moved_dir = shutil.copytree(tmp_path / "in", tmp_path / "moved")
    tables_before = store.current().tables

    read_paths = []
    original_read = loading.read_export_lines
    monkeypatch.setattr(
        loading,
        "read_export_lines",
        lambda *args: read_paths.extend(args[1:]) or original_read(*args),
    )
    loading.load_logs(store, str(moved_dir))
    assert store.current().tables == tables_before and not read_paths

    write_export(moved_dir / "logs 2.csv", [log(4)])
    assert_results_equal(
        loading.load_logs(store, str(moved_dir)),
        make_log_df(spark, map(log, [1, 2, 3, 4])),
    )
    assert [Path(path).name for path in read_paths] == ["logs 2.csv"]


def test_file_arriving_mid_load_is_deferred_to_next_run(
    spark, store, tmp_path, monkeypatch
):
    def read_with_late_file(*args, original_read=loading.read_export_lines):
        write_export(tmp_path / "in" / "2.csv", [log(2)])
        return original_read(*args)

    write_export(tmp_path / "in" / "1.csv", [log(1)])
    monkeypatch.setattr(loading, "read_export_lines", read_with_late_file)
    assert [
        loading.load_logs(store, str(tmp_path / "in")).count() for _ in range(2)
    ] == [1, 2]


def test_duplicate_file_ids_are_reported(spark, store, tmp_path, caplog):
    write_export(tmp_path / "in" / "1.csv", [log(1)])
    loading.load_logs(store, str(tmp_path / "in"))
    for name in ("again_1.csv", "a_2.csv", "b_2.csv", "3.csv"):
        write_export(tmp_path / "in" / name, [log(3)])
    with caplog.at_level(logging.WARNING):
        loaded_df = loading.load_logs(store, str(tmp_path / "in"))
    assert_results_equal(loaded_df, make_log_df(spark, [log(1), log(3)]))
    assert collect_sorted_rows(
        store.read(loading.CONFLICTING_FILES).select("file_id")
    ) == [(1,), (2,), (2,)]
    assert "again_1.csv" in caplog.text


@pytest.mark.parametrize(
    "order", [("strict", "lenient", "strict"), ("lenient", "strict")]
)
def test_strict_and_lenient_loads_store_each_valid_record_once(
    spark, store, logs_folder, order
):
    lines = [
        (int(file.stem[-1]), line_no, line)
        for file in logs_folder.iterdir()
        for line_no, line in enumerate(file.read_text().splitlines(), start=1)
    ]
    for mode in order:
        if mode == "strict":
            loading.load_logs(store, str(logs_folder))
        else:
            loading.load_valid_log_records(
                store, make_df(spark, lines, EXPORT_LINE_SCHEMA)
            )
    assert_results_equal(
        store.read(LOGS),
        make_log_df(spark, [*VALID_ROWS, VALID_ROWS[0], VALID_ROWS[0]]),
    )
    assert [row[-1] for row in read_manifest(store)] == ["loaded", "salvaged", "loaded"]
