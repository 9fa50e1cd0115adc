"""Test that task size stays bounded as the input grows and that rows aren't shuffled needlessly."""

from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from coursepulse.cli import discover_queries
from coursepulse.definitions import load_sql_definitions
from coursepulse.operators.grouping import (
    ROWS_PER_TASK_SETTING,
    aggregate_in_partitions,
)
from coursepulse.operators.joins import BROADCAST_ROWS_SETTING, KeyFilter, SparseLookup
from coursepulse.plans.consolidation import consolidate_logs
from coursepulse.schemas import RAW_LOG_SCHEMA, UPDATE_SCHEMA
from coursepulse.sources.tables import read_logs, read_updates
from tests.building import make_df, log, settings, update, write_export, write_parquet
from tests.comparing import assert_results_equal, run_sql, collect_sorted_rows
from tests.measuring import logged_tasks

QUERIES = discover_queries()
SQL_DEFINITIONS = load_sql_definitions("coursepulse.plans", "coursepulse.quality")

SCALE_FACTOR = 1000
STUDENTS, WEEKS = range(4000), (6, 7, 8)
WEEKLY_LOG_ROWS = [
    log(
        1,
        student,
        week,
        student % 9,
        s_all_avg="1,5",
        namer_level=str(2 + student % 9 // 3),
    )
    for week, student in product(WEEKS, STUDENTS)
]
# Add enough duplicates of one row to exceed the per-task limit, a null-key row and an invalid row.
LOG_ROWS = [
    *WEEKLY_LOG_ROWS,
    *[WEEKLY_LOG_ROWS[1]] * 3 * SCALE_FACTOR,
    log(),
    log(1, 2, 6, s_all_avg=""),
]
UPDATES = [update(student, 1, log(1, student, 7, 50)) for student in STUDENTS[::20]]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("weekly")
    write_parquet(directory / "user_logs.parquet", LOG_ROWS, RAW_LOG_SCHEMA)
    write_parquet(directory / "log_updates.parquet", UPDATES, UPDATE_SCHEMA)
    return str(directory)


@pytest.fixture
def measure(spark, data_dir, tmp_path):
    """Provide a runner returning (result, task metrics) under limits the logs and updates exceed."""
    conf = {
        ROWS_PER_TASK_SETTING: str(SCALE_FACTOR),
        BROADCAST_ROWS_SETTING: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    def run_query(query):
        with settings(spark, conf), logged_tasks(spark, tmp_path / "events") as tasks:
            result = query(spark, data_dir).toArrow()
        return result, tasks

    return run_query


@pytest.mark.parametrize(("limit", "most_others"), [("1000", 200), ("1", 10_000)])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, limit, most_others
):
    with settings(spark, {BROADCAST_ROWS_SETTING: limit}):
        key_filter = KeyFilter(spark.range(-1000, 0), 1000)
    candidates_df, unmatched_df = key_filter.split(
        spark.range(-1000, 10_000).selectExpr("int(id) id")
    )
    assert candidates_df.filter("id < 0").count() == 1000
    assert candidates_df.count() == 11_000 - unmatched_df.count() <= 1000 + most_others


def test_consolidation_bounds_shuffled_rows_per_task(store, measure, tmp_path):
    def consolidate(spark, data_dir):
        logs = read_logs(spark, data_dir)
        updates = read_updates(spark, data_dir)
        return consolidate_logs(store, logs, str(tmp_path / "exports"), updates)

    write_export(tmp_path / "exports" / "1.csv", [log(1, 3, 8, 70)])
    result, tasks = measure(consolidate)
    expected = {
        (row["userid"], row["num_week"]): (row["s_all"], "stored", 1)
        for row in WEEKLY_LOG_ROWS
    }
    expected |= {(row["userid"], 7): (50, "update", 2) for row in UPDATES}
    expected |= {(1, 6): (1, "stored", 3 * SCALE_FACTOR + 1), (3, 8): (70, "export", 2)}
    actual = result.select(["userid", "num_week", "s_all", "source", "candidate_count"])
    assert collect_sorted_rows(actual) == sorted(
        key + values for key, values in expected.items()
    )
    assert max(task.shuffled_rows for task in tasks) < 2 * SCALE_FACTOR


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_join_matches_plain_join(spark, as_if_huge, how):
    lookup_df = make_df(
        spark, [(key, str(key)) for key in (None, *range(90))], "key long, name string"
    )
    df = make_df(
        spark, enumerate([*range(50, 300), *[None, 7, 999] * 5]), "number long, key int"
    )
    joined_df = SparseLookup(lookup_df, ["key"]).join(df, how)
    assert_results_equal(
        joined_df, df.join(lookup_df, "key", how).select(*joined_df.columns)
    )


def test_update_audit_shuffles_only_log_rows_with_updates(measure, data_dir):
    result, tasks = measure(QUERIES["update_outcome_audit"])
    assert_results_equal(
        result, run_sql(data_dir, SQL_DEFINITIONS["update_outcome_audit"])
    )
    assert sum(task.shuffled_rows for task in tasks) < len(LOG_ROWS) / 5


def test_retyping_avoids_sort_buffering_and_restores_session_config(
    spark, measure, data_dir
):
    result, tasks = measure(QUERIES["retype_with_fault_report"])
    assert_results_equal(
        result, run_sql(data_dir, SQL_DEFINITIONS["retype_with_fault_report"])
    )
    assert max(task.peak_bytes for task in tasks) == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_failure_risks_are_unchanged_with_bounded_partitions(spark, measure, data_dir):
    query = QUERIES["predict_failing_enrolments"]
    result, tasks = measure(query)
    assert_results_equal(result, query(spark, data_dir))
    assert max(task.shuffled_rows for task in tasks) < 2 * SCALE_FACTOR


def test_predicted_grades_are_unchanged_with_bounded_partitions(
    spark, measure, data_dir
):
    query = QUERIES["predict_final_grade"]
    result, tasks = measure(query)
    assert_results_equal(result, query(spark, data_dir))
    assert max(task.shuffled_rows for task in tasks) < 2 * SCALE_FACTOR


def test_shuffle_write_per_scan_task_is_bounded_with_many_partitions(spark, tmp_path):
    rows_per_task = 50
    path = tmp_path / "weekly.parquet"
    pq.write_table(
        pa.Table.from_pylist(WEEKLY_LOG_ROWS).select(["userid"]),
        path,
        row_group_size=rows_per_task,
    )
    logs = spark.read.parquet(str(path))
    conf = {
        ROWS_PER_TASK_SETTING: str(rows_per_task),
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, conf), logged_tasks(spark, tmp_path / "events") as tasks:
        counts_df = aggregate_in_partitions(
            logs, ["userid"], lambda df: df.groupBy("userid").count()
        )
        assert collect_sorted_rows(counts_df) == [
            (student, len(WEEKS)) for student in STUDENTS
        ]
    assert max(task.dealt_rows for task in tasks) <= 2 * rows_per_task


@pytest.mark.parametrize("own", [{}, {"spark.sql.files.minPartitionNum": "3"}])
def test_aggregation_with_many_partitions_restores_session_config_on_failure(
    spark, own
):
    with settings(spark, {ROWS_PER_TASK_SETTING: "10", **own}):
        original_conf = spark.conf.getAll
        with pytest.raises(AnalysisException):
            aggregate_in_partitions(
                spark.range(3000), ["id"], lambda df: df.select("absent")
            )
        assert spark.conf.getAll == original_conf


def test_running_averages_are_recomputed_in_bounded_partitions_with_one_shuffle(
    measure, data_dir
):
    result, tasks = measure(QUERIES["rebuild_running_averages"])
    assert_results_equal(
        result, run_sql(data_dir, SQL_DEFINITIONS["rebuild_running_averages"])
    )
    assert max(task.shuffled_rows for task in tasks) < 2 * SCALE_FACTOR
    assert sum(task.shuffled_rows for task in tasks) < len(LOG_ROWS)
