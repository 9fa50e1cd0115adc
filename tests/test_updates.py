"""Test that updates yield the same tables regardless of order, batching, replays or failures."""

import pytest

from coursepulse.definitions import load_sql_definitions
from coursepulse.plans import updates as jobs
from coursepulse.sources.tables import LOGS, read_logs, read_updates
from tests.building import log, make_log_df, update, make_update_df
from tests.comparing import assert_results_equal, run_sql, collect_sorted_rows
from tests.failing import dies_when_publishing

SQL_DEFINITIONS = load_sql_definitions("coursepulse.plans")


@pytest.fixture
def deliveries(spark, odd_dir):
    """Return overlapping, out-of-order batches of updates, followed by a full replay."""
    updates = read_updates(spark, odd_dir)
    return [
        updates.filter("batch_id > 90"),
        updates.filter("batch_id BETWEEN 40 AND 110"),
        updates,
    ]


def test_incremental_merge_matches_single_merge(spark, store, odd_dir, deliveries):
    store.replace(LOGS, read_logs(spark, odd_dir))
    for batch_df in deliveries:
        merged_df = jobs.merge_log_updates(store, batch_df)
    assert_results_equal(
        merged_df, run_sql(odd_dir, SQL_DEFINITIONS["merge_log_updates"])
    )

    null_key_df = deliveries[-1].filter(
        "courseid IS NULL OR userid IS NULL OR num_week IS NULL"
    )
    assert_results_equal(store.read(jobs.NULL_KEY_UPDATES), null_key_df.distinct())


def test_late_arriving_stale_updates_are_ignored(spark, store):
    logs = make_log_df(
        spark, [log(1, 1, 6, 1, name_vatt="old"), log(1, 1, 6, 2), log(1, 1, 7, 3)]
    )
    store.replace(LOGS, logs)
    latest_update_df = make_update_df(spark, [update(5, 10, log(1, 1, 6, 50))])
    with dies_when_publishing():
        jobs.merge_log_updates(store, latest_update_df)
    assert_results_equal(store.read(LOGS), logs)

    jobs.merge_log_updates(store, latest_update_df)
    folders = store.current().folders(LOGS)
    stale_updates = [
        update(id_, day, log(1, 1, 6, 0)) for id_, day in ((9, 9), (4, 10), (8, None))
    ]
    merged_df = jobs.merge_log_updates(store, make_update_df(spark, stale_updates))
    assert_results_equal(
        merged_df, make_log_df(spark, [log(1, 1, 6, 50), log(1, 1, 7, 3)])
    )
    assert store.current().folders(LOGS) == folders


def test_update_moves_row_between_departments(spark, store):
    logs = make_log_df(spark, [log(1, 1, 6, 4, depart=1), log(1, 1, 6, 6, depart=1)])

    def refresh(*updates):
        return collect_sorted_rows(
            jobs.refresh_weekly_activity(store, logs, make_update_df(spark, updates))
        )

    department_update = update(1, 1, log(1, 1, 6, None, depart=2))
    with dies_when_publishing(skip=1):
        refresh(department_update)
    assert collect_sorted_rows(store.read(jobs.WEEKLY_ACTIVITY)) == [
        (1, 6, 2, 2, 10, 5.0)
    ]
    assert refresh(department_update) == [(2, 6, 1, 0, None)]
    assert refresh(update(2, 2, log(1, 1, 6, 7))) == [(None, 6, 1, 7, 7.0)]


def test_merge_rewrites_only_affected_week_partitions(spark, store):
    rows = [log(1, student, week, 1) for student in (1, 2) for week in (6, 7, 8, None)]
    before_df = jobs.merge_log_updates(
        store, make_update_df(spark, []), make_log_df(spark, rows)
    )
    rows[1] = log(1, 1, 7, 50)
    after_df = jobs.merge_log_updates(
        store, make_update_df(spark, [update(1, 1, rows[1])])
    )
    assert_results_equal(after_df, make_log_df(spark, rows))
    assert (
        len(set(before_df.inputFiles()) - set(after_df.inputFiles()))
        < len(before_df.inputFiles()) / 3
    )
    (stale_folder,) = store.unused_folders()
    assert collect_sorted_rows(spark.read.parquet(stale_folder).select("num_week")) == [
        (7,),
        (7,),
    ]


def test_weekly_activity_stays_consistent_with_interleaved_merges_and_loads(
    spark, store
):
    def refresh(*updates):
        batch_df = make_update_df(spark, updates)
        return collect_sorted_rows(
            jobs.refresh_weekly_activity(store, store.read(LOGS), batch_df)
        )

    first, second, third = (
        update(n, n, log(1, 1, 6, 10 * n, depart=n)) for n in (2, 3, 4)
    )
    store.replace(LOGS, make_log_df(spark, [log(1, 1, 6, 4, depart=1)]))
    assert refresh() == [(1, 6, 1, 4, 4.0)]
    jobs.merge_log_updates(store, make_update_df(spark, [first]))
    assert refresh(first) == [(2, 6, 1, 20, 20.0)]
    assert refresh(second) == [(3, 6, 1, 30, 30.0)]

    with store.commit() as commit:
        commit.append(LOGS, make_log_df(spark, [log(1, 2, 6, 5, depart=1)]))
    assert refresh() == [(1, 6, 1, 5, 5.0), (3, 6, 1, 30, 30.0)]
    jobs.merge_log_updates(store, make_update_df(spark, [third]))
    assert refresh(second) == [(1, 6, 1, 5, 5.0), (4, 6, 1, 40, 40.0)]
