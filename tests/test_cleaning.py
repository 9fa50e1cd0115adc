"""Tests for repairing and casting the average columns. The invalid values are synthetic."""

import logging
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.functions.averages import parse_average
from coursepulse.plans import cleaning, queries
from coursepulse.schemas import DETAIL_AVERAGES, TOTAL_AVERAGE, TYPED_LOG_SCHEMA
from coursepulse.sources.tables import LOGS, read_logs
from tests.building import make_df, log, make_log_df, settings, update, make_update_df
from tests.comparing import assert_results_equal, collect_rows, collect_sorted_rows
from tests.failing import dies_when_publishing
from tests.odd_tables import EDGE_CASE_AVERAGES


def brute_force(text):
    normalized = (text or "").replace(",", ".").strip(" ")
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", normalized
    ):
        return None
    with np.errstate(over="ignore"):
        value = np.float32(normalized)
    return float(value) if np.isfinite(value) else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_average_matches_brute_force(spark, ansi):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("9,.-e ", repeat=length)
    ]
    texts += [
        *EDGE_CASE_AVERAGES,
        "0,1",
        "1e-60",
        "3,4028235e38",
        "3,4028236e38",
        "0" * 60 + "1",
    ]
    df = make_df(spark, enumerate(texts), "number long, text string")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_rows = collect_sorted_rows(
            df.select("number", parse_average(F.col("text")))
        )
    assert [value for _, value in parsed_rows] == list(map(brute_force, texts))


def test_empty_string_is_invalid_only_in_total_average(spark):
    rows = [
        log(1, s_all_avg=",5", s_course_viewed_avg=""),
        log(2, s_all_avg="", s_course_viewed_avg="1", s_q_attempt_viewed_avg=" "),
    ]
    logs_df = make_log_df(spark, rows)
    typed_df = cleaning.cast_valid_rows(logs_df).select(
        "courseid", TOTAL_AVERAGE, "s_course_viewed_avg"
    )
    assert collect_rows(typed_df) == [(1, 0.5, None)]
    invalid_columns = ["s_all_avg", "s_q_attempt_viewed_avg"]
    assert collect_rows(cleaning.get_invalid_rows(logs_df)) == [
        (*rows[1].values(), invalid_columns)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("text", ["", "1,2,3", "7d", "1e50"])
def test_strict_cast_raises_on_invalid_value(spark, text, ansi):
    logs_df = make_log_df(spark, [log(s_all_avg=text)])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match=f"Not a number in s_all_avg: '{text}'"):
            cleaning.cast_averages_strict(logs_df).collect()


def test_decimal_comma_repair_matches_stepwise_fix_and_is_idempotent(
    spark, store, odd_dir, caplog
):
    logs_df = read_logs(spark, odd_dir)
    total_fixed_df = cleaning.fix_decimal_commas(logs_df, [TOTAL_AVERAGE])
    stepwise_df = cleaning.fix_decimal_commas(total_fixed_df, DETAIL_AVERAGES)
    store.replace(LOGS, logs_df)
    with dies_when_publishing():
        cleaning.repair_decimal_commas(store)
    assert_results_equal(store.read(LOGS), logs_df)

    with caplog.at_level(logging.INFO, "coursepulse"):
        assert_results_equal(cleaning.repair_decimal_commas(store), stepwise_df)
    assert len(caplog.messages[0].splitlines()) == 1 + 10
    assert_results_equal(cleaning.repair_decimal_commas(store), stepwise_df)


def test_cleaning_accounts_for_every_row_and_is_idempotent(spark, store, odd_dir):
    logs_df = read_logs(spark, odd_dir)
    first_run = cleaning.clean_logs(store, logs_df)
    assert first_run.typed.schema == TYPED_LOG_SCHEMA
    assert len(first_run.raw_sample) == 5
    assert 0 < first_run.faulty.count() == logs_df.count() - first_run.typed.count()
    values = [
        value
        for (value,) in collect_rows(first_run.typed.select(TOTAL_AVERAGE).dropna())
    ]
    assert first_run.total_average_activity == pytest.approx(np.mean(values))

    second_run = cleaning.clean_logs(store, first_run.typed, strict=True)
    assert_results_equal(second_run.typed, first_run.typed)
    assert second_run.faulty.isEmpty()


def test_strict_failure_or_crash_preserves_previous_result(spark, store):
    previous_df = cleaning.clean_logs(
        store, make_log_df(spark, [log(s_all_avg="1,5")])
    ).typed
    dirty_df = make_log_df(spark, [log(s_all_avg="2"), log(s_all_avg="н/д")])
    with pytest.raises(cleaning.InvalidAveragesError, match="н/д"):
        cleaning.clean_logs(store, dirty_df, strict=True)
    with dies_when_publishing():
        cleaning.clean_logs(store, dirty_df)
    assert_results_equal(store.read(cleaning.TYPED_LOGS), previous_df)
    assert store.read(cleaning.INVALID_LOGS).isEmpty()


def test_batches_are_committed_atomically_and_exactly_once(spark, store):
    def process_batches(*batch_averages):
        rows = [
            update(id_, 0, log(s_all_avg=text), batch_id)
            for id_, (batch_id, text) in enumerate(batch_averages)
        ]
        status_df = cleaning.clean_batches(store, make_update_df(spark, rows))
        return collect_sorted_rows(
            status_df.select("batch_id", "committed", "total_average_activity")
        )

    def read_committed_rows():
        return collect_sorted_rows(
            store.read(cleaning.TYPED_UPDATES).select("batch_id", TOTAL_AVERAGE)
        )

    initial_updates = [(1, "1,5"), (1, "2,5"), (2, "3"), (2, "")]
    with dies_when_publishing(just_after=True):
        process_batches(*initial_updates)
    assert process_batches(*initial_updates) == [(1, True, 2.0), (2, False, None)]
    assert read_committed_rows() == [(1, 1.5), (1, 2.5)]

    assert process_batches((2, "3"), (2, "4")) == [(1, True, 2.0), (2, True, 3.5)]
    assert read_committed_rows() == [(1, 1.5), (1, 2.5), (2, 3.0), (2, 4.0)]


@pytest.mark.parametrize(
    "retype", [queries.to_real_strict, queries.to_real_blank_as_null]
)
def test_casting_column_subset_quarantines_or_raises_on_invalid_rows(
    spark, store, odd_dir, retype
):
    with pytest.raises(cleaning.InvalidAveragesError):
        retype(spark, odd_dir, store.root, strict=True)
    assert not store.current().tables
    typed_df = retype(spark, odd_dir, store.root)
    invalid_df = store.read(cleaning.INVALID_LOGS)
    assert (
        0 < invalid_df.count() == read_logs(spark, odd_dir).count() - typed_df.count()
    )


def test_failed_cast_step_preserves_previous_step_output(spark, store):
    rows = [log(1, s_all_avg="1,5"), log(2, s_all_avg="2", s_course_viewed_avg=" 1e50")]
    store.replace(LOGS, make_log_df(spark, rows))
    with pytest.raises(cleaning.InvalidAveragesError):
        cleaning.cast_averages_in_steps(store, strict=True)
    averages_df = store.read(LOGS).select(TOTAL_AVERAGE, "s_course_viewed_avg")
    assert collect_sorted_rows(averages_df) == [(1.5, None), (2.0, " 1e50")]

    for _ in range(2):
        assert collect_rows(cleaning.cast_averages_in_steps(store)) == [
            (2, "s_course_viewed_avg", " 1e50", "out_of_range", 2, None, None)
        ]
    assert store.read(LOGS).schema == TYPED_LOG_SCHEMA
    assert store.read(LOGS).count() == store.read(cleaning.REJECTED_LOGS).count() == 1
