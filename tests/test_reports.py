"""Test reports on small datasets against hand-computed results."""

import pytest

from coursepulse.reports import (
    activity,
    departments,
    engagement,
    funding,
    grades,
    joint_teaching,
)
from coursepulse.reports.spread import activity_outliers, course_week_quartiles
from coursepulse.schemas import DEPARTMENT_SCHEMA
from tests.building import make_df, log, make_log_df, update, make_update_df
from tests.comparing import collect_rows, collect_sorted_rows

COLUMNS = (
    "courseid userid num_week s_all s_course_viewed s_q_attempt_viewed namer_level depart name_osno"
).split()
ROWS = [
    (10, 1, 6, 10, 4, 0, "5", 1, "1"),
    (10, 1, 7, 30, 6, 2, "5", 1, "1"),
    (10, 2, 6, 50, 8, 1, "2", 2, "2"),
    (10, 2, 7, 0, 0, 0, "2", 2, "2"),
    (20, 1, 6, 25, 5, 3, "4", 1, "1"),
    (20, 3, 7, 50, 9, 4, "5", 99, "2"),
    (30, 4, 6, 5, 1, 0, "3", 3, "3"),
    (30, 4, 7, None, 2, 0, "3", None, "3"),
    (40, 5, 8, None, None, None, "n/a", 4, None),
]


@pytest.fixture(scope="module")
def logs(spark):
    return make_log_df(spark, [dict(zip(COLUMNS, row)) for row in ROWS])


@pytest.fixture(scope="module")
def lookup(spark):
    names = ["Alpha", "Бета", "Alpha", None, "Unused"]
    return make_df(spark, enumerate(names, start=1), DEPARTMENT_SCHEMA)


def test_join_drops_null_and_unmatched_departments_but_count_includes_unmatched(
    logs, lookup
):
    assert departments.logs_with_department(logs, lookup).count() == 7
    assert collect_rows(departments.department_count(logs)) == [(5,)]


def test_departments_are_grouped_by_name_including_null(logs, lookup):
    counts_df = departments.courses_per_department(logs, lookup)
    assert collect_sorted_rows(counts_df) == [("Alpha", 3), ("Бета", 1), (None, 1)]
    assert collect_rows(departments.top_department_by_courses(logs, lookup)) == [
        ("Alpha", 3)
    ]


def test_course_is_counted_once_across_department_ids_with_same_name(spark, lookup):
    logs = make_log_df(spark, [log(1, depart=1), log(1, depart=3)])
    assert collect_rows(departments.courses_per_department(logs, lookup)) == [
        ("Alpha", 1)
    ]


def test_top_department_breaks_ties_by_name(spark, lookup):
    logs = make_log_df(
        spark,
        [
            log(1, 1, depart=department_id, namer_level="5")
            for department_id in (4, 2, 1)
        ],
    )
    assert collect_rows(departments.top_department_by_grade(logs, lookup, "5")) == [
        ("Alpha", 1)
    ]
    assert collect_rows(departments.top_department_by_grade(logs, lookup, "2")) == []


def test_shared_courses_count_unmatched_department_ids_but_not_nulls(logs, lookup):
    shared_df = joint_teaching.shared_courses(logs, lookup)
    assert collect_sorted_rows(shared_df) == [(10, "Alpha, Бета"), (20, "Alpha")]
    assert collect_rows(joint_teaching.shared_course_count(logs, lookup)) == [(2,)]
    assert joint_teaching.shared_course_logs(logs).count() == 6


def test_shared_course_requires_matched_department_id_but_allows_null_name(
    spark, lookup
):
    course_departments = [(1, 4), (1, 99), (2, 98), (2, 99)]
    logs = make_log_df(
        spark,
        [
            log(course_id, depart=department_id)
            for course_id, department_id in course_departments
        ],
    )
    assert collect_rows(joint_teaching.shared_courses(logs, lookup)) == [(1, None)]


def test_grade_distribution_counts_student_once_per_grade(logs):
    assert collect_rows(grades.grade_distribution(logs)) == [
        ("2", 1),
        ("3", 1),
        ("4", 1),
        ("5", 2),
    ]


def test_most_active_student_by_single_row_and_by_total(logs):
    assert collect_rows(activity.most_active_student(logs)) == [(5,)]
    assert collect_rows(activity.most_active_student(logs.filter("userid < 5"))) == [
        (2,)
    ]
    assert collect_rows(activity.most_active_student_total(logs)) == [(1, 65)]


def test_weekly_averages_ignore_nulls(logs):
    assert collect_rows(activity.weekly_average_activity(logs)) == [
        (6, 22.5),
        (7, 26.667),
        (8, None),
    ]


def test_weekly_averages_round_half_to_even(spark):
    def make_week_rows(week, total_events, row_count):
        return [log(1, 1, week, total_events)] + [log(1, 1, week, 0)] * (row_count - 1)

    rows = (
        make_week_rows(1, 1, 16)
        + make_week_rows(2, 3, 16)
        + make_week_rows(3, 1, 2000)
        + make_week_rows(None, -5, 2000)
    )
    averages_df = activity.weekly_average_activity(make_log_df(spark, rows))
    assert collect_rows(averages_df) == [
        (1, 0.062),
        (2, 0.188),
        (3, 0.0),
        (None, -0.002),
    ]


def test_peak_activity_selects_top_groups_before_sorting_by_week(logs):
    peaks_df = funding.peak_activity_by_funding(logs, count=3)
    assert [row[:2] for row in collect_rows(peaks_df)] == [
        ("контракт", 6),
        ("3", 7),
        (None, 8),
    ]


def test_peak_week_is_selected_by_mean_not_sum(logs):
    assert collect_sorted_rows(funding.peak_week_funding_split(logs)) == [
        ("3", 7, None, 2.0, 0.0),
        ("бюджет", 7, 30.0, 6.0, 2.0),
        ("контракт", 7, 25.0, 4.5, 2.0),
    ]


def test_idle_streak_ends_on_missing_negative_or_active_week(spark):
    event_counts = [0, 0, 0, -1, 0, 0, None, 0, 0, 0, 0, 0, 0]
    rows = [log(1, 1, week, count) for week, count in enumerate(event_counts, start=1)]
    streaks_df = engagement.idle_streaks(
        make_log_df(spark, [*rows, log(1, 1, 10, 4), log(1, 1, 2, -1)])
    )
    assert collect_sorted_rows(streaks_df) == [
        (1, 1, 1, 3, 3, True),
        (1, 1, 11, 13, 3, False),
    ]


def test_funnel_stage_counts_only_on_or_after_previous_stage_week(spark):
    rows = [
        log(1, 1, 6, s_a_course_module_viewed=1),
        log(1, 1, 7, s_course_viewed=1, s_q_attempt_viewed=1),
        log(1, 2, 7, s_course_viewed=1, s_a_course_module_viewed=1),
        log(1, 2, 9, s_q_attempt_viewed=1),
        log(1, 3, None, s_course_viewed=1),
    ]
    assert collect_rows(engagement.engagement_funnel(make_log_df(spark, rows))) == [
        (1, 3, 2, 1, 1, 0)
    ]


def test_quartiles_interpolate_and_outliers_must_exceed_threshold(spark):
    event_counts = [1, 1, 1, 2, 2, 3, 3, 3, 17, 18]
    logs = make_log_df(
        spark,
        [log(1, student_id, 6, count) for student_id, count in enumerate(event_counts)],
    )
    assert collect_rows(course_week_quartiles(logs)) == [(1, 6, 10, 1.25, 2.5, 3.0)]
    assert collect_sorted_rows(activity_outliers(logs, factor=14.5)) == [
        (1, 6, 9, 18, 2.5, 1.0)
    ]
    assert activity_outliers(logs, min_rows=11).isEmpty()


def test_grade_history_starts_from_highest_logged_grade(spark):
    logs = make_log_df(spark, [log(1, 1, namer_level="2"), log(1, 1, namer_level="3")])
    changes = [
        (9, None, "3"),
        (5, 1, "4"),
        (6, 1, "4"),
        (1, 2, "5 "),
        (2, 3, "2"),
        (2, 3, "2"),
    ]
    updates = [
        update(id_, day, log(1, 1, namer_level=grade)) for id_, day, grade in changes
    ]
    history_df = grades.grade_change_history(logs, make_update_df(spark, updates))
    transitions_df = history_df.select("update_id", "old_grade", "new_grade")
    assert collect_sorted_rows(transitions_df) == [(2, "4", "2"), (5, "3", "4")]
