"""Tests that sketch-based distinct counts stay within 5% of the exact counts."""

import pytest
from pyspark.sql import functions as F

from coursepulse.reports import estimates, queries
from tests import brute_force
from tests.comparing import collect_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_by_key(df):
    return {row[:-1]: row[-1] for row in collect_rows(df)}


def test_approx_active_students_is_within_tolerance(spark, data_dir):
    active_logs = brute_force.filter_active_rows(brute_force.table(data_dir))
    exact = active_logs.groupby(["depart", "num_week"]).userid.nunique().to_dict()
    estimated = collect_by_key(queries.approx_active_students(spark, data_dir))
    assert estimated == pytest.approx(exact, rel=0.05, abs=1)


def test_approx_cumulative_reach_is_within_tolerance(spark, data_dir):
    active_logs = brute_force.filter_active_rows(brute_force.table(data_dir))
    departments = brute_force.table(data_dir, "departments")
    joined = active_logs.merge(departments, left_on="depart", right_on="id")
    sorted_by_week = joined.sort_values("num_week")[["name", "num_week", "userid"]]
    students_by_department, exact = {}, {}
    for department, week, student in brute_force.to_tuples(sorted_by_week):
        students_by_department.setdefault(department, set()).add(student)
        exact[department, week] = len(students_by_department[department])
    estimated = collect_by_key(queries.approx_cumulative_reach(spark, data_dir))
    assert estimated == pytest.approx(exact, rel=0.05, abs=1)


def test_sketch_size_is_bounded_for_one_million_students(spark):
    logs_df = spark.range(10**6).selectExpr(
        "id AS userid", "1 AS depart", "6 num_week", "1 AS s_all"
    )
    sketches_df = estimates.build_weekly_student_sketches(logs_df)
    assert sketches_df.select(F.length("sketch")).first()[0] < 9_000
    estimate = estimates.approx_active_students(sketches_df).first().active_students
    assert estimate == pytest.approx(10**6, rel=0.05)
