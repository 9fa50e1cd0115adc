"""Test the physical plan properties that determine query scalability."""

import re

import pytest

from coursepulse.cli import discover_queries
from coursepulse.operators.linear_system import SparseMatrix
from coursepulse.operators.records import validate_records
from coursepulse.plans.cleaning import get_invalid_rows, cast_valid_rows
from coursepulse.schemas import RAW_LOG_SCHEMA
from coursepulse.sources.scratch import materialize
from coursepulse.sources.tables import read_log_lines, read_logs
from tests.comparing import get_explain_output

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_explain_output(QUERIES[name](spark, sample_dir))


def count_shuffles(physical_plan):
    return len(re.findall(r"\bExchange ", physical_plan))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("department_count", "depart:bigint"),
        ("weekly_average_activity", "num_week:int,s_all:int"),
        ("shared_courses", "courseid:bigint,depart:bigint"),
        ("overall_average_activity", "s_all_avg:string"),
        ("idle_streaks", "courseid:bigint,userid:bigint,num_week:int,s_all:int"),
    ],
)
def test_logs_are_scanned_once_with_column_pruning(plan, name, columns):
    read_schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan(name))
    assert [schema for schema in read_schemas if not schema.startswith("id:")] == [
        columns
    ]


def test_grade_filter_is_pushed_down_and_lookup_is_broadcast(plan):
    physical_plan = plan("top_department_failing")
    assert "EqualTo(namer_level,2)" in physical_plan
    assert "BroadcastHashJoin" in physical_plan and "SortMergeJoin" not in physical_plan


@pytest.mark.parametrize(
    "name",
    ["most_active_student", "top_department_by_courses", "peak_activity_by_funding"],
)
def test_top_n_queries_avoid_global_sort(plan, name):
    physical_plan = plan(name)
    assert (
        "TakeOrderedAndProject" in physical_plan
        and "rangepartitioning" not in physical_plan
    )


def test_top_courses_apply_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("top_courses_per_department"))


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("logs_with_department", 0),
        ("shared_course_logs", 0),
        ("rows_with_decimal_comma", 0),
        ("funding_week_activity", 1),
        ("missing_log_weeks", 1),
        ("idle_streaks", 1),
        ("retype_audit", 1),
        ("activity_grade_correlation", 1),
        ("course_week_quartiles", 2),
        ("course_peak_week_funding_split", 2),
    ],
)
def test_shuffle_count(plan, name, count):
    assert count_shuffles(plan(name)) == count


def test_generated_methods_stay_below_jit_size_limit(spark, sample_dir):
    logs = read_logs(spark, sample_dir)
    lines_df = read_log_lines(spark, sample_dir)
    for df in (
        validate_records(lines_df, RAW_LOG_SCHEMA),
        cast_valid_rows(logs),
        get_invalid_rows(logs),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_explain_output(df, "codegen")
        )
        assert max(map(int, method_sizes)) < 8000


def test_cleaning_does_not_shuffle(spark, sample_dir):
    assert (
        count_shuffles(
            get_explain_output(cast_valid_rows(read_logs(spark, sample_dir)))
        )
        == 0
    )


@pytest.mark.parametrize("name", ["type_violations", "primary_key_violations"])
def test_each_line_is_split_once(plan, name):
    assert plan(name).count("regexp_extract_all") == 1


@pytest.mark.parametrize("edges_per_slice", [2, 100])
def test_matrix_vector_product_does_not_shuffle_edges(
    spark, as_if_huge, edges_per_slice
):
    vector_df = materialize(spark.range(3).selectExpr("id node", "1D value"))
    edges_df = materialize(
        spark.range(9).selectExpr("id % 3 source", "id target", "1D weight")
    )
    with SparseMatrix(edges_df, edges_per_slice) as matrix:
        assert matrix.times(vector_df).count() == 9
        physical_plan = get_explain_output(matrix.times(vector_df))
    edge_join_subplan = re.search(
        r"Join \[source.*?InMemoryTableScan", physical_plan, re.DOTALL
    ).group()
    assert count_shuffles(edge_join_subplan) == 0
