"""Test that every query with a reference SQL definition returns the same result as that SQL.

Query plans must also be free of cross joins, nested loop joins and Python UDFs.
"""

import re

import pyarrow as pa
import pytest

from coursepulse.cli import discover_queries
from coursepulse.definitions import load_sql_definitions
from tests.comparing import assert_results_equal, get_explain_output, run_sql

QUERIES = discover_queries()
SQL_DEFINITIONS = load_sql_definitions(
    "coursepulse.plans",
    "coursepulse.quality",
    "coursepulse.reports",
    "coursepulse.streaming",
)
ORDERED_QUERIES = {
    "grade_distribution",
    "weekly_average_activity",
    "peak_activity_by_funding",
}


def assert_query_matches_sql(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, SQL_DEFINITIONS[name])
    assert_results_equal(result, expected, ordered=name in ORDERED_QUERIES)
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas", get_explain_output(result)
    )
    return expected.num_rows


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_query_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_edge_cases_using_large_table_code_paths(
    spark, odd_dir, as_if_huge, name
):
    assert assert_query_matches_sql(spark, name, odd_dir) > 0


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1, 2], "b": [0.5, 0.0]},
        {"a": [1, 2], "b": [0.500001, None]},
        {"a": [2, 1], "b": [0.5, None]},
        {"a": [1.0, 2.0], "b": [0.5, None]},
        {"a": [1, 2, 2], "b": [0.5, None, None]},
    ],
)
def test_assert_results_equal_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_results_equal(pa.table({"a": [1, 2], "b": [0.5, None]}), pa.table(other))
