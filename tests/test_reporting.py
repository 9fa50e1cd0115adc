"""Test the semester report pack."""

from coursepulse.definitions import load_sql_definitions
from coursepulse.plans import cleaning
from coursepulse.plans.reporting import semester_report_pack
from coursepulse.schemas import AVERAGES
from coursepulse.sources.tables import read_departments, read_logs
from tests.comparing import assert_results_equal

SQL_DEFINITIONS = load_sql_definitions("coursepulse.reports")
REPORTS = {
    "courses_per_department",
    "shared_courses",
    "grade_distribution",
    "weekly_average_activity",
    "peak_activity_by_funding",
}


def test_raw_and_cleaned_logs_produce_identical_reports(spark, store, odd_dir):
    raw_df = read_logs(spark, odd_dir).filter(~cleaning.has_invalid_average(AVERAGES))
    departments_df = read_departments(spark, odd_dir)
    assert_results_equal(
        semester_report_pack(store, cleaning.cast_valid_rows(raw_df), departments_df),
        semester_report_pack(store, raw_df, departments_df),
    )
