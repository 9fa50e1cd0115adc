"""Reporting jobs that write their results to a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.aggregates import sum_or_zero
from coursepulse.functions.codes import FAILING_GRADE, GRADES, TOP_GRADE
from coursepulse.plans.cleaning import write_cleaned_logs
from coursepulse.plans.loading import add_department_files, add_log_files
from coursepulse.quality.inventory import count_rows
from coursepulse.reports.activity import most_active_student, weekly_average_activity
from coursepulse.reports.departments import (
    courses_per_department,
    department_count,
    department_totals,
    get_top_department,
    top_department_by_grade,
)
from coursepulse.reports.funding import peak_activity_by_funding
from coursepulse.reports.grades import grade_distribution
from coursepulse.reports.joint_teaching import shared_courses
from coursepulse.schemas import TOTAL_AVERAGE
from coursepulse.sources.scratch import materialize, scratch_scope
from coursepulse.sources.store import Store, Snapshot
from coursepulse.sources.tables import DEPARTMENTS, LOGS, TYPED_LOGS

HEADLINE = "headline"
DEPARTMENT_REPORT = "department_report"


@scratch_scope()
def semester_report_pack(
    store: Store, logs: DataFrame, departments: DataFrame
) -> DataFrame:
    """Write the semester reports from a raw or cleaned log, and return the headline metrics.

    All reports are replaced atomically. Those unaffected by duplicate rows share one materialized
    aggregate of the log, which has roughly one row per enrolment.
    """
    grouped = logs.groupBy("depart", "courseid", "userid", "namer_level")
    enrolments_df = materialize(grouped.agg(F.max("s_all").alias("s_all")))
    with store.commit() as commit:
        commit.replace(
            "courses_per_department", courses_per_department(enrolments_df, departments)
        )
        commit.replace("shared_courses", shared_courses(enrolments_df, departments))
        commit.replace("grade_distribution", grade_distribution(enrolments_df))
        commit.replace("weekly_average_activity", weekly_average_activity(logs))
        commit.replace("peak_activity_by_funding", peak_activity_by_funding(logs))
        return commit.replace(
            HEADLINE, _build_headline_metrics(commit, enrolments_df, departments)
        )


def build_department_report_from_exports(
    store: Store, log_folder: str, department_folder: str
) -> DataFrame:
    """Load, validate and clean the exports, then write and return the totals per department.

    Also writes the raw and typed logs, the department lookup, both manifests and the invalid rows.
    """
    with store.commit() as commit:
        add_log_files(commit, log_folder)
        add_department_files(commit, department_folder)
        write_cleaned_logs(commit, commit.read(LOGS))
        totals_df = department_totals(
            commit.read(TYPED_LOGS), commit.read(DEPARTMENTS), TOTAL_AVERAGE
        )
        report_df = totals_df.withColumnRenamed(
            "mean_activity", "total_average_activity"
        )
        return commit.replace(DEPARTMENT_REPORT, report_df)


def _build_headline_metrics(
    snapshot: Snapshot, enrolments_df: DataFrame, departments: DataFrame
) -> DataFrame:
    most_courses_df = get_top_department(
        snapshot.read("courses_per_department"), "course_count"
    )
    metrics = {
        "department_count": department_count(enrolments_df),
        "most_courses": most_courses_df.select("name"),
        "most_excellent": top_department_by_grade(
            enrolments_df, departments, TOP_GRADE
        ).select("name"),
        "most_failing": top_department_by_grade(
            enrolments_df, departments, FAILING_GRADE
        ).select("name"),
        "shared_course_count": count_rows(snapshot.read("shared_courses")),
        "most_active_userid": most_active_student(enrolments_df),
    }
    student_counts = (
        sum_or_zero(F.when(F.col("namer_level") == grade, F.col("count"))).alias(
            f"students_{grade}"
        )
        for grade in GRADES
    )
    grade_counts_df = snapshot.read("grade_distribution").agg(*student_counts)
    return grade_counts_df.select(
        *(metric_df.scalar().alias(name) for name, metric_df in metrics.items()), "*"
    )
