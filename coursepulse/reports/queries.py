"""Entry points that run each report on the tables in a data directory.

Queries that persist output accept a ``target`` store. If it is omitted, they create a new store in
the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from coursepulse.functions.codes import FAILING_GRADE, TOP_GRADE
from coursepulse.operators import sampling
from coursepulse.reports import (
    activity,
    course_network,
    departments,
    engagement,
    enrolments,
    estimates,
    funding,
    grades,
    joint_teaching,
    spread,
)
from coursepulse.sources.store import Store
from coursepulse.sources.tables import (
    read_departments,
    read_facts,
    read_logs,
    read_updates,
)


def _read_facts_and_departments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_facts(spark, data_dir), read_departments(spark, data_dir)


def preview_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary log rows for spot-checking a load."""
    return sampling.preview(read_logs(spark, data_dir))


def random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five random log rows, resampled on every call."""
    return sampling.sample_table(read_logs(spark, data_dir))


def logs_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student, course and department name of every log row."""
    return departments.logs_with_department(
        *_read_facts_and_departments(spark, data_dir)
    )


def department_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the departments that have courses on the portal."""
    return departments.department_count(read_facts(spark, data_dir))


def courses_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the courses taught by each department."""
    return departments.courses_per_department(
        *_read_facts_and_departments(spark, data_dir)
    )


def top_department_by_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department that teaches the most courses."""
    return departments.top_department_by_courses(
        *_read_facts_and_departments(spark, data_dir)
    )


def top_department_excellent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department that has the most students with a top grade."""
    return departments.top_department_by_grade(
        *_read_facts_and_departments(spark, data_dir), TOP_GRADE
    )


def top_department_failing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department that has the most students with a failing grade."""
    return departments.top_department_by_grade(
        *_read_facts_and_departments(spark, data_dir), FAILING_GRADE
    )


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each department's size, activity, and shares of top and failing grades."""
    return departments.department_scorecard(
        *_read_facts_and_departments(spark, data_dir)
    )


def department_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's week-over-week activity trend."""
    return departments.department_weekly_trend(
        *_read_facts_and_departments(spark, data_dir)
    )


def top_courses_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top three courses by event count."""
    return departments.top_courses_per_department(
        *_read_facts_and_departments(spark, data_dir)
    )


def multi_department_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the courses logged under more than one department ID."""
    return joint_teaching.multi_department_courses(read_facts(spark, data_dir))


def shared_course_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows of jointly taught courses."""
    return joint_teaching.shared_course_logs(read_logs(spark, data_dir))


def shared_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each jointly taught course with its department names."""
    return joint_teaching.shared_courses(*_read_facts_and_departments(spark, data_dir))


def shared_course_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jointly taught courses."""
    return joint_teaching.shared_course_count(
        *_read_facts_and_departments(spark, data_dir)
    )


def department_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of departments that share a course."""
    return joint_teaching.department_pairs(
        *_read_facts_and_departments(spark, data_dir)
    )


def department_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group departments into connected components linked by shared courses."""
    return joint_teaching.department_groups(
        *_read_facts_and_departments(spark, data_dir)
    )


def overall_average_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portal-wide mean of the weekly averages provided in the source data."""
    return activity.overall_average_activity(read_logs(spark, data_dir))


def weekly_average_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean events per log row for each week."""
    return activity.weekly_average_activity(read_facts(spark, data_dir))


def most_active_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student with the most events in a single course and week."""
    return activity.most_active_student(read_facts(spark, data_dir))


def most_active_student_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student with the most events in the semester."""
    return activity.most_active_student_total(read_facts(spark, data_dir))


def decode_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funding label of every log row."""
    return funding.decode_funding(read_facts(spark, data_dir))


def funding_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean activity by funding code and week."""
    return funding.funding_week_activity(read_facts(spark, data_dir))


def peak_activity_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of ``funding_week_activity`` by mean events, sorted by week."""
    return funding.peak_activity_by_funding(read_facts(spark, data_dir))


def peak_week_funding_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity by funding code for the portal's peak week."""
    return funding.peak_week_funding_split(read_facts(spark, data_dir))


def course_peak_week_funding_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity by funding code for each course's peak week."""
    return funding.course_peak_week_funding_split(read_facts(spark, data_dir))


def pre_exam_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity by funding code and weeks until the assessment."""
    return funding.pre_exam_activity(read_facts(spark, data_dir))


def cohort_activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate students and activity by funding, form, level and year, with all subtotals."""
    return funding.cohort_activity_cube(read_facts(spark, data_dir))


def enrolment_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save and return one summary row per student and course."""
    summary = enrolments.enrolment_summary(read_facts(spark, data_dir))
    return Store(spark, target).replace("enrolment_summary", summary)


def student_rank_in_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by activity within each course."""
    return enrolments.student_rank_in_course(read_facts(spark, data_dir))


def stratified_enrolment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% sample of enrolments, stratified by grade, for manual review."""
    return enrolments.stratified_enrolment_sample(read_facts(spark, data_dir))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per grade."""
    return grades.grade_distribution(read_facts(spark, data_dir))


def student_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each student as excellent, passing, failing or ungraded overall."""
    return grades.student_standing(read_facts(spark, data_dir))


def course_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each course's size, grades and median activity."""
    return grades.course_scorecard(read_facts(spark, data_dir))


def activity_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly activity by final grade."""
    return grades.activity_by_grade(read_facts(spark, data_dir))


def activity_grade_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each counter and the grade, per week."""
    return grades.activity_grade_correlation(read_facts(spark, data_dir))


def grade_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every grade change caused by an update."""
    return grades.grade_change_history(
        read_facts(spark, data_dir), read_updates(spark, data_dir)
    )


def idle_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each enrolment's inactivity streaks of three or more weeks."""
    return engagement.idle_streaks(read_facts(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute enrolment retention by the number of weeks since the enrolment began."""
    return engagement.weekly_retention(read_facts(spark, data_dir))


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's engagement funnel, from viewing the course to submitting work."""
    return engagement.engagement_funnel(read_facts(spark, data_dir))


def course_week_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of event counts per course and week."""
    return spread.course_week_quartiles(read_facts(spark, data_dir))


def activity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event counts that are far above the median for their course and week."""
    return spread.activity_outliers(read_facts(spark, data_dir))


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active students per department ID and week."""
    sketches = estimates.build_weekly_student_sketches(read_facts(spark, data_dir))
    return estimates.approx_active_students(sketches)


def approx_cumulative_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save weekly sketches and use them to estimate cumulative distinct students per department."""
    logs, department_lookup = _read_facts_and_departments(spark, data_dir)
    sketches = estimates.build_weekly_student_sketches(logs)
    saved_sketches = Store(spark, target).replace("weekly_student_sketches", sketches)
    return estimates.approx_cumulative_reach(saved_sketches, department_lookup)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of each counter per week."""
    return estimates.approx_activity_quantiles(read_facts(spark, data_dir))


def approx_busiest_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which courses account for a significant share of the log (heavy hitters)."""
    return estimates.approx_busiest_courses(read_facts(spark, data_dir))


def course_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of courses with five or more students in common."""
    return course_network.course_overlap(read_facts(spark, data_dir))


def course_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster courses into likely programmes based on student overlap."""
    return course_network.course_families(read_facts(spark, data_dir))


def course_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's PageRank in the student overlap graph."""
    return course_network.course_centrality(read_facts(spark, data_dir))
