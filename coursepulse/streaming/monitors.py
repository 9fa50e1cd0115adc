"""Streaming reports and alert tables.

Reports of bounded size are overwritten in every micro-batch. Tables that grow with the data are
upserted with only the changed rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.functions.aggregates import activity_means
from coursepulse.functions.codes import is_graded
from coursepulse.functions.predicates import is_active, all_not_null
from coursepulse.reports.departments import with_department_name
from coursepulse.reports.engagement import MIN_IDLE_WEEKS
from coursepulse.reports.funding import label_funding_weeks
from coursepulse.reports.joint_teaching import describe_shared_courses
from coursepulse.schemas import ENROLMENT_KEY, LOG_KEY
from coursepulse.sources.store import Commit, Store
from coursepulse.streaming.repeats import deduplicate_rows
from coursepulse.streaming.runner import start

FUNDING_WEEK_ACTIVITY = "funding_week_activity"
DEPARTMENT_GRADES = "department_grades"
DAILY_INTAKE = "daily_intake"
SHARED_COURSES = "live_shared_courses"
IDLE_ENROLMENTS = "idle_enrolments"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def start_funding_week_activity_stream(
    logs_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the log row count and mean activity per funding code and week."""
    grouped = logs_df.groupBy("name_osno", "num_week")
    report_df = label_funding_weeks(
        grouped.agg(F.count("*").alias("log_rows"), *activity_means())
    )

    def write_batch(commit: Commit, full_report_df: DataFrame) -> None:
        commit.replace(FUNDING_WEEK_ACTIVITY, full_report_df)

    return start(
        report_df, "complete", store, FUNDING_WEEK_ACTIVITY, write_batch, interval
    )


def start_department_grades_stream(
    logs_df: DataFrame,
    departments_df: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the exact distinct student count per department name and grade."""
    keys = ["name", "namer_level"]
    graded_df = with_department_name(
        logs_df.filter(all_not_null("userid") & is_graded()), departments_df
    )

    def write_batch(commit: Commit, new_students_df: DataFrame) -> None:
        increments_df = new_students_df.select(*keys, F.lit(1).alias("student_count"))
        _merge_into_report(
            commit,
            DEPARTMENT_GRADES,
            increments_df,
            keys,
            student_count=F.sum("student_count"),
        )

    students_df = deduplicate_rows(graded_df.select(*keys, "userid"))
    return start(students_df, "update", store, DEPARTMENT_GRADES, write_batch, interval)


def start_daily_intake_stream(
    updates_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain, per UTC change date: distinct updates, those over a day late, and max delay."""
    changed_micros = F.unix_micros("changed_at")
    delay_micros = F.unix_micros("received_at") - changed_micros
    # Use days since the epoch so the date does not depend on the session time zone.
    epoch_day = (
        changed_micros - F.pmod(changed_micros, F.lit(_MICROS_PER_DAY))
    ) / _MICROS_PER_DAY

    def write_batch(commit: Commit, new_updates_df: DataFrame) -> None:
        increments_df = new_updates_df.select(
            F.date_from_unix_date(epoch_day.cast("int")).alias("change_date"),
            F.lit(1).alias("update_count"),
            (delay_micros > _MICROS_PER_DAY).cast("int").alias("late_count"),
            (delay_micros / _MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
        _merge_into_report(
            commit,
            DAILY_INTAKE,
            increments_df,
            ["change_date"],
            update_count=F.sum("update_count"),
            late_count=F.sum("late_count"),
            max_delay_seconds=F.max("max_delay_seconds"),
        )

    timestamped_df = updates_df.filter(all_not_null("changed_at")).select(
        "update_id", "changed_at", "received_at"
    )
    return start(
        deduplicate_rows(timestamped_df),
        "update",
        store,
        DAILY_INTAKE,
        write_batch,
        interval,
    )


def start_shared_courses_stream(
    logs_df: DataFrame,
    departments_df: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the table of jointly taught courses and their departments.

    The state per course is its set of department ids. The set only grows, so no deletes are needed.
    """
    course_departments_df = (
        logs_df.filter(all_not_null("courseid", "depart"))
        .groupBy("courseid")
        .agg(F.collect_set("depart").alias("ids"))
        .filter(F.size("ids") > 1)
        .select("courseid", F.explode("ids").alias("depart"))
    )

    def write_batch(commit: Commit, changed_df: DataFrame) -> None:
        commit.upsert(
            SHARED_COURSES,
            describe_shared_courses(changed_df, departments_df),
            ["courseid"],
        )

    return start(
        course_departments_df, "update", store, SHARED_COURSES, write_batch, interval
    )


def start_idle_enrolments_stream(
    logs_df: DataFrame,
    store: Store,
    interval: str | None = None,
    min_weeks: int = MIN_IDLE_WEEKS,
) -> StreamingQuery:
    """Maintain an alert for each enrolment idle for at least ``min_weeks`` as of its last week.

    An enrolment that was never active counts as idle from its first week. Activity that arrives
    later deletes the alert.
    """
    last_week = F.max("num_week")
    last_active_week = F.max(F.when(is_active(), F.col("num_week")))
    idle_after_week = F.coalesce(last_active_week, F.min("num_week").cast("long") - 1)
    enrolment_activity_df = (
        logs_df.filter(all_not_null(*LOG_KEY, "s_all"))
        .groupBy(*ENROLMENT_KEY)
        .agg(
            last_week.alias("last_week"),
            last_active_week.alias("last_active_week"),
            (last_week - idle_after_week).alias("idle_weeks"),
        )
    )

    def write_batch(commit: Commit, changed_df: DataFrame) -> None:
        is_below_threshold = F.col("idle_weeks") < min_weeks
        commit.upsert(
            IDLE_ENROLMENTS, changed_df, ENROLMENT_KEY, withdrawn=is_below_threshold
        )

    return start(
        enrolment_activity_df, "update", store, IDLE_ENROLMENTS, write_batch, interval
    )


def _merge_into_report(
    commit: Commit,
    name: str,
    increments_df: DataFrame,
    keys: list[str],
    **aggregates: Column,
) -> None:
    """Union rows in the report's schema with the stored report and re-aggregate by ``keys``."""
    if name in commit.tables:
        increments_df = increments_df.unionByName(commit.read(name))
    agg_exprs = (aggregate.alias(column) for column, aggregate in aggregates.items())
    commit.replace(name, increments_df.groupBy(*keys).agg(*agg_exprs))
