"""Student engagement and retention reports. Duplicate log rows do not affect the results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.predicates import is_active, all_not_null
from coursepulse.functions.weeks import (
    first_week_from,
    consecutive_week_ranges,
    collect_weeks,
)
from coursepulse.reports.enrolments import aggregate_enrolments
from coursepulse.schemas import ENROLMENT_KEY

MIN_IDLE_WEEKS = 3

# Funnel stages in order, each mapped to the counter column that measures it.
FUNNEL_STAGES = {
    "viewed_course": "s_course_viewed",
    "viewed_module": "s_a_course_module_viewed",
    "viewed_quiz": "s_q_attempt_viewed",
    "submitted": "s_a_submission_status_viewed",
}


def idle_streaks(logs: DataFrame, min_weeks: int = MIN_IDLE_WEEKS) -> DataFrame:
    """Find streaks of consecutive idle weeks per enrolment, and whether the student returned.

    A week is idle if its maximum count is exactly 0. A non-idle or missing week ends a streak.
    """
    enrolment_weeks = aggregate_enrolments(
        logs.filter(F.col("s_all") >= 0),
        collect_weeks(F.col("s_all") == 0).alias("with_zero"),
        collect_weeks(is_active()).alias("active"),
    )
    streak_length = F.col("last") - F.col("first") + 1
    return (
        enrolment_weeks.withColumn("idle", F.array_except("with_zero", "active"))
        .select(
            *ENROLMENT_KEY, "active", F.inline(consecutive_week_ranges(F.col("idle")))
        )
        .filter(streak_length >= min_weeks)
        .select(
            *ENROLMENT_KEY,
            F.col("first").cast("int").alias("start_week"),
            F.col("last").cast("int").alias("end_week"),
            streak_length.alias("idle_weeks"),
            F.coalesce(F.array_max("active") > F.col("last"), F.lit(False)).alias(
                "came_back"
            ),
        )
    )


def weekly_retention(logs: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of enrolments, grouped by their first active week."""
    start_week = F.col("start_week")
    active_counts = (
        aggregate_enrolments(
            logs.filter(all_not_null("num_week") & is_active()),
            collect_weeks().alias("weeks"),
        )
        .select(
            F.get("weeks", 0).cast("int").alias("start_week"),
            F.explode("weeks").alias("week"),
        )
        .groupBy(start_week, (F.col("week") - start_week).alias("weeks_since"))
        .agg(F.count("*").alias("active_count"))
    )
    # The whole cohort is active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_count").over(Window.partitionBy(start_week))
    return active_counts.select(
        start_week,
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_count",
        (F.col("active_count") / cohort_size).alias("retention"),
    )


def engagement_funnel(logs: DataFrame) -> DataFrame:
    """Count the enrolments in each course that reach each of the ``FUNNEL_STAGES``.

    A stage only counts if it occurs in or after the week in which the previous stage was reached.
    """
    stages = list(FUNNEL_STAGES)
    progress = aggregate_enrolments(
        logs,
        *(
            collect_weeks(F.col(FUNNEL_STAGES[stage]) > 0).alias(stage)
            for stage in stages
        ),
    )
    # Replace each stage's array of weeks with the week in which the stage is reached.
    progress = progress.withColumn(stages[0], F.array_min(stages[0]))
    for previous_stage, stage in zip(stages, stages[1:]):
        progress = progress.withColumn(
            stage, first_week_from(F.col(stage), F.col(previous_stage))
        )
    return progress.groupBy("courseid").agg(
        F.count("*").alias("enrolled"),
        *(F.count(stage).alias(stage) for stage in stages),
    )
