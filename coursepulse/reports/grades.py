"""Reports on grades by student and course, and their correlation with activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.aggregates import (
    REPORTED_COUNTERS,
    activity_means,
    partial_mean_aggregates,
    pooled_mean,
    sum_or_zero,
)
from coursepulse.functions.codes import (
    FAILING_GRADE,
    GRADES,
    TOP_GRADE,
    grade_number,
    is_graded,
)
from coursepulse.functions.predicates import is_active, all_not_null
from coursepulse.functions.weeks import collect_weeks
from coursepulse.operators.columns import profile_columns
from coursepulse.operators.histograms import build_histogram, compute_quantiles
from coursepulse.operators.joins import Lookup
from coursepulse.operators.ordering import with_lag
from coursepulse.reports.enrolments import aggregate_enrolments
from coursepulse.schemas import COUNTERS, ENROLMENT_KEY, LOG_KEY
from coursepulse.sources.scratch import materialize


def grade_distribution(logs: DataFrame) -> DataFrame:
    """Count distinct students per grade, sorted by grade. A student can count in several grades."""
    by_grade = logs.filter(is_graded()).groupBy("namer_level")
    return by_grade.agg(F.count_distinct("userid").alias("count")).orderBy(
        "namer_level"
    )


def student_standing(logs: DataFrame) -> DataFrame:
    """Compute each student's course counts, mean grade and academic standing.

    The standing is ``failing`` with any failing grade, ``excellent`` with only top grades,
    ``ungraded`` without grades, and ``passing`` otherwise.
    """
    min_grade = F.min("grade")
    standing = (
        F.when(min_grade.isNull(), "ungraded")
        .when(min_grade == int(FAILING_GRADE), "failing")
        .when(min_grade == int(TOP_GRADE), "excellent")
        .otherwise("passing")
    )
    by_student = aggregate_enrolments(logs).groupBy("userid")
    return by_student.agg(
        F.count("*").alias("course_count"),
        F.count("grade").alias("graded_count"),
        F.count_if(F.col("grade") == int(FAILING_GRADE)).alias("failed_count"),
        F.avg("grade").alias("mean_grade"),
        standing.alias("standing"),
    )


def course_scorecard(logs: DataFrame) -> DataFrame:
    """Compute student and grade counts, pass rate, mean grade and exact median events by course."""
    grade_counts = {
        f"grade_{grade}": F.count_if(F.col("grade") == int(grade)) for grade in GRADES
    }
    histogram = build_histogram(
        aggregate_enrolments(logs, sum_or_zero("s_all").alias("events")),
        ["courseid"],
        "events",
        *(count.alias(name) for name, count in grade_counts.items()),
        *partial_mean_aggregates("grade"),
    )
    num_graded = F.sum("grade_count")
    return compute_quantiles(
        histogram,
        ["courseid"],
        "events",
        {"median_events": 0.5},
        F.sum("frequency").alias("student_count"),
        *(F.sum(name).alias(name) for name in grade_counts),
        F.try_divide(num_graded - F.sum(f"grade_{FAILING_GRADE}"), num_graded).alias(
            "pass_rate"
        ),
        pooled_mean("grade").alias("mean_grade"),
    )


def activity_by_grade(logs: DataFrame) -> DataFrame:
    """Compute enrolment count, active share and mean activity per enrolment grade and week.

    Nearly all log rows already contain their enrolment's grade, so only enrolments with
    inconsistent grades across their rows are joined back to the log.
    """
    graded_enrolments = materialize(
        aggregate_enrolments(
            logs,
            F.min(F.zeroifnull(grade_number())).alias("lowest_grade"),
            collect_weeks().alias("weeks"),
            collect_weeks(is_active()).alias("active_weeks"),
        ).filter(all_not_null("grade"))
    )
    was_active = F.array_contains("active_weeks", F.col("week"))
    enrolment_counts = (
        graded_enrolments.withColumn("week", F.explode("weeks"))
        .groupBy("grade", F.col("week").cast("int").alias("num_week"))
        .agg(
            F.count("*").alias("enrolment_count"),
            (F.count_if(was_active) / F.count("*")).alias("active_share"),
        )
    )
    grade_overrides = graded_enrolments.filter("lowest_grade < grade").select(
        *ENROLMENT_KEY, "grade"
    )
    counters = logs.filter(all_not_null(*LOG_KEY)).select(
        *LOG_KEY, "namer_level", *REPORTED_COUNTERS
    )
    means = (
        Lookup(grade_overrides, ENROLMENT_KEY)
        .join(counters, "left")
        .groupBy(F.coalesce("grade", grade_number()).alias("grade"), "num_week")
        .agg(*activity_means())
    )
    return enrolment_counts.join(means, ["grade", "num_week"])


def activity_grade_correlation(logs: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between each counter and the row-level grade, per week.

    The correlation is null if either variable is constant.
    """

    def build_metrics(counter: str) -> dict[str, Column]:
        grade = F.when(all_not_null(counter), F.col("grade"))
        both_vary = (F.min(counter) < F.max(counter)) & (F.min(grade) < F.max(grade))
        stddev_product = F.stddev_pop(counter) * F.stddev_pop(grade)
        return {
            "pair_count": F.count(counter),
            "correlation": F.when(
                both_vary, F.covar_pop(counter, grade) / stddev_product
            ),
        }

    graded_logs = logs.filter(all_not_null("num_week") & is_graded()).withColumn(
        "grade", grade_number()
    )
    return profile_columns(
        graded_logs, COUNTERS, build_metrics, "counter", ["num_week"]
    )


def grade_change_history(logs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that changed an enrolment's grade, with the old and new grades.

    An enrolment's history starts with its grade in the log, followed by its graded updates ordered
    by ``changed_at`` (nulls first) and ``update_id``, so the result is independent of arrival order.
    """
    initial_grades = aggregate_enrolments(logs.filter(is_graded())).select(
        *ENROLMENT_KEY, F.col("grade").cast("string").alias("new_grade")
    )
    grade_updates = (
        updates.filter(all_not_null(*ENROLMENT_KEY) & is_graded())
        .select(
            "update_id",
            *ENROLMENT_KEY,
            "changed_at",
            F.col("namer_level").alias("new_grade"),
        )
        .distinct()
    )
    # Initial grades have a null changed_at and update_id, so they sort before every update.
    history = grade_updates.unionByName(initial_grades, allowMissingColumns=True)
    return (
        with_lag(
            history,
            ENROLMENT_KEY,
            ["changed_at", "update_id"],
            "new_grade",
            "old_grade",
        )
        .filter(
            all_not_null("update_id")
            & ~F.col("old_grade").eqNullSafe(F.col("new_grade"))
        )
        .select("update_id", *ENROLMENT_KEY, "changed_at", "old_grade", "new_grade")
    )
