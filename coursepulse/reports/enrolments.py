"""Enrolment-level aggregates, on which most analyses are built.

An *enrolment* is a pair of non-null ``courseid`` and ``userid``. Its *grade* is the highest valid
grade on any of its rows, or null if there is none. Its *events* are the sum of its ``s_all`` values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.aggregates import sum_or_zero
from coursepulse.functions.codes import grade_number
from coursepulse.functions.predicates import is_active, all_not_null
from coursepulse.functions.weeks import collect_weeks
from coursepulse.operators.histograms import build_histogram, with_cumulative_counts
from coursepulse.operators.joins import Lookup
from coursepulse.operators.sampling import stratified_sample
from coursepulse.schemas import COUNTERS, ENROLMENT_KEY
from coursepulse.sources.scratch import materialize

# Output column name for the sum of each counter.
COUNTER_ALIASES = dict(
    zip(
        COUNTERS,
        ("total_events", "course_views", "quiz_views", "module_views", "submissions"),
    )
)


def aggregate_enrolments(logs: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per enrolment with its ``grade`` and the given aggregates."""
    grouped = logs.filter(all_not_null(*ENROLMENT_KEY)).groupBy(*ENROLMENT_KEY)
    return grouped.agg(F.max(grade_number()).alias("grade"), *aggregates)


def enrolment_summary(logs: DataFrame) -> DataFrame:
    """Return each enrolment's grade, week range, logged and active week counts and counter sums."""
    return aggregate_enrolments(
        logs,
        F.min("num_week").alias("first_week"),
        F.max("num_week").alias("last_week"),
        F.size(collect_weeks()).cast("long").alias("logged_weeks"),
        F.size(collect_weeks(is_active())).cast("long").alias("active_weeks"),
        *(
            sum_or_zero(counter).alias(name)
            for counter, name in COUNTER_ALIASES.items()
        ),
    )


def student_rank_in_course(logs: DataFrame) -> DataFrame:
    """Rank each enrolment by events within its course, with the share of enrolments at or below it.

    Ties share a rank. Ranks are computed on each course's histogram of totals and joined back,
    which avoids sorting a very large course in a single task.
    """
    totals = materialize(
        aggregate_enrolments(logs, sum_or_zero("s_all").alias("total_events")).drop(
            "grade"
        )
    )
    histogram = build_histogram(totals, ["courseid"], "total_events")
    ranks = with_cumulative_counts(histogram, ["courseid"], "total_events").select(
        "courseid",
        "total_events",
        (F.col("value_count") - F.col("at_or_below") + 1).alias("activity_rank"),
        (F.col("at_or_below") / F.col("value_count")).alias("share_at_or_below"),
    )
    return Lookup.of(ranks, ["courseid", "total_events"]).join(totals)


def stratified_enrolment_sample(
    logs: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Randomly sample ``1 / one_in`` of the enrolments, stratified by grade (including ungraded)."""
    return stratified_sample(
        aggregate_enrolments(logs), "grade", ENROLMENT_KEY, one_in, seed
    )
