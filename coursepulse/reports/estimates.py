"""Dashboard metrics that may be approximate. Tasks shuffle small summaries, never raw rows or ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.predicates import is_active, all_not_null
from coursepulse.operators.histograms import build_histogram, with_cumulative_counts
from coursepulse.reports.departments import with_department_name
from coursepulse.schemas import COUNTERS

# HyperLogLog with 2^13 buckets: a standard error of about 1.1% in at most 8 KiB.
SKETCH_LOG_BUCKETS = 13

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_weekly_student_sketches(logs: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of active students per department id and week."""
    active_logs = logs.filter(
        all_not_null("depart", "num_week", "userid") & is_active()
    )
    sketch = F.hll_sketch_agg("userid", SKETCH_LOG_BUCKETS)
    return active_logs.groupBy("depart", "num_week").agg(sketch.alias("sketch"))


def approx_active_students(sketches: DataFrame) -> DataFrame:
    """Estimate active students per department id and week from ``build_weekly_student_sketches``."""
    estimate = F.hll_sketch_estimate("sketch")
    return sketches.select("depart", "num_week", estimate.alias("active_students"))


def approx_cumulative_reach(sketches: DataFrame, departments: DataFrame) -> DataFrame:
    """Estimate cumulative distinct students per department and week, using only the sketches.

    A department and week may have several sketches, so sketches of new log rows can be appended.
    """
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("name").orderBy("num_week")
    )
    return (
        with_department_name(sketches, departments)
        .groupBy("name", "num_week")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            "name",
            "num_week",
            F.hll_sketch_estimate(cumulative_sketch).alias("students_so_far"),
        )
    )


def approx_activity_quantiles(logs: DataFrame) -> DataFrame:
    """Compute the ``QUANTILES`` of each counter for every week in which it has non-null values.

    A quantile is the smallest count with at least that fraction of the values at or below it. For
    small integers a histogram is as compact as a quantile sketch, several times faster, and exact.
    """
    group_keys = ["num_week", "index"]
    counter_values = logs.select(
        "num_week", F.posexplode(F.array(*COUNTERS)).alias("index", "value")
    )
    histogram = build_histogram(
        counter_values.filter(all_not_null("num_week", "value")), group_keys, "value"
    )

    def quantile(probability: float) -> Column:
        return F.min(
            F.when(
                F.col("at_or_below") >= probability * F.col("value_count"),
                F.col("value"),
            )
        )

    return (
        with_cumulative_counts(histogram, group_keys, "value")
        .groupBy(*group_keys)
        .agg(
            F.get(F.lit(list(COUNTERS)), "index").alias("counter"),
            F.sum("frequency").alias("value_count"),
            *(
                quantile(probability).alias(name)
                for name, probability in QUANTILES.items()
            ),
        )
        .drop("index")
    )


def approx_busiest_courses(logs: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the courses that account for at least ``min_share`` of log rows with a non-null course.

    Counts are partially aggregated within each task and there are far fewer courses than rows, so
    counting every course costs no more than a sketch would. ``estimated_rows`` is therefore exact.
    """
    course_logs = logs.filter(all_not_null("courseid"))
    counts = course_logs.groupBy("courseid").agg(F.count("*").alias("estimated_rows"))
    total_rows = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.filter(F.col("estimated_rows") >= min_share * total_rows)
