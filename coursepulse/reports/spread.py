"""Exact quartiles and outlier detection for event counts per course and week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.predicates import all_not_null
from coursepulse.operators.histograms import (
    build_histogram,
    compute_quantiles,
    with_median,
)
from coursepulse.operators.joins import Lookup

_COURSE_WEEK_KEY = ("courseid", "num_week")


def course_week_quartiles(logs: DataFrame) -> DataFrame:
    """Compute the non-null count and quartiles of ``s_all`` per course and week."""
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    value_count = F.sum("frequency").alias("value_count")
    return compute_quantiles(
        _build_weekly_histograms(logs),
        _COURSE_WEEK_KEY,
        "s_all",
        quartiles,
        value_count,
    )


def activity_outliers(
    logs: DataFrame, min_rows: int = 10, factor: float = 10.0
) -> DataFrame:
    """Return log rows whose event count is a high outlier for their course and week.

    An outlier exceeds the median by more than ``factor`` times the median absolute ``deviation``
    (floored at 1). Groups with fewer than ``min_rows`` values lack a reliable baseline and are skipped.
    """
    histogram = with_median(
        _build_weekly_histograms(logs), _COURSE_WEEK_KEY, "s_all", "median_events"
    )
    group_stats = compute_quantiles(
        histogram.withColumn(
            "distance", F.abs(F.col("s_all") - F.col("median_events"))
        ),
        _COURSE_WEEK_KEY,
        "distance",
        {"deviation": 0.5},
        F.sum("frequency").alias("rows"),
        F.max("s_all").alias("largest"),
        F.max("median_events").alias("median_events"),
    )
    threshold = F.col("median_events") + factor * F.greatest("deviation", F.lit(1.0))
    outlier_groups = group_stats.filter(
        (F.col("rows") >= min_rows) & (F.col("largest") > threshold)
    )
    event_counts = logs.select(*_COURSE_WEEK_KEY, "userid", "s_all")
    lookup = Lookup.of(outlier_groups.drop("rows", "largest"), _COURSE_WEEK_KEY)
    return lookup.join(event_counts).filter(F.col("s_all") > threshold)


def _build_weekly_histograms(logs: DataFrame) -> DataFrame:
    return build_histogram(
        logs.filter(all_not_null(*_COURSE_WEEK_KEY, "s_all")), _COURSE_WEEK_KEY, "s_all"
    )
