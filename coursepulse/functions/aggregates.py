"""Aggregate expressions that standardize null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counters averaged in the activity reports: all events, course views and quiz views.
REPORTED_COUNTERS = ("s_all", "s_course_viewed", "s_q_attempt_viewed")
ACTIVITY_MEAN_COLUMNS = tuple(f"avg_{counter}" for counter in REPORTED_COUNTERS)


def sum_or_zero(column: str | Column) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def activity_means() -> list[Column]:
    """Return the mean of each reported counter, aliased as in ``ACTIVITY_MEAN_COLUMNS``."""
    return [F.avg(counter).alias(f"avg_{counter}") for counter in REPORTED_COUNTERS]


def partial_mean_aggregates(*columns: str) -> list[Column]:
    """Return partial sums and counts that ``pooled_mean`` can roll up to a coarser grain."""
    sums = [F.sum(column).alias(f"{column}_sum") for column in columns]
    counts = [F.count(column).alias(f"{column}_count") for column in columns]
    return sums + counts


def pooled_mean(column: str) -> Column:
    """Compute the overall mean from ``partial_mean_aggregates``, or null if there are no values."""
    return F.try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))


def pooled_activity_means() -> list[Column]:
    """Compute ``activity_means`` from the ``partial_mean_aggregates`` of the reported counters."""
    return [
        pooled_mean(counter).alias(f"avg_{counter}") for counter in REPORTED_COUNTERS
    ]


def concat_distinct_names(column: str) -> Column:
    """Return distinct non-null names, comma-separated in code point order, or null if there are none.

    Use only for names from the department lookup table, which bounds the size of the collected set.
    """
    names = F.sort_array(F.collect_set(column))
    return F.when(F.size(names) > 0, F.array_join(names, ", "))
