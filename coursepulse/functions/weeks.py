"""Column expressions for sets of week numbers.

The number of distinct weeks per enrolment is bounded by the calendar, regardless of row count.
Aggregating to week sets takes one shuffle, benefits from map-side partial aggregation, and needs no
window function.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_weeks(condition: Column | None = None) -> Column:
    """Aggregate the distinct non-null weeks of rows matching the condition into an ascending array."""
    week = F.col("num_week").cast("long")
    return F.sort_array(
        F.collect_set(week if condition is None else F.when(condition, week))
    )


def consecutive_week_ranges(weeks: Column) -> Column:
    """Return the maximal consecutive ranges in a ``collect_weeks`` array as (first, last) structs."""

    def range_boundaries(offset: int) -> Column:
        return F.filter(
            weeks, lambda week, i: ~F.get(weeks, i + offset).eqNullSafe(week + offset)
        )

    return F.zip_with(range_boundaries(-1), range_boundaries(1), _range_struct)


def week_gaps(weeks: Column) -> Column:
    """Return the ranges of weeks missing within a ``collect_weeks`` array as (first, last) structs."""
    candidate_gaps = F.transform(
        weeks, lambda week, i: _range_struct(week + 1, F.get(weeks, i + 1) - 1)
    )
    return F.filter(candidate_gaps, lambda gap: gap["first"] <= gap["last"])


def first_week_from(weeks: Column, start: Column) -> Column:
    """Return the earliest week at or after ``start``, or null if there is none."""
    return F.array_min(F.filter(weeks, lambda week: week >= start))


def _range_struct(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))
