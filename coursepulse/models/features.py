"""Enrolment-level activity features, one per activity counter and period."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.grouping import aggregate_in_partitions
from coursepulse.reports.enrolments import aggregate_enrolments
from coursepulse.schemas import COUNTERS, ENROLMENT_KEY


@dataclass(frozen=True)
class ActivityFeature:
    """The ``log1p`` of a counter's weekly mean over a range of weeks.

    Omitting the first or last week leaves the range unbounded on that side. Omitting both selects
    the rows whose week is null.
    """

    counter: str
    first_week: int | None = None
    last_week: int | None = None

    @property
    def name(self) -> str:
        """The feature's column name."""
        return f"{self.counter}_weeks_{self.first_week}_{self.last_week}"

    def covers_row(self) -> Column:
        """Return a predicate that matches the log rows in this feature's week range."""
        week = F.col("num_week")
        if self.first_week is None:
            return week.isNull() if self.last_week is None else week <= self.last_week
        meets_lower_bound = week >= self.first_week
        return (
            meets_lower_bound
            if self.last_week is None
            else meets_lower_bound & (week <= self.last_week)
        )


def define_period_features(*period_ends: int | None) -> tuple[ActivityFeature, ...]:
    """Define one feature per counter and period.

    The first period has no lower bound, and a period end of None means no upper bound.
    """
    periods = list(zip((None, *(end + 1 for end in period_ends[:-1])), period_ends))
    return tuple(
        ActivityFeature(counter, *period) for counter in COUNTERS for period in periods
    )


def null_if_negative(counter: str) -> Column:
    """Return the counter with negative values, which are invalid counts, replaced by null."""
    return F.when(F.col(counter) >= 0, F.col(counter))


def build_enrolment_features(
    logs: DataFrame, features: Sequence[ActivityFeature], *extra_aggregates: Column
) -> DataFrame:
    """Return one row per enrolment with its grade, ``extra_aggregates`` and non-null features.

    Courses start and end in different weeks, so a period without counts is treated as missing
    rather than inactive. It is imputed with the mean of the same counter's other periods, or 0 if
    there are none. The ``observed`` array flags the features that were not imputed.
    """

    def aggregate_feature(feature: ActivityFeature) -> Column:
        counts = F.when(feature.covers_row(), null_if_negative(feature.counter))
        return F.log1p(F.avg(counts)).alias(feature.name)

    def mean_across_periods(counter: str) -> Column:
        periods = [
            F.col(feature.name) for feature in features if feature.counter == counter
        ]
        observed_count = sum(period.isNotNull().cast("int") for period in periods)
        return F.zeroifnull(
            F.try_divide(sum(map(F.zeroifnull, periods)), observed_count)
        )

    fill_values = {
        f"usual_{counter}": mean_across_periods(counter) for counter in COUNTERS
    }
    imputed = {
        feature.name: F.coalesce(feature.name, f"usual_{feature.counter}")
        for feature in features
    }
    aggregates = (*extra_aggregates, *map(aggregate_feature, features))
    enrolments = aggregate_in_partitions(
        logs, ENROLMENT_KEY, lambda df: aggregate_enrolments(df, *aggregates)
    )
    flags = {"observed": F.array(*(F.isnotnull(feature.name) for feature in features))}
    return (
        enrolments.withColumns(fill_values | flags)
        .withColumns(imputed)
        .drop(*fill_values)
    )
