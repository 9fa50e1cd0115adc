"""Exact quantiles and ranks of event counts, computed from histograms.

Counts have low cardinality: a group whose counts sum to S has at most about sqrt(2 S) distinct
values. Even a group with a third of all rows therefore reduces to a small histogram before the
shuffle, and only histograms are ever sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and value, with its ``frequency`` and any extra ``aggregates``."""
    return df.groupBy(*keys, value_col).agg(
        F.count("*").alias("frequency"), *aggregates
    )


def with_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the group's total frequency (``value_count``) and running total (``at_or_below``)."""
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "value_count": F.sum("frequency").over(group_window),
            "at_or_below": F.sum("frequency").over(running_window),
        }
    )


def compute_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per histogram group, with a column for each named quantile.

    For n sorted values, quantile p is linearly interpolated at zero-based index p (n - 1).
    """
    quantile_cols = (
        _interpolate_quantile(value_col, p, F.min).alias(name)
        for name, p in probabilities.items()
    )
    return (
        with_cumulative_counts(histogram_df, keys, value_col)
        .groupBy(*keys)
        .agg(*aggregates, *quantile_cols)
    )


def with_median(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group's median to every row of a histogram."""
    median = _interpolate_quantile(
        value_col, 0.5, lambda column: F.min(column).over(Window.partitionBy(*keys))
    )
    cumulative_df = with_cumulative_counts(histogram_df, keys, value_col)
    return cumulative_df.withColumn(output_col, median).drop(
        "value_count", "at_or_below"
    )


def _interpolate_quantile(
    value_col: str, probability: float, group_min: Callable[[Column], Column]
) -> Column:
    position = (F.col("value_count") - 1) * probability

    def value_at(index: Column) -> Column:
        return group_min(
            F.when(F.col("at_or_below") > index, F.col(value_col).cast("double"))
        )

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * group_min(position % 1)
