"""Audits of the five string-typed average columns in the raw log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.averages import has_comma, allows_empty, parse_average
from coursepulse.functions.predicates import any_of, all_not_null
from coursepulse.operators.columns import profile_columns
from coursepulse.operators.joins import Lookup
from coursepulse.schemas import (
    AVERAGES,
    DETAIL_AVERAGES,
    ENROLMENT_KEY,
    LOG_KEY,
    TOTAL_AVERAGE,
)

# The portal exports averages to four decimal places, so larger differences are not rounding errors.
AVERAGE_TOLERANCE = 0.00015


def contains_comma(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the string columns contains a comma; never null."""
    return any_of(has_comma(F.col(column)) for column in columns)


def filter_rows_with_comma(
    logs: DataFrame, columns: Sequence[str] = AVERAGES
) -> DataFrame:
    """Return the full rows that the decimal comma repair would change in the given columns."""
    return logs.filter(contains_comma(columns))


def rows_with_decimal_comma(logs: DataFrame) -> DataFrame:
    """Dry-run the decimal comma repair: return each affected row's key, averages and comma flags."""
    return filter_rows_with_comma(logs).select(
        *LOG_KEY,
        *AVERAGES,
        contains_comma([TOTAL_AVERAGE]).alias("in_total"),
        contains_comma(DETAIL_AVERAGES).alias("in_details"),
    )


def retype_audit(logs: DataFrame) -> DataFrame:
    """Count each average's null, empty, parseable and invalid values, and check if it can be cast."""

    def build_metrics(column: str) -> dict[str, Column]:
        empty_count = F.count_if(F.col(column) == "")
        parsed_count = F.count(f"{column}_value")
        invalid_count = F.count(column) - empty_count - parsed_count
        return {
            "null_count": F.count("*") - F.count(column),
            "empty_count": empty_count,
            "readable_count": parsed_count,
            "junk_count": invalid_count,
            "min_value": F.min(f"{column}_value"),
            "max_value": F.max(f"{column}_value"),
            "can_retype": (
                invalid_count if allows_empty(column) else invalid_count + empty_count
            )
            == 0,
        }

    parsed_columns = {
        f"{column}_value": parse_average(F.col(column)) for column in AVERAGES
    }
    return profile_columns(logs.withColumns(parsed_columns), AVERAGES, build_metrics)


def running_average_audit(
    logs: DataFrame, tolerance: float = AVERAGE_TOLERANCE
) -> DataFrame:
    """Find distinct parseable ``s_all_avg`` values that disagree with the enrolment's weekly counts.

    The expected value is the running mean of each week's maximum count. The first pass shuffles
    only numeric values, one row per week, and finds the weeks whose minimum or maximum average is
    outside the tolerance. The raw strings are then fetched for those weeks only.
    """
    keyed_logs = logs.filter(all_not_null(*LOG_KEY))
    reported_avg = parse_average(F.col(TOTAL_AVERAGE), "double")

    def exceeds_tolerance(value: Column) -> Column:
        return F.abs(value - F.col("expected_avg")) > tolerance

    cumulative_window = Window.partitionBy(*ENROLMENT_KEY).orderBy("num_week")
    mismatched_weeks = (
        keyed_logs.withColumn("delivered", reported_avg)
        .groupBy(*LOG_KEY)
        .agg(
            F.max("s_all").alias("events"),
            F.min("delivered").alias("lowest"),
            F.max("delivered").alias("highest"),
        )
        .withColumn("expected_avg", F.avg("events").over(cumulative_window))
        .filter(
            exceeds_tolerance(F.col("lowest")) | exceeds_tolerance(F.col("highest"))
        )
        .select(*LOG_KEY, "expected_avg")
    )
    raw_averages = Lookup.of(mismatched_weeks, LOG_KEY).join(
        keyed_logs.select(*LOG_KEY, TOTAL_AVERAGE)
    )
    return raw_averages.filter(exceeds_tolerance(reported_avg)).distinct()
