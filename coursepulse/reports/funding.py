"""Activity reports comparing state-funded and fee-paying students over the semester.

Rows are always grouped by the raw funding code and labelled afterwards, so a code that happens to
equal another code's label is not merged into that code's group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.aggregates import (
    ACTIVITY_MEAN_COLUMNS,
    REPORTED_COUNTERS,
    activity_means,
    partial_mean_aggregates,
    pooled_activity_means,
    pooled_mean,
)
from coursepulse.functions.codes import parse_assessment_date, funding_label
from coursepulse.functions.predicates import all_not_null
from coursepulse.schemas import LOG_KEY
from coursepulse.sources.scratch import materialize

# Funding code, form of study, degree level and year of study.
COHORT_COLUMNS = ("name_osno", "name_formopril", "leveled", "kurs")


def decode_funding(logs: DataFrame) -> DataFrame:
    """Return each log row's key, raw ``funding_code`` and funding label (as ``name_osno``)."""
    code = F.col("name_osno")
    return logs.select(
        *LOG_KEY, code.alias("funding_code"), funding_label(code).alias("name_osno")
    )


def label_funding_weeks(groups: DataFrame) -> DataFrame:
    """Map ``name_osno`` and ``num_week`` to the report's funding code, label and week columns."""
    code = F.col("name_osno")
    return groups.select(
        code.alias("funding_code"),
        funding_label(code).alias("name_osno"),
        F.col("num_week").alias("week_number"),
        *(
            column
            for column in groups.columns
            if column not in ("name_osno", "num_week")
        ),
    )


def funding_week_activity(logs: DataFrame) -> DataFrame:
    """Compute mean events, course views and quiz views per funding code and week."""
    return label_funding_weeks(
        logs.groupBy("name_osno", "num_week").agg(*activity_means())
    )


def peak_activity_by_funding(logs: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` (funding code, week) groups by mean events, sorted by week.

    Groups with a null mean rank first.
    """
    activity_desc = F.desc_nulls_first("avg_s_all")
    week_asc = F.asc_nulls_last("week_number")
    return (
        funding_week_activity(logs)
        .orderBy(activity_desc, week_asc, F.asc_nulls_last("funding_code"))
        .limit(count)
        .drop("funding_code")
        .orderBy(week_asc, activity_desc, F.asc_nulls_last("name_osno"))
    )


def peak_week_funding_split(logs: DataFrame) -> DataFrame:
    """Return activity by funding for the week with the highest mean events (earliest on ties)."""
    weekly_stats = materialize(_aggregate_by_funding_week(logs))
    peak_week = (
        weekly_stats.groupBy("num_week")
        .agg(pooled_mean("s_all").alias("week_mean"))
        .orderBy(F.desc_nulls_last("week_mean"), "num_week")
        .limit(1)
    )
    peak_stats = label_funding_weeks(
        weekly_stats.join(peak_week, "num_week", "left_semi")
    )
    return peak_stats.select("name_osno", "week_number", *ACTIVITY_MEAN_COLUMNS)


def course_peak_week_funding_split(logs: DataFrame) -> DataFrame:
    """Compute ``peak_week_funding_split`` for each course.

    The input is pre-aggregated, so each window partition has one row per week and funding code,
    regardless of the number of students in the course.
    """
    week_window = Window.partitionBy("courseid").orderBy("num_week").rangeBetween(0, 0)
    week_mean = F.try_divide(
        F.sum("s_all_sum").over(week_window), F.sum("s_all_count").over(week_window)
    )
    rank_window = Window.partitionBy("courseid").orderBy(
        F.desc_nulls_last("week_mean"), "num_week"
    )
    return (
        _aggregate_by_funding_week(logs, "courseid")
        .withColumn("week_mean", week_mean)
        .withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") == 1)
        .transform(label_funding_weeks)
        .select(
            "courseid",
            "funding_code",
            "name_osno",
            "week_number",
            *ACTIVITY_MEAN_COLUMNS,
        )
    )


def pre_exam_activity(logs: DataFrame) -> DataFrame:
    """Compute mean activity by funding code and weeks until the assessment (negative after it).

    Rows without a valid assessment date are dropped. Dates are parsed once per group, not per row.
    """
    stats_by_date = (
        logs.filter(all_not_null("num_week", "date_vatt"))
        .groupBy("name_osno", "num_week", "date_vatt")
        .agg(
            F.count("*").alias("log_rows"), *partial_mean_aggregates(*REPORTED_COUNTERS)
        )
    )
    assessment_week = F.weekofyear(parse_assessment_date(F.col("date_vatt"))).cast(
        "long"
    )
    return (
        stats_by_date.groupBy(
            F.col("name_osno").alias("funding_code"),
            (assessment_week - F.col("num_week")).alias("weeks_before"),
        )
        .agg(F.sum("log_rows").alias("log_rows"), *pooled_activity_means())
        .filter(all_not_null("weeks_before"))
    )


def cohort_activity_cube(logs: DataFrame) -> DataFrame:
    """Compute row count, student count and mean events per cohort, with all subtotals.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null values: bits 8, 4, 2
    and 1 are set when the corresponding ``COHORT_COLUMNS`` are rolled up. The log is pre-aggregated
    by cohort and student to limit the number of rows that the cube expands.
    """
    student_stats = logs.groupBy(*COHORT_COLUMNS, "userid").agg(
        F.count("*").alias("log_rows"), *partial_mean_aggregates("s_all")
    )
    return student_stats.cube(*COHORT_COLUMNS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("log_rows").alias("log_rows"),
        F.count_distinct("userid").alias("student_count"),
        pooled_mean("s_all").alias("avg_s_all"),
    )


def _aggregate_by_funding_week(logs: DataFrame, *keys: str) -> DataFrame:
    grouped = logs.filter(all_not_null(*keys, "num_week")).groupBy(
        *keys, "name_osno", "num_week"
    )
    return grouped.agg(*activity_means(), *partial_mean_aggregates("s_all"))
