"""Portal-wide activity reports, by week and by student."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coursepulse.functions.averages import parse_average
from coursepulse.functions.predicates import all_not_null
from coursepulse.schemas import TOTAL_AVERAGE


def overall_average_activity(logs: DataFrame) -> DataFrame:
    """Compute the unweighted mean of ``s_all_avg`` as 32-bit floats, and count unparseable values."""
    reported_avg = F.col(TOTAL_AVERAGE)
    is_string = isinstance(logs.schema[TOTAL_AVERAGE].dataType, StringType)
    parsed_logs = logs.withColumn(
        "value", parse_average(reported_avg) if is_string else reported_avg
    )
    return parsed_logs.agg(
        F.avg("value").alias("total_average_activity"),
        (F.count(reported_avg) - F.count("value")).alias("unreadable_count"),
    )


def weekly_average_activity(logs: DataFrame) -> DataFrame:
    """Compute mean events per log row by week, in week order, rounded half-even to three decimals.

    The division uses decimals because a double cannot represent a tie such as 0.0005 exactly.
    """
    total_events, row_count = (
        agg_func("s_all").cast("decimal(19,0)") for agg_func in (F.sum, F.count)
    )
    mean = F.bround(F.try_divide(total_events, row_count), 3).cast("double")
    weekly = logs.groupBy("num_week").agg(mean.alias("avg_s_all"))
    return weekly.orderBy(F.asc_nulls_last("num_week"))


def most_active_student(logs: DataFrame) -> DataFrame:
    """Return the ``userid`` with the highest count in a single course and week; lower ids win ties.

    As with SQL ``DESC NULLS FIRST``, a student with only null counts ranks above any numeric
    count. ``most_active_student_total`` ranks such students last.
    """
    max_counts = logs.groupBy("userid").agg(F.max("s_all").alias("peak"))
    ranked = max_counts.orderBy(F.desc_nulls_first("peak"), F.asc_nulls_last("userid"))
    return ranked.limit(1).select("userid")


def most_active_student_total(logs: DataFrame) -> DataFrame:
    """Return the student with the most events across all courses and weeks; lower ids win ties."""
    totals = (
        logs.filter(all_not_null("userid"))
        .groupBy("userid")
        .agg(F.sum("s_all").alias("total_events"))
    )
    return totals.orderBy(F.desc_nulls_last("total_events"), "userid").limit(1)
