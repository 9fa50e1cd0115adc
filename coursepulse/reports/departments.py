"""Per-department reports.

Departments are grouped by name: ids that share a name are merged, and null names form one group.
Log rows whose department is null or missing from the lookup table are dropped. Distinct counts are
computed after the join because per-id distinct counts are not additive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.aggregates import (
    partial_mean_aggregates,
    pooled_mean,
    sum_or_zero,
)
from coursepulse.functions.codes import FAILING_GRADE, TOP_GRADE
from coursepulse.functions.predicates import is_active, all_not_null


def with_department_name(df: DataFrame, departments: DataFrame) -> DataFrame:
    """Add the department ``name`` with an inner join on ``depart``, dropping unmatched rows.

    No broadcast hint is used: Spark broadcasts the lookup table if its size is within
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise uses a skew-aware shuffle join.
    """
    return df.join(departments.select(F.col("id").alias("depart"), "name"), "depart")


def logs_with_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the student, course and department name of each log row."""
    joined = with_department_name(logs, departments)
    return joined.select("userid", "courseid", F.col("name").alias("department_name"))


def department_count(logs: DataFrame) -> DataFrame:
    """Count distinct department ids in the log, including those missing from the lookup table."""
    return logs.agg(F.count_distinct("depart").alias("department_count"))


def courses_per_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Count the courses in each department. A joint course counts for all its departments."""
    department_courses = with_department_name(
        logs.select("depart", "courseid").distinct(), departments
    )
    return department_courses.groupBy("name").agg(
        F.count_distinct("courseid").alias("course_count")
    )


def top_department_by_courses(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the department with the most courses."""
    return get_top_department(courses_per_department(logs, departments), "course_count")


def top_department_by_grade(
    logs: DataFrame, departments: DataFrame, grade: str
) -> DataFrame:
    """Return the department in which the most students received ``grade`` at least once."""
    graded_logs = with_department_name(
        logs.filter(F.col("namer_level") == grade), departments
    )
    counts = graded_logs.groupBy("name").agg(
        F.count_distinct("userid").alias("student_count")
    )
    return get_top_department(counts, "student_count")


def get_top_department(report: DataFrame, metric_column: str) -> DataFrame:
    """Return the row with the highest ``metric_column``, breaking ties by name with nulls last."""
    return report.orderBy(F.desc(metric_column), F.asc_nulls_last("name")).limit(1)


def department_totals(
    logs: DataFrame, departments: DataFrame, activity_column: str
) -> DataFrame:
    """Count rows, courses, students, excellent and failing students, and average ``activity_column``.

    The log is pre-aggregated by enrolment, so the four distinct counts expand only those rows.
    """
    enrolments = logs.groupBy("depart", "courseid", "userid").agg(
        F.count("*").alias("log_rows"),
        F.bool_or(F.col("namer_level") == TOP_GRADE).alias("excellent"),
        F.bool_or(F.col("namer_level") == FAILING_GRADE).alias("failing"),
        *partial_mean_aggregates(activity_column),
    )
    return (
        with_department_name(enrolments, departments)
        .groupBy("name")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            F.count_distinct("courseid").alias("course_count"),
            F.count_distinct("userid").alias("student_count"),
            _count_students_if(F.col("excellent")).alias("excellent_students"),
            _count_students_if(F.col("failing")).alias("failing_students"),
            pooled_mean(activity_column).alias("mean_activity"),
        )
    )


def department_scorecard(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute each department's size, activity and grade shares, ranked by share of failing students.

    A student with both a top and a failing grade in a department counts towards both shares.
    """
    scores = department_totals(logs, departments, "s_all").select(
        "name",
        "course_count",
        "student_count",
        F.try_divide("excellent_students", "student_count").alias("excellent_share"),
        F.try_divide("failing_students", "student_count").alias("failing_share"),
        F.col("mean_activity").alias("avg_s_all"),
    )
    has_failing_share = all_not_null("failing_share")
    rank_window = Window.partitionBy(has_failing_share).orderBy(F.desc("failing_share"))
    rank = F.rank().over(rank_window).cast("long")
    return scores.withColumn("failing_rank", F.when(has_failing_share, rank))


def department_weekly_trend(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute events and active students per department and week, with event trend metrics.

    The metrics are the week-over-week change, four-week moving average and running total. The first
    two use range frames over the week number, so a missing week still takes up a slot in the frame.
    """
    weekly = (
        with_department_name(logs.filter(all_not_null("num_week")), departments)
        .groupBy("name", "num_week")
        .agg(
            sum_or_zero("s_all").alias("total_events"),
            _count_students_if(is_active()).alias("active_students"),
        )
    )
    week_window = Window.partitionBy("name").orderBy(F.col("num_week").cast("long"))
    events = F.col("total_events")
    return weekly.withColumns(
        {
            "weekly_change": events
            - F.sum(events).over(week_window.rangeBetween(-1, -1)),
            "moving_avg": F.avg(events).over(week_window.rangeBetween(-3, 0)),
            "running_total": F.sum(events).over(week_window),
        }
    )


def top_courses_per_department(
    logs: DataFrame, departments: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each department's ``top_n`` courses by events logged under it; lower ids win ties."""
    rank_window = Window.partitionBy("name").orderBy(F.desc("total_events"), "courseid")
    return (
        with_department_name(logs.filter(all_not_null("courseid")), departments)
        .groupBy("name", "courseid")
        .agg(
            sum_or_zero("s_all").alias("total_events"),
            F.count_distinct("userid").alias("student_count"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("name", "place", "courseid", "total_events", "student_count")
    )


def _count_students_if(condition: Column) -> Column:
    return F.count_distinct(F.when(condition, F.col("userid")))
