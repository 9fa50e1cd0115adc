"""Audits of log invariants that are expected but not enforced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.predicates import all_not_null
from coursepulse.functions.weeks import week_gaps, collect_weeks
from coursepulse.operators.joins import Lookup
from coursepulse.schemas import ENROLMENT_KEY, LOG_KEY

# Funding, form of study, level, semester and year: each should have one value per student.
STUDENT_ATTRIBUTES = ("name_osno", "name_formopril", "leveled", "num_sem", "kurs")


def duplicate_log_weeks(logs: DataFrame) -> DataFrame:
    """Find log keys that are duplicated or contain a null.

    A ``version_count`` of 1 means the key's rows are exact duplicates; more means they conflict.
    Duplicate keys are found from the key columns alone, and only their rows are compared in full.
    """
    key_counts = logs.filter(all_not_null(*LOG_KEY)).groupBy(*LOG_KEY).count()
    duplicate_keys = Lookup.of(key_counts.filter(F.col("count") > 1), LOG_KEY)
    return (
        duplicate_keys.join(logs, "left")
        .filter(all_not_null("count") | ~all_not_null(*LOG_KEY))
        .groupBy(*logs.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*LOG_KEY)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("version_count"))
    )


def department_link_audit(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Check referential integrity, counting log rows and courses per department id in either table.

    The ``status`` is ``used`` (in both), ``unused`` (lookup only), ``orphan`` (log only) or
    ``missing`` (log rows with a null department). Per-department reports exclude the last two.
    """
    usage = logs.groupBy("depart").agg(
        F.count("*").alias("log_rows"),
        F.count_distinct("courseid").alias("course_count"),
    )
    status = (
        F.when(~all_not_null("log_rows"), "unused")
        .when(all_not_null("id"), "used")
        .when(all_not_null("depart"), "orphan")
        .otherwise("missing")
    )
    return usage.join(departments, F.col("depart") == F.col("id"), "full").select(
        F.coalesce("depart", "id").alias("depart"),
        "name",
        status.alias("status"),
        F.zeroifnull("log_rows").alias("log_rows"),
        F.zeroifnull("course_count").alias("course_count"),
    )


def missing_log_weeks(logs: DataFrame) -> DataFrame:
    """Find ranges of missing weeks between the first and last logged week of each enrolment."""
    weeks = (
        logs.filter(all_not_null(*LOG_KEY))
        .groupBy(*ENROLMENT_KEY)
        .agg(collect_weeks().alias("weeks"))
    )
    return weeks.select(*ENROLMENT_KEY, F.inline(week_gaps(F.col("weeks")))).select(
        *ENROLMENT_KEY,
        F.col("first").cast("int").alias("gap_start"),
        F.col("last").cast("int").alias("gap_end"),
        (F.col("last") - F.col("first") + 1).alias("missing_weeks"),
    )


def student_attribute_conflicts(logs: DataFrame) -> DataFrame:
    """Find students with conflicting values for an attribute, along with the most frequent value."""
    profiles = (
        logs.filter(all_not_null("userid"))
        .groupBy("userid", *STUDENT_ATTRIBUTES)
        .count()
    )
    string_columns = [
        F.col(attribute).cast("string").alias(attribute)
        for attribute in STUDENT_ATTRIBUTES
    ]
    value_counts = (
        profiles.unpivot(["userid", "count"], string_columns, "attribute", "value")
        .filter(all_not_null("value"))
        .groupBy("userid", "attribute", "value")
        .agg(F.sum("count").alias("rows"))
    )
    return (
        value_counts.groupBy("userid", "attribute")
        .agg(
            F.count("*").alias("value_count"),
            F.min_by("value", F.struct(-F.col("rows"), "value")).alias("main_value"),
            F.max("rows").alias("main_rows"),
        )
        .filter(F.col("value_count") > 1)
    )
