"""Reports on jointly taught courses and the resulting links between departments.

A course is *shared* if it is logged under more than one department ID. IDs missing from the lookup
table also count, so a shared course can have a single department name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.aggregates import concat_distinct_names, sum_or_zero
from coursepulse.functions.predicates import all_not_null
from coursepulse.operators.components import connected_components
from coursepulse.operators.joins import Lookup
from coursepulse.operators.overlap import explode_ordered_pairs
from coursepulse.reports.departments import with_department_name


def multi_department_courses(logs: DataFrame) -> DataFrame:
    """Count department IDs for each course that has more than one. Null course IDs form a group."""
    counts = logs.groupBy("courseid").agg(
        F.count_distinct("depart").alias("department_count")
    )
    return counts.filter(F.col("department_count") > 1)


def shared_course_logs(logs: DataFrame) -> DataFrame:
    """Filter the log to rows that belong to shared courses."""
    shared_ids = multi_department_courses(logs.filter(all_not_null("courseid"))).select(
        "courseid"
    )
    return Lookup.of(shared_ids, ["courseid"]).join(logs, "left_semi")


def describe_shared_courses(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the department count and names of shared courses with at least one known department."""
    course_departments = (
        logs.filter(all_not_null("courseid", "depart"))
        .select("courseid", "depart")
        .distinct()
    )
    return (
        course_departments.join(departments, F.col("depart") == F.col("id"), "left")
        .groupBy("courseid")
        .agg(
            F.count("*").alias("department_count"),
            F.count("id").alias("known_count"),
            concat_distinct_names("name").alias("departments"),
        )
        .filter((F.col("department_count") > 1) & (F.col("known_count") > 0))
        .drop("known_count")
    )


def shared_courses(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return shared courses with their department names."""
    return describe_shared_courses(logs, departments).select("courseid", "departments")


def shared_course_count(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Count the rows returned by ``shared_courses``."""
    return shared_courses(logs, departments).agg(
        F.count("*").alias("shared_course_count")
    )


def department_pairs(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Count common courses and students for each pair of departments that share a course.

    Each course and each student is reduced to its set of known departments, and identical sets are
    aggregated before being exploded into pairs. Set size is bounded by the size of the lookup table.
    """
    department_sets = (
        with_department_name(logs, departments)
        .unpivot("depart", ["courseid", "userid"], "kind", "member")
        .filter(all_not_null("member"))
        .distinct()
        .groupBy("kind", "member")
        .agg(F.sort_array(F.collect_list("depart")).alias("ids"))
        .groupBy("kind", "ids")
        .agg(F.count("*").alias("members"))
    )
    pairs = (
        explode_ordered_pairs(department_sets, "ids", "kind", "members")
        .groupBy(F.col("set_a").alias("depart_a"), F.col("set_b").alias("depart_b"))
        .agg(
            sum_or_zero(F.when(F.col("kind") == "courseid", F.col("members"))).alias(
                "common_courses"
            ),
            sum_or_zero(F.when(F.col("kind") == "userid", F.col("members"))).alias(
                "common_students"
            ),
        )
        .filter(F.col("common_courses") > 0)
    )
    for suffix in ("a", "b"):
        names = departments.select("id", "name").toDF(
            f"depart_{suffix}", f"name_{suffix}"
        )
        pairs = pairs.join(names, f"depart_{suffix}")
    return pairs.select(
        "depart_a", "depart_b", "name_a", "name_b", "common_courses", "common_students"
    )


def department_groups(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Assign each department to its connected component in the graph of shared courses.

    ``group_id`` is the smallest ID in the component. An isolated department is a group of size 1.
    """
    course_departments = (
        logs.filter(all_not_null("courseid")).select("courseid", "depart").distinct()
    )
    # Linking a course's departments to its smallest ID gives the same components as all pairs would.
    edges = (
        with_department_name(course_departments, departments)
        .groupBy("courseid")
        .agg(F.min("depart").alias("source"), F.collect_list("depart").alias("ids"))
        .select("source", F.explode("ids").alias("target"))
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )
    components = connected_components(edges)
    return departments.join(components, F.col("id") == F.col("node"), "left").select(
        "id",
        "name",
        F.coalesce("component", "id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
