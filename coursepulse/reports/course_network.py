"""Graph analysis of courses linked by shared students."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.components import symmetrize_edges, connected_components
from coursepulse.operators.linear_system import SparseMatrix, solve
from coursepulse.operators.overlap import find_overlapping_sets
from coursepulse.reports.enrolments import aggregate_enrolments
from coursepulse.schemas import ENROLMENT_KEY
from coursepulse.sources.scratch import materialize

MIN_COMMON_STUDENTS = 5


def course_overlap(
    logs: DataFrame, min_students: int = MIN_COMMON_STUDENTS
) -> DataFrame:
    """Return all course pairs with at least ``min_students`` in common, and their Jaccard index."""
    return _compute_course_pairs(_get_course_memberships(logs), min_students)


def course_families(
    logs: DataFrame, min_students: int = MIN_COMMON_STUDENTS, min_jaccard: float = 0.3
) -> DataFrame:
    """Assign each course to a family: its connected component in the graph of strong overlaps.

    Families approximate study programmes. ``family_id`` is the smallest course id in the family.
    """
    memberships = _get_course_memberships(logs)
    similar_pairs = _compute_course_pairs(memberships, min_students, min_jaccard)
    components = connected_components(_to_edges(similar_pairs))
    courses = memberships.select(F.col("set_id").alias("node")).distinct()
    return courses.join(components, "node", "left").select(
        F.col("node").alias("courseid"),
        F.coalesce("component", "node").alias("family_id"),
        F.coalesce("size", F.lit(1)).alias("family_size"),
    )


def course_centrality(
    logs: DataFrame,
    min_students: int = MIN_COMMON_STUDENTS,
    damping: float = 0.85,
    relative_error: float = 0.0004,
) -> DataFrame:
    """Compute the PageRank of each linked course, weighting edges by the number of shared students.

    Edges are undirected, so PageRank divided by a course's weighted degree solves a symmetric
    linear system. The inverse matrix is non-negative: if every residual is within ``relative_error``
    of zero relative to the (uniform) right-hand side, every score has at most that relative error,
    and at most twice that after normalizing the scores to sum to 1.
    """
    edges = materialize(_to_edges(course_overlap(logs, min_students)))
    symmetric_edges = symmetrize_edges(edges)
    equations = materialize(
        symmetric_edges.groupBy(F.col("source").alias("node")).agg(
            F.count("*").alias("link_count"),
            (F.sum("weight") / damping).alias("diagonal"),
            F.lit(1.0).alias("constant"),
            F.lit(relative_error).alias("tolerance"),
        )
    )
    with SparseMatrix(symmetric_edges) as adjacency_matrix:
        solution = solve(equations, adjacency_matrix.times)
    scores = equations.join(solution, "node").select(
        F.col("node").alias("courseid"),
        "link_count",
        (F.col("x") * F.col("diagonal")).alias("score"),
    )
    return scores.withColumn(
        "score", F.col("score") / scores.agg(F.sum("score")).scalar()
    )


def _get_course_memberships(logs: DataFrame) -> DataFrame:
    return materialize(
        aggregate_enrolments(logs).select(*ENROLMENT_KEY).toDF("set_id", "member")
    )


def _compute_course_pairs(
    memberships: DataFrame, min_students: int, min_jaccard: float = 0.0
) -> DataFrame:
    pairs = find_overlapping_sets(memberships, min_students, min_jaccard)
    return pairs.toDF("course_a", "course_b", "common_students", "jaccard")


def _to_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.select("course_a", "course_b", "common_students")
    return edges.toDF("source", "target", "weight")
