"""Clustering and similarity search over students' weekly activity profiles."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.predicates import is_active, all_not_null
from coursepulse.operators.joins import Lookup
from coursepulse.operators.neighbours import find_nearest_neighbours
from coursepulse.schemas import build_schema
from coursepulse.sources.scratch import materialize
from coursepulse.sources.store import Store

CLUSTER_PROFILES_TABLE = "study_pattern_profiles"

_MAX_ITERATIONS = 300

logger = logging.getLogger(__name__)


def build_weekly_profiles(logs: DataFrame) -> DataFrame:
    """Return each student's ``total_events`` and map of ``events`` by active week, over all courses."""
    return (
        _aggregate_weekly_events(logs)
        .groupBy("userid")
        .agg(
            F.sum("events").alias("total_events"),
            F.map_from_entries(F.collect_list(F.struct("num_week", "events"))).alias(
                "events"
            ),
        )
    )


def find_approx_similar_students(logs: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each active student's approximate nearest neighbours by weekly profile cosine similarity."""
    vectors = build_weekly_profiles(logs).select(
        F.col("userid").alias("id"),
        F.map_keys("events").alias("dimensions"),
        F.map_values("events").alias("values"),
    )
    return find_nearest_neighbours(vectors, num_neighbours).toDF(
        "userid", "place", "peer_userid", "similarity"
    )


def cluster_study_patterns(
    store: Store, logs: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Segment students by k-means on each week's share of their events.

    Returns each student's ``cluster_id`` and ``distance`` from the centroid. The centroids are
    saved to ``CLUSTER_PROFILES_TABLE``, with each cluster's size and its mean share per week.
    """
    weekly = materialize(_aggregate_weekly_events(logs))
    # The collected week list is only as long as one centroid. Student vectors are sparse.
    weeks = weekly.agg(F.sort_array(F.collect_set("num_week")).alias("weeks"))
    week_lookup = Lookup.of(
        weeks.select(F.posexplode("weeks").alias("axis", "num_week")), ["num_week"]
    )
    entries = F.sort_array(F.collect_list(F.struct("axis", "events")))
    shares = F.transform(
        "entries.events", lambda events: events / F.col("total_events")
    )
    students = (
        week_lookup.join(weekly)
        .groupBy("userid")
        .agg(F.sum("events").alias("total_events"), entries.alias("entries"))
        .select("userid", "total_events", "entries.axis", shares.alias("shares"))
    )
    features = _sparse_vector(week_lookup.count, F.col("axis"), F.col("shares"))
    students = materialize(students.withColumn("features", features))
    assignments = materialize(_assign_clusters(students, num_clusters, seed))

    cluster_profiles = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("student_count"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean_shares"),
    )
    cluster_profiles = store.replace(
        CLUSTER_PROFILES_TABLE, cluster_profiles.withColumn("weeks", weeks.scalar())
    )
    centroids = cluster_profiles.withColumn("norm", _squared_norm(F.col("mean_shares")))
    active_week_means = F.transform("axis", lambda index: F.col("mean_shares")[index])
    active_sq_dist = _squared_norm(
        F.zip_with("shares", active_week_means, lambda share, mean: share - mean)
    )
    inactive_sq_dist = F.greatest(
        F.col("norm") - _squared_norm(active_week_means), F.lit(0)
    )
    # Safe to broadcast: the centroids have one row per cluster.
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "userid",
        "total_events",
        "cluster_id",
        F.sqrt(active_sq_dist + inactive_sq_dist).alias("distance"),
    )


def _aggregate_weekly_events(logs: DataFrame) -> DataFrame:
    active_logs = logs.filter(all_not_null("userid", "num_week") & is_active())
    return active_logs.groupBy("userid", "num_week").agg(F.sum("s_all").alias("events"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector by parsing its serialized form as JSON; Spark has no built-in for it."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector_struct)), build_schema(vector=VectorUDT())
    )["vector"]


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def _assign_clusters(students: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if students.isEmpty():
        return students.withColumn("cluster_id", F.lit(0))
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=5e-4, solver="row"
    )
    model = k_means.setPredictionCol("cluster_id").fit(students)
    if model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning(
            "The clusters were still moving after %d iterations", _MAX_ITERATIONS
        )
    return model.transform(students)
