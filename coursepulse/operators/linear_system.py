"""Distributed solver for a sparse linear system with one unknown per graph node.

Uses the conjugate gradient method with a diagonal (Jacobi) preconditioner, in the variant that
needs only one global reduction per iteration (Chronopoulos and Gear, 1989). It converges in far
fewer iterations than fixed-point iteration, and each one scans the edges once. Edges and unknowns
stay distributed.
"""

from collections.abc import Callable
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.joins import Lookup
from coursepulse.sources.scratch import ScratchTable

# Edges of high-degree nodes are salted into slices of about this size to spread them across tasks.
# The slice count is capped, so the highest-degree nodes get larger slices.
EDGES_PER_SLICE = 5_000
MAX_SLICES = 20_000

MAX_ITERATIONS = 1_000


class SparseMatrix:
    """Weighted edges (``source``, ``target``, ``weight``), partitioned for repeated multiplication.

    Inside a ``with`` block the edges are cached, partitioned and sorted by the join key, so
    multiplication does not reshuffle them. They should come from a materialized table, from which
    Spark recomputes any lost cache partitions.
    """

    def __init__(self, edges_df: DataFrame, edges_per_slice: int = EDGES_PER_SLICE):
        slice_count = F.least(
            F.ceil(F.count("*") / edges_per_slice), F.lit(MAX_SLICES)
        ).alias("slices")
        hubs_df = (
            edges_df.groupBy("source").agg(slice_count).filter(F.col("slices") > 1)
        )
        self._hubs = Lookup.of(hubs_df, ["source"])
        self._edges = (
            self._with_slice_count(edges_df)
            .withColumn("slice", F.pmod(F.xxhash64("target"), F.col("slices")))
            .select("source", "slice", "target", "weight")
            .repartition("source", "slice")
            .sortWithinPartitions("source", "slice")
        )

    def __enter__(self) -> "SparseMatrix":
        self._edges.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._edges.unpersist()

    def times(self, vector_df: DataFrame) -> DataFrame:
        """Return the weighted sum of each target's sources. Vectors are (``node``, ``value``)."""
        replicated_df = self._with_slice_count(
            vector_df.withColumnRenamed("node", "source")
        ).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        by_target = self._edges.join(replicated_df, ["source", "slice"]).groupBy(
            "target"
        )
        return by_target.agg(F.sum(F.col("weight") * F.col("value"))).toDF(
            "node", "value"
        )

    def _with_slice_count(self, df: DataFrame) -> DataFrame:
        default_count = F.lit(1).cast("long")
        if self._hubs.count == 0:
            return df.withColumn("slices", default_count)
        return self._hubs.join(df, "left").withColumn(
            "slices", F.coalesce("slices", default_count)
        )


def solve(
    equations_df: DataFrame, coupling: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve ``diagonal * x - coupling(x) = constant`` for the ``x`` of every ``node``.

    ``equations_df`` is a materialized table with the columns ``node``, ``diagonal``, ``constant``
    and ``tolerance``, the maximum absolute residual of each equation. ``coupling`` maps a vector to
    one with the same nodes, like ``SparseMatrix.times``. It must be symmetric, and the system must
    be strictly diagonally dominant.
    """
    precond_residual = F.col("residual") / F.col("diagonal")
    precond_residual_image = F.col("residual") - F.col("pull")

    def materialize_state(state_df: DataFrame) -> ScratchTable:
        coupling_df = coupling(
            state_df.select("node", precond_residual.alias("value"))
        ).toDF("node", "pull")
        return ScratchTable(
            state_df.drop("pull").join(coupling_df, "node"),
            unmet=F.count_if(F.abs("residual") > F.col("tolerance")),
            energy=F.sum(precond_residual * F.col("residual")),
            curvature=F.sum(precond_residual * precond_residual_image),
        )

    # ``image`` is the product of the system matrix and the search ``direction``.
    zero_cols = (F.lit(0.0).alias(name) for name in ("x", "direction", "image"))
    residual = F.col("constant").alias("residual")
    state = materialize_state(
        equations_df.select("node", "diagonal", "tolerance", residual, *zero_cols)
    )
    previous_energy = alpha = None
    for _ in range(MAX_ITERATIONS):
        num_unconverged, energy, curvature = itemgetter("unmet", "energy", "curvature")(
            state.totals
        )
        if not num_unconverged:
            return state.rows.select("node", "x")

        beta = energy / previous_energy if alpha else 0.0
        alpha = energy / (curvature - beta * energy / alpha if alpha else curvature)
        previous_energy = energy
        direction_df = state.rows.withColumns(
            {
                "direction": precond_residual + beta * F.col("direction"),
                "image": precond_residual_image + beta * F.col("image"),
            }
        )
        updated_df = direction_df.withColumns(
            {
                "x": F.col("x") + alpha * F.col("direction"),
                "residual": F.col("residual") - alpha * F.col("image"),
            }
        )
        previous_state = state
        state = materialize_state(updated_df)
        previous_state.discard()
    raise ArithmeticError(
        f"{num_unconverged} equations are not met after {MAX_ITERATIONS} steps"
    )
