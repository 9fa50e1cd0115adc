"""Near-duplicate detection for embeddings, using an exact range join on normalized vectors.

A cosine similarity threshold is equivalent to a radius between unit vectors. *Pivots* sampled from
the data partition the space into cells, and each vector's home cell is that of its nearest pivot.
It is also replicated to cells that the triangle inequality cannot prune. Each cell is then joined
independently.

No matching pair is missed. Pruning efficiency depends on the data: it is high for clustered or
low-dimensional vectors, and low for vectors spread uniformly over many dimensions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.keys import hash128
from coursepulse.llm.sampling import hash_sample
from coursepulse.llm.tiles import find_component_representatives, join_in_tiles
from coursepulse.operators.disjoint_sets import union_sets
from coursepulse.operators.joins import Lookup
from coursepulse.sources.scratch import ScratchTable, materialize

_MIN_PIVOTS = 8
_ROWS_AT_ONCE, _COLUMNS_AT_ONCE = 256, 2048

# Tolerance added to every pruning bound, so that rounding errors cannot drop a matching pair.
_EPSILON = 1e-6


@dataclass(frozen=True)
class RangeJoinConfig:
    """Range join settings. Vectors match at cosine similarity >= ``min_cosine`` (double precision).

    The target cell size is ``cell_rows`` distinct vectors, or fewer if their total element count
    would exceed ``cell_numbers``. Larger cells use more memory but replicate fewer vectors.
    There is one pivot per cell, up to ``max_pivots``; only the pivots are collected and broadcast.
    These three settings affect performance only, not the result.
    """

    min_cosine: float = 0.9
    cell_rows: int = 32_768
    cell_numbers: int = 2**21
    max_pivots: int = 4096

    def rows_of_cell(self, dimension: Column) -> Column:
        """Return the target number of vectors per cell for the given dimension."""
        return F.least(F.lit(self.cell_rows), F.ceil(self.cell_numbers / dimension))


def group_embeddings(
    vectors: DataFrame, config: RangeJoinConfig = RangeJoinConfig()
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``. ``n_links`` counts the other
    rows that match directly. ``component_id`` is the smallest id in the row's component, and
    ``kept`` is true for rows with that id; it is always false for a null id.

    There is one output row per input row, and duplicate rows match each other; other columns are
    ignored. Vectors that are null, empty or zero, or contain a null or non-finite value, match
    nothing. Vectors of different dimensions never match. Empty input returns no rows.
    """
    is_valid = _is_valid_vector(F.col("embedding"))
    distinct_vectors = ScratchTable(
        vectors.filter(is_valid)
        .groupBy(hash128("embedding").alias("digest"))
        .agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        cells=F.zeroifnull(F.sum(1 / config.rows_of_cell(F.size("embedding")))),
    )
    matches = materialize(
        _join_within_cells(_assign_cells(distinct_vectors, config), config)
    )

    edges = (
        matches.filter("node != leader")
        .select("node", "leader")
        .toDF("source", "target")
    )
    neighbor_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = F.zeroifnull("partners") + F.col("copies") - 1
    components = (
        find_component_representatives(distinct_vectors.rows.drop("embedding"), edges)
        .join(neighbor_counts, "node", "left")
        .select("digest", "first", n_links.alias("n_links"))
    )
    keyed_rows = vectors.select(
        "vec_id", F.when(is_valid, hash128("embedding")).alias("digest")
    )
    component_id = F.coalesce("first", "vec_id")
    return (
        Lookup.of(components, ["digest"])
        .join(keyed_rows, "left")
        .select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).eqNullSafe(True).alias("kept"),
        )
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so checking the maximum magnitude catches both.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return has_no_nulls & (max_abs > 0) & (max_abs < math.inf)


def _assign_cells(distinct_vectors: ScratchTable, config: RangeJoinConfig) -> DataFrame:
    """Assign each vector to its home ``cell``, and to other candidate cells as a ``visitor``."""
    num_pivots = min(
        max(_MIN_PIVOTS, round(distinct_vectors.totals["cells"])), config.max_pivots
    )
    pivot_rows = hash_sample(
        distinct_vectors.rows, F.col("digest.high"), num_pivots, distinct_vectors.count
    )
    sample = pivot_rows.select("embedding").toArrow()["embedding"].combine_chunks()
    pivots = distinct_vectors.rows.sparkSession.sparkContext.broadcast(
        _l2_normalize(_to_scaled_matrix(sample))
    )
    radius = math.sqrt(2 - 2 * config.min_cosine)

    @F.arrow_udf("array<int>")
    def find_cells(batch: pa.Array) -> pa.Array:
        chunks = (
            batch.slice(start, _ROWS_AT_ONCE)
            for start in range(0, len(batch), _ROWS_AT_ONCE)
        )
        cells = (
            _find_candidate_cells(
                _l2_normalize(_to_scaled_matrix(chunk)), pivots.value, radius
            )
            for chunk in chunks
        )
        return pa.concat_arrays(list(cells))

    payload_cols = ("node", "copies", "embedding")
    assignments = materialize(
        distinct_vectors.rows.select(
            *payload_cols, find_cells("embedding").alias("pivots")
        )
    )
    return assignments.select(
        *payload_cols, F.posexplode("pivots").alias("visit", "pivot")
    ).select(
        *payload_cols,
        F.struct("pivot", F.size("embedding").alias("length")).alias("cell"),
        (F.col("visit") > 0).alias("visitor"),
    )


def _find_candidate_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> pa.Array:
    """Return each unit vector's home pivot, then the pivots of the cells it is replicated to."""
    dimension = min(unit_vectors.shape[1], pivots.shape[1])
    distance = _chord_distance(unit_vectors[:, :dimension] @ pivots[:, :dimension].T)
    home = distance.argmin(axis=1, keepdims=True)
    home_distance = np.take_along_axis(distance, home, axis=1)

    # For x in the cell of pivot p and y in the cell of pivot q, the triangle inequality gives
    # d(x, y) >= (d(x, q) - d(x, p)) / 2.
    in_range = distance - home_distance <= 2 * radius + _EPSILON
    # The segment from x to y also crosses the hyperplane bisecting p and q, which can be a tighter bound.
    pivot_distance = _chord_distance(pivots[home.ravel()] @ pivots.T)
    in_range &= distance**2 - home_distance**2 <= 2 * radius * pivot_distance + _EPSILON
    # Replicate in only one direction between two cells, so each pair is compared once. Choosing the
    # direction by parity balances the load.
    pivot_ids = np.arange(len(pivots))
    replica_mask = (
        in_range
        & (pivot_ids != home)
        & ((pivot_ids > home) == ((pivot_ids + home) % 2 == 1))
    )

    cell_mask = np.column_stack([np.ones(len(unit_vectors), bool), replica_mask])
    cells = np.column_stack([home, np.broadcast_to(pivot_ids, replica_mask.shape)])[
        cell_mask
    ]
    offsets = np.append(0, cell_mask.sum(axis=1).cumsum())
    return pa.ListArray.from_arrays(offsets.astype(np.int32), cells.astype(np.int32))


def _join_within_cells(assignments: DataFrame, config: RangeJoinConfig) -> DataFrame:
    """Return each matched ``node``'s root (``leader``) and match count (``partners``) per tile."""

    def join_tile(tile: pa.Table, left: slice, right: slice) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        matrix = _to_scaled_matrix(tile["embedding"].combine_chunks())
        roots = np.arange(len(tile))
        neighbor_counts = np.zeros(len(tile), np.int64)
        for left_idx, right_idx, is_match in _find_similar_pairs(
            matrix, left, right, config.min_cosine
        ):
            neighbor_counts[left_idx] += is_match @ copies[right_idx]
            neighbor_counts[right_idx] += copies[left_idx] @ is_match
            row, column = np.nonzero(
                is_match & (roots[left_idx, None] != roots[right_idx])
            )
            union_sets(roots, left_idx[row], right_idx[column])
        components = pa.table(
            {"node": nodes, "leader": nodes[roots], "partners": neighbor_counts}
        )
        return components.filter(neighbor_counts > 0)

    schema = "node long, leader long, partners long"
    return join_in_tiles(
        assignments, join_tile, schema, 2 * config.rows_of_cell(F.col("cell.length"))
    )


def _find_similar_pairs(
    matrix: np.ndarray, left: slice, right: slice, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices from ``left`` and ``right`` and their boolean match matrix, block by block.

    Each pair is reported once. Candidates are found in single precision and verified in double.
    """
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    normalized_f32 = np.divide(
        matrix, norms[:, None], out=np.empty(matrix.shape, np.float32)
    )
    threshold_f32 = min_cosine - (matrix.shape[1] + 4) * float(np.finfo(np.float32).eps)
    for row_start in range(left.start, left.stop, _ROWS_AT_ONCE):
        rows = normalized_f32[row_start : min(row_start + _ROWS_AT_ONCE, left.stop)]
        for col_start in range(
            max(right.start, row_start), right.stop, _COLUMNS_AT_ONCE
        ):
            estimates = (
                rows
                @ normalized_f32[
                    col_start : min(col_start + _COLUMNS_AT_ONCE, right.stop)
                ].T
            )
            candidates = np.flatnonzero(estimates.max(axis=1) >= threshold_f32)
            if len(candidates):
                left_idx = row_start + candidates
                right_idx = col_start + np.flatnonzero(
                    estimates[candidates].max(axis=0) >= threshold_f32
                )
                cosines = (
                    matrix[left_idx]
                    @ matrix[right_idx].T
                    / np.outer(norms[left_idx], norms[right_idx])
                )
                yield left_idx, right_idx, (cosines >= min_cosine) & (
                    left_idx[:, None] < right_idx
                )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert the vectors to a zero-padded float64 matrix with one row per vector.

    Each row is scaled by a power of two, which is exact, to avoid overflow or underflow when squaring.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents, out=matrix)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
