"""NumPy kernels for the nearest-neighbour search. Each processes one batch of sparse vectors."""

import numpy as np
import pyarrow as pa

_SIGNATURE_BITS = 62


def with_signatures(
    vectors: pa.RecordBatch, num_signatures: int, seed: int
) -> pa.RecordBatch:
    """Add ``num_signatures`` independent LSH ``signatures``, with one bit per random hyperplane."""
    matrix, dimensions = _to_normalized_matrix(pa.table(vectors))
    # Seed by dimension so that every task generates the same hyperplanes without a broadcast.
    rngs = (
        np.random.default_rng([seed, dimension % 2**64]) for dimension in dimensions
    )
    hyperplanes = np.array(
        [rng.normal(size=num_signatures * _SIGNATURE_BITS) for rng in rngs]
    )
    sign_bits = (matrix @ hyperplanes > 0).reshape(-1, _SIGNATURE_BITS)
    signatures = sign_bits @ (1 << np.arange(_SIGNATURE_BITS, dtype=np.int64))
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * num_signatures
    return vectors.append_column(
        "signatures", pa.ListArray.from_arrays(offsets, signatures)
    )


def find_top_k_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates by cosine similarity per query ``id``, excluding itself."""
    matrix, _ = _to_normalized_matrix(
        pa.concat_tables([queries.cast(candidates.schema), candidates])
    )
    cosines = np.minimum(matrix[: len(queries)] @ matrix[len(queries) :].T, 1.0)
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    cosines[query_ids[:, None] == candidate_ids] = -np.inf

    effective_k = min(k, len(candidate_ids))
    top_indices = np.argpartition(-cosines, effective_k - 1, axis=1)[:, :effective_k]
    similarity = np.take_along_axis(cosines, top_indices, axis=1).ravel()
    matches = {
        "id": np.repeat(query_ids, effective_k),
        "peer": candidate_ids[top_indices].ravel(),
        "similarity": similarity,
    }
    return pa.table(matches).filter(np.isfinite(similarity))


def _to_normalized_matrix(vectors: pa.Table) -> tuple[np.ndarray, list[int]]:
    """Return a dense L2-normalized matrix with one column per used dimension, and those dimensions."""
    dimensions, values = (
        vectors[name].combine_chunks() for name in ("dimensions", "values")
    )
    used_dimensions, column_indices = np.unique(
        dimensions.flatten(), return_inverse=True
    )
    matrix = np.zeros((len(vectors), len(used_dimensions)))
    matrix[values.value_parent_indices(), column_indices] = values.flatten()
    return (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
        used_dimensions.tolist(),
    )
