"""Approximate nearest-neighbour search by cosine similarity, with measured recall.

A vector's *signature* is a random-hyperplane locality-sensitive hash (LSH), so sorting by signature
places similar vectors close together (Charikar, STOC 2002). Each of several independent orderings
is split into equal-sized blocks, each block is searched exactly, and every vector's top matches
across its blocks are kept. Blocks are assigned by position rather than by signature, so duplicate
vectors spread over many blocks instead of causing skew. No vector is skipped.

The number of orderings needed depends on the data. A sample of the vectors is therefore searched by
brute force, and orderings are added until recall on that sample reaches the target.
"""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursepulse.operators import cosines
from coursepulse.operators.joins import Lookup
from coursepulse.operators.ordering import with_row_number
from coursepulse.sources.scratch import materialize

ORDERINGS_PER_PASS = 4
BLOCK_SIZE = 512
MAX_PASSES = 32
RECALL_SAMPLE_SIZE = 250

# The block size doubles with each pass, up to this multiple of the initial size.
_MAX_BLOCK_GROWTH = 4

_VECTORS_SCHEMA = "id long, dimensions array<long>, values array<double>"
_MATCHES_SCHEMA = "id long, peer long, similarity double"

logger = logging.getLogger(__name__)


def find_nearest_neighbours(
    vectors_df: DataFrame,
    k: int,
    tolerance: float = 0.02,
    min_recall: float = 0.96,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``k`` neighbours per ``id`` (or all, if fewer) as ``place``, ``peer``, ``similarity``.

    ``vectors_df`` holds sparse, non-zero vectors: a unique 64-bit ``id``, distinct integer
    ``dimensions`` and their ``values``. Similarities are exact; only the choice of neighbours is
    approximate. In the recall sample, at least a fraction ``min_recall`` of the neighbours score no
    more than ``tolerance`` below the true k-th neighbour.
    """
    vectors_df = materialize(vectors_df.to(StructType.fromDDL(_VECTORS_SCHEMA)))
    kth_similarities = Lookup.of(_sample_exact_kth_similarity(vectors_df, k), ["id"])
    is_within_tolerance = F.col("similarity") >= F.col("last_place") - tolerance

    neighbours_df = None
    for seed in range(MAX_PASSES):
        pass_block_size = max(block_size * min(2**seed, _MAX_BLOCK_GROWTH), k + 1)
        matches_df = _search_blocks(vectors_df, k, pass_block_size, seed)
        if neighbours_df is not None:
            matches_df = matches_df.unionByName(neighbours_df.drop("place"))
        neighbours_df = materialize(_keep_top_k(_deduplicate_matches(matches_df), k))
        recall = (
            kth_similarities.join(neighbours_df)
            .agg(F.avg(is_within_tolerance.cast("int")))
            .first()[0]
        )
        logger.info("Neighbour search, pass %d: recall %s", seed + 1, recall)
        if recall is None or recall >= min_recall:
            return neighbours_df
    raise ArithmeticError(
        f"The neighbours' recall is only {recall} after {MAX_PASSES} passes"
    )


def _sample_exact_kth_similarity(vectors_df: DataFrame, k: int) -> DataFrame:
    """Return the exact k-th neighbour similarity for a sample of ids, from one brute-force scan."""
    sample = vectors_df.orderBy(F.xxhash64("id")).limit(RECALL_SAMPLE_SIZE).toArrow()

    def search_batches(batches):
        for batch in batches:
            yield from cosines.find_top_k_matches(
                sample, pa.table(batch), k
            ).to_batches()

    top_k_df = _keep_top_k(vectors_df.mapInArrow(search_batches, _MATCHES_SCHEMA), k)
    return top_k_df.groupBy("id").agg(F.min("similarity").alias("last_place"))


def _search_blocks(
    vectors_df: DataFrame, k: int, block_size: int, seed: int
) -> DataFrame:
    def add_signatures(batches):
        return (
            cosines.with_signatures(batch, ORDERINGS_PER_PASS, seed)
            for batch in batches
        )

    def search_block(block):
        return cosines.find_top_k_matches(block, block, k)

    signatures_df = vectors_df.mapInArrow(
        add_signatures, f"{_VECTORS_SCHEMA}, signatures array<long>"
    ).select(
        *vectors_df.columns, F.posexplode("signatures").alias("order", "signature")
    )
    # Merge a partial last block into the previous one so that every vector has enough candidates.
    last_block_id = F.greatest(F.floor(F.col("group_size") / block_size) - 1, F.lit(0))
    block_id = F.least(F.floor((F.col("position") - 1) / block_size), last_block_id)
    return (
        with_row_number(signatures_df, "order", ["signature", "id"])
        .select("order", block_id.alias("block"), *vectors_df.columns)
        .groupBy("order", "block")
        .applyInArrow(search_block, _MATCHES_SCHEMA)
    )


def _deduplicate_matches(matches_df: DataFrame) -> DataFrame:
    # Each id has few matches, and partitioning by id alone avoids another shuffle when ranking.
    by_pair = matches_df.repartition("id").groupBy("id", "peer")
    return by_pair.agg(F.max("similarity").alias("similarity"))


def _keep_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("similarity"), "peer")
    )
    ranked_df = matches_df.select("id", rank.alias("place"), "peer", "similarity")
    return ranked_df.filter(F.col("place") <= k)
