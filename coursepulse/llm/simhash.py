"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Each fingerprint gets a row of Hamming distances to a set of reference fingerprints, the *pivots*.
By the triangle inequality, the largest difference between two rows is a lower bound on the distance
between their fingerprints. This prunes nearly all pairs, and the candidates are verified exactly.

A pivot table only compares rows within one task, so the distinct fingerprints are first hashed into
cells of about a thousand rows, once per bit mask, so that every close pair shares at least one cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from coursepulse.llm.keys import document_key, wrap_with_keys
from coursepulse.llm.texts import map_bytes, normalize_words, build_translation_table
from coursepulse.llm.tiles import find_component_representatives, join_in_tiles
from coursepulse.operators.disjoint_sets import union_sets
from coursepulse.operators.joins import Lookup
from coursepulse.sources.scratch import ScratchTable, materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_WORD_TRANSLATION_TABLE = build_translation_table(b" \t\n\v\f\r")

# These bound task memory for very long texts and for tiles in which every pair matches.
_SHINGLES_PER_CHUNK = 65_536
_ROWS_PER_BATCH = 512

# Each additional block in the cell key multiplies the number of times a fingerprint is replicated.
_MAX_KEY_BLOCKS = 3


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per shingle, and the maximum Hamming distance for a match.

    ``pivots`` and ``cell_rows`` only tune performance; they do not affect the results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 24
    cell_rows: int = 1024


def group_by_simhash(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component, or null if all its ids
    are null. Returns one row per input row, including duplicate rows and ids; other columns are
    ignored. Every shingle contributes to the fingerprint, and tied bits are 0. A text shorter than
    one shingle is treated as a single shingle. Null, empty and blank texts have fingerprint 0, and
    so are duplicates of each other. Empty input returns no rows.
    """
    grouped_df = _with_group_min_key(docs, config)
    return grouped_df.select("key.doc_id", "node", "first.doc_id").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per ``group_by_simhash`` group, with all columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties on id are broken by a hash of
    the text, and any remaining ties are broken arbitrarily.
    """
    key_counts_df = (
        _with_group_min_key(docs, config)
        .groupBy("key", (F.col("key") == F.col("first")).alias("stays"))
        .count()
    )
    duplicate_lookup = Lookup.of(
        key_counts_df.filter("NOT stays OR count > 1").drop("count"), ["key"]
    )
    flagged_df = duplicate_lookup.join(wrap_with_keys(docs, key=document_key()), "left")
    deduplicated_df = flagged_df.filter(F.isnull("stays"))
    if not duplicate_lookup.rows.filter("stays").isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("stays").dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")


def simhash_fingerprint(shingle_words: int) -> Column:
    """Return the SimHash of ``text``: the bitwise majority of its shingles' XXH64 hashes."""
    return map_bytes(lambda text: _compute_fingerprint(text, shingle_words), "long")


def link_fingerprints(
    nodes_df: DataFrame, num_nodes: int, config: SimHashConfig
) -> DataFrame:
    """Return edges between distinct fingerprints (``node``) that connect every close pair by a path."""
    num_cells = -(-num_nodes // config.cell_rows) or 1
    key_masks = F.lit(_build_key_masks(num_cells, config.max_distance)).cast(
        "array<long>"
    )
    cell_id = F.col("deal").cast("long") * num_cells + F.pmod(
        F.xxhash64(F.col("node").bitwiseAND(F.col("mask"))), F.lit(num_cells)
    )
    bucketed_df = nodes_df.select(
        "node", F.posexplode(key_masks).alias("deal", "mask")
    ).select("node", cell_id.alias("cell"), F.lit(False).alias("visitor"))
    pivots = np.random.default_rng(0).integers(
        2**_FINGERPRINT_BITS, size=config.pivots, dtype=np.uint64
    )

    def find_tile_edges(tile: pa.Table, left: slice, right: slice) -> pa.Table:
        node_ids = tile["node"].to_numpy()
        fingerprints = node_ids.view(np.uint64)
        roots = np.arange(len(tile))
        for left_idx, right_idx in _find_close_pairs(
            fingerprints[left], fingerprints[right], pivots, config.max_distance
        ):
            union_sets(roots, left_idx + left.start, right_idx + right.start)
        edges = pa.table({"source": node_ids, "target": node_ids[roots]})
        return edges.filter(node_ids != node_ids[roots])

    return join_in_tiles(
        bucketed_df, find_tile_edges, "source long, target long", 2 * config.cell_rows
    )


def _with_group_min_key(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``) and its group's minimum key (``first``)."""
    fingerprints_df = materialize(
        docs.select(
            document_key().alias("key"),
            simhash_fingerprint(config.shingle_words).alias("node"),
        )
    )
    nodes_table = ScratchTable(
        fingerprints_df.groupBy("node").agg(
            F.count("*").alias("copies"), F.min("key").alias("first")
        )
    )
    edges_df = link_fingerprints(nodes_table.rows, nodes_table.count, config)
    min_key_lookup = Lookup.of(
        find_component_representatives(nodes_table.rows, edges_df).drop("copies"),
        ["node"],
    )
    return min_key_lookup.join(fingerprints_df, "left").withColumn(
        "first", F.coalesce("first", "key")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    normalized = normalize_words(text, _WORD_TRANSLATION_TABLE)
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    shingle_size = min(shingle_words, len(space_offsets) - 1)
    if not shingle_size:
        return 0
    starts = space_offsets[:-shingle_size] + 1
    ends = space_offsets[shingle_size:]
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(starts), _SHINGLES_PER_CHUNK):
        chunk = slice(offset, offset + _SHINGLES_PER_CHUNK)
        shingles = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes = b"".join(
            [xxh64_digest(normalized[start:end], _HASH_SEED) for start, end in shingles]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)).tobytes(), "big", signed=True
    )


def _build_key_masks(num_cells: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two close fingerprints are equal under at least one mask.

    By the pigeonhole principle, at least ``k`` of ``max_distance + k`` bit blocks are identical. A
    larger ``k`` gives longer keys, and is used only when shorter ones cannot address ``num_cells``.
    """
    key_blocks = 1
    while (
        key_blocks < _MAX_KEY_BLOCKS
        and 2 ** (_FINGERPRINT_BITS // (max_distance + key_blocks) * key_blocks)
        < num_cells
    ):
        key_blocks += 1
    bit_to_block = np.arange(_FINGERPRINT_BITS) % (max_distance + key_blocks)
    return [
        int.from_bytes(
            np.packbits(np.isin(bit_to_block, blocks)).tobytes(), "big", signed=True
        )
        for blocks in combinations(range(max_distance + key_blocks), key_blocks)
    ]


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right indices of all pairs within ``max_distance``, batched over ``left``."""
    left_distances, right_distances = (
        np.bitwise_count(pivots[:, None] ^ side).astype(np.int8)
        for side in (left, right)
    )
    # For each pivot and distance, a bitmap of the right rows that pass the triangle inequality test.
    possible_distances = np.arange(_FINGERPRINT_BITS + 1, dtype=np.int8)[:, None]
    pivot_bitmaps = np.packbits(
        np.abs(right_distances[:, None] - possible_distances) <= max_distance, axis=2
    )

    for offset in range(0, len(left), _ROWS_PER_BATCH):
        batch_distances = left_distances[:, offset : offset + _ROWS_PER_BATCH]
        candidates = np.bitwise_and.reduce(
            pivot_bitmaps[np.arange(len(pivots))[:, None], batch_distances]
        )
        row_idx, byte_idx = np.nonzero(candidates)
        entry_idx, bit_idx = np.nonzero(
            np.unpackbits(candidates[row_idx, byte_idx][:, None], axis=1)
        )
        left_idx = offset + row_idx[entry_idx]
        right_idx = byte_idx[entry_idx] * 8 + bit_idx
        is_match = np.bitwise_count(left[left_idx] ^ right[right_idx]) <= max_distance
        yield left_idx[is_match], right_idx[is_match]
