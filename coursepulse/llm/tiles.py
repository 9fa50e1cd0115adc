"""A per-cell similarity join whose task size stays bounded however skewed the cells are.

A cell's home rows are compared with each other and with its probe-only rows (flagged ``visitor``).
Both kinds are hashed into blocks, and a *tile* is one block or a pair of blocks. Every pair of rows
to be compared falls in exactly one tile. A tile emits connectivity, never the full list of pairs.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.components import build_component_lookup
from coursepulse.operators.joins import Lookup

TileJoin = Callable[[pa.Table, slice, slice], pa.Table]


def join_in_tiles(
    df: DataFrame, join_func: TileJoin, schema: str, block_rows: int | Column
) -> DataFrame:
    """Apply ``join_func(tile, left, right)`` to every tile, with about ``block_rows`` rows per block.

    ``df`` must have a ``cell``, a ``node`` that is unique within the cell, and a ``visitor`` flag; it
    is scanned twice. ``left`` and ``right`` are the slices of the tile to compare, and may be the
    same slice. ``block_rows`` may depend on the ``cell``.
    """
    is_probe = F.col("visitor")
    block_counts_df = df.groupBy("cell").agg(
        F.ceil(F.count_if(~is_probe) / block_rows).alias("homes"),
        F.ceil(F.count_if(is_probe) / block_rows).alias("visitors"),
    )
    block_count_lookup = Lookup.of(
        block_counts_df.filter("homes != 1 OR visitors != 0"), ["cell"]
    )

    num_home_blocks = F.coalesce("homes", F.lit(1))
    num_probe_blocks = F.zeroifnull("visitors")
    node_hash = F.hash("node")
    block_id = F.when(
        is_probe, num_home_blocks + F.pmod(node_hash, num_probe_blocks)
    ).otherwise(F.pmod(node_hash, num_home_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_probe, num_home_blocks).otherwise(num_home_blocks + num_probe_blocks)
        - 1,
    )
    tile_key = F.struct(
        "cell", F.least("block", "partner"), F.greatest("block", "partner")
    )
    payload_cols = [
        column for column in df.columns if column not in ("cell", "visitor")
    ]

    def join_tile(tile: pa.Table) -> pa.Table:
        num_left = len(tile) - pc.sum(tile["is_right"]).as_py()
        left = slice(0, num_left)
        right = slice(num_left, len(tile)) if num_left < len(tile) else left
        return join_func(tile.sort_by("is_right").select(payload_cols), left, right)

    return (
        block_count_lookup.join(df, "left")
        .filter(num_home_blocks > 0)
        .select(
            "cell",
            *payload_cols,
            block_id.alias("block"),
            F.explode(partner_blocks).alias("partner")
        )
        .select(
            tile_key.alias("tile"),
            (F.col("block") > F.col("partner")).alias("is_right"),
            *payload_cols
        )
        .groupBy("tile")
        .applyInArrow(join_tile, schema)
    )


def find_component_representatives(
    nodes_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Return the nodes that have edges or duplicates, each with its component's minimum ``first``.

    ``nodes_df`` is a materialised table with one row per ``node``, representing ``copies`` identical
    rows whose minimum key is ``first``. ``edges_df`` connects nodes by ``source`` and ``target``.
    """
    components_df = (
        build_component_lookup(edges_df)
        .join(nodes_df, "left")
        .filter(F.isnotnull("leader") | (F.col("copies") > 1))
        .withColumn("leader", F.coalesce("leader", "node"))
    )
    min_key_lookup = Lookup.of(
        components_df.groupBy("leader").agg(F.min("first").alias("first")), ["leader"]
    )
    return min_key_lookup.join(components_df.drop("first"), costly=True).drop("leader")
