"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Pieces are hash-partitioned into *pools* of a few thousand, each a representative sample of lengths.
Each pool is packed by an island-model grouping genetic algorithm, with one Spark group per
*island*. Between epochs, a shuffle migrates each island's best packing to the next in a ring.
The search uses only the piece lengths, and all randomness is seeded, so task retries are safe.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursepulse.llm.bin_evolution import Island
from coursepulse.llm.keys import wrap_with_keys
from coursepulse.operators.joins import Lookup
from coursepulse.sources.scratch import ScratchTable

_ISLANDS_SCHEMA = """
    pool long, island int, items array<long>, lengths array<int>, packings array<array<int>>"""


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each pool of ``pool_pieces`` leaves about one partial sequence.

    Each island keeps ``population`` packings and generates up to ``children`` offspring per epoch.
    """

    pool_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 12


def pack_pieces(
    pieces: DataFrame, max_tokens: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a zero-based ``offset`` within it, leaving no gaps.

    The total ``length`` of a sequence is at most ``max_tokens``. A piece of that length or more,
    or of null length, gets its own sequence. Ids are unique but not consecutive.

    Every input row is returned once, including duplicates. Existing ``sequence_id`` and ``offset``
    columns are overwritten, and all others are preserved. The result is deterministic for the same
    input partitions, with ties broken by seeded randomness. Empty input returns no rows.
    """
    is_short = F.col("length") < max_tokens
    keyed_pieces = ScratchTable(
        wrap_with_keys(
            pieces,
            item=F.monotonically_increasing_id(),
            length=F.col("length").cast("int"),
        ),
        weight=is_short.cast("int"),
    )
    num_pools = max(1, round(keyed_pieces.count / config.pool_pieces))
    best_packings = _find_best_packings(
        keyed_pieces.rows.where(is_short), num_pools, max_tokens, config
    )

    sequence_window = Window.partitionBy("pool", "packing").orderBy("items")
    assignments = best_packings.select(
        "pool", F.inline(F.arrays_zip("items", "lengths", "packing"))
    ).select(
        F.col("items").alias("item"),
        F.first("items").over(sequence_window).alias("sequence_id"),
        (F.sum("lengths").over(sequence_window) - F.col("lengths")).alias("offset"),
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.coalesce("sequence_id", "item"))
        .withField("offset", F.zeroifnull("offset"))
    )
    packed = Lookup.of(assignments, ["item"]).join(keyed_pieces.rows, "left")
    return packed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` output into one row per ``sequence_id``.

    Each row has the concatenated token ``ids`` and its ``pieces``, whose ``doc_id``, ``offset`` and
    ``length`` can be used to build an attention mask.
    """
    piece = F.struct("offset", "length", "doc_id", "piece", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _find_best_packings(
    items: DataFrame, num_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each ``pool``'s ``items``, ``lengths`` and best ``packing`` across its islands."""
    islands = (
        items.groupBy(F.pmod(F.xxhash64("item"), F.lit(num_pools)).alias("pool"))
        .agg(F.sort_array(F.collect_list(F.struct("item", "length"))).alias("members"))
        .select(
            "pool",
            F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
            F.col("members.item").alias("items"),
            F.col("members.length").alias("lengths"),
            F.array().cast("array<array<int>>").alias("packings"),
        )
    )
    # Islands are small but CPU-intensive, so set the partition count to stop AQE coalescing by size.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for epoch in range(config.epochs):
        epoch_input = _with_migrants(islands, config) if epoch else islands
        repartitioned = epoch_input.repartition(
            min(num_partitions, num_pools * config.islands), "pool", "island"
        )
        evolve = _make_epoch_function(epoch, capacity, config)
        islands = repartitioned.groupBy("pool", "island").applyInArrow(
            evolve, _ISLANDS_SCHEMA
        )

    elite = F.col("packings")[0].alias("packing")
    best = F.min_by(
        F.struct("items", "lengths", elite), F.struct(F.array_max(elite), "island")
    )
    return islands.groupBy("pool").agg(best.alias("best")).select("pool", "best.*")


def _with_migrants(islands: DataFrame, config: EvolutionConfig) -> DataFrame:
    """Return each island's row plus a migrant row that copies its best packing to the next island."""
    next_island = ((F.col("island") + 1) % config.islands).alias("island")
    migrant = F.struct(next_island, F.slice("packings", 1, 1).alias("packings"))
    island_and_migrant = F.array(F.struct("island", "packings"), migrant)
    return islands.select("pool", "items", "lengths", F.inline(island_and_migrant))


def _make_epoch_function(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build the function that evolves an island for one epoch from its own and migrant rows."""
    schema = to_arrow_schema(StructType.fromDDL(_ISLANDS_SCHEMA))

    def evolve(group: pa.Table) -> pa.Table:
        state = (
            group.slice(0, 1)
            .select(["pool", "island", "items", "lengths"])
            .to_pylist()[0]
        )
        rng = np.random.default_rng([state["pool"], state["island"], epoch])
        island = Island(np.array(state["lengths"], np.int32), capacity, rng)
        packings = [
            packing.values.to_numpy() for row in group["packings"] for packing in row
        ]
        # Row order after a shuffle is nondeterministic, so sort to keep it from affecting tie-breaks.
        population = sorted(packings, key=np.ndarray.tobytes) or island.populate(
            config.population
        )
        state["packings"] = island.evolve(
            population, config.population, config.children
        )
        return pa.Table.from_pylist([state], schema)

    return evolve
