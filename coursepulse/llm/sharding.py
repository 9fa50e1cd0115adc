"""Assign rows to size-balanced shards with longest-processing-time (LPT) scheduling.

Groups that must be co-located are processed in descending order of size, and each is assigned to
the least-loaded shard, tracked with a min-heap. The largest shard is then at most 4/3 the size it
would be under an optimal schedule (Graham, 1969).

Groups of equal size are interchangeable, so the scheduler needs only a histogram of group sizes.
The result is identical to scheduling them one at a time, while groups and rows stay distributed.
Groups totalling ``n`` bytes have fewer than ``sqrt(2 n)`` distinct sizes, and these are streamed.
"""

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursepulse.llm.keys import hash128, wrap_with_keys
from coursepulse.operators.joins import Lookup
from coursepulse.operators.ordering import with_row_number
from coursepulse.sources.scratch import ScratchTable

_SCHEDULE_SCHEMA = (
    "size long, turns array<struct<first: long, count: long, shards: array<int>>>"
)


def assign_shards(
    df: DataFrame, group_col: str, size_col: str, num_shards: int
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Rows with the same ``group_col`` value share a shard and get consecutive slots; nulls form one
    group. Groups are ordered pseudo-randomly within a shard. ``size_col`` holds the row sizes. A
    null size counts as 0, and a group's size is at least 1. Ties in load go to the lowest shard.

    Returns one row per input row, including duplicates. Existing ``shard`` and ``slot`` columns are
    overwritten, and all others are preserved. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_table = ScratchTable(
        wrap_with_keys(
            df,
            group=hash128(group_col),
            size=F.col(size_col),
            serial=F.monotonically_increasing_id(),
        )
    )
    group_weight = F.greatest(F.sum("size").cast("long"), F.lit(1))
    groups_df = keyed_table.rows.groupBy("group").agg(group_weight.alias("size"))
    shard_lookup = Lookup.of(_schedule_groups(groups_df, num_shards), ["group"])
    assigned_df = shard_lookup.join(keyed_table.rows.select("group", "serial"))
    positions_df = with_row_number(assigned_df, "shard", ["group", "serial"]).select(
        "serial", "shard", "position"
    )

    output_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - 1)
    )
    sharded_df = Lookup(positions_df, ["serial"], keyed_table.count).join(
        keyed_table.rows
    )
    return sharded_df.select(output_row.alias("row")).select("row.*")


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned as ``shard=<n>/chunk=<m>``.

    Each chunk is one Parquet file of consecutive slots, so many tasks can write a shard in parallel.
    """
    chunked_df = sharded_df.withColumn("chunk", F.floor(F.col("slot") / rows_per_file))
    sorted_df = chunked_df.repartition("shard", "chunk").sortWithinPartitions(
        "shard", "chunk", "slot"
    )
    sorted_df.write.partitionBy("shard", "chunk").parquet(output_dir)


def _schedule_groups(groups_df: DataFrame, num_shards: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    ranked_df = with_row_number(groups_df, "size", ["group"])
    schema = to_arrow_schema(StructType.fromDDL(_SCHEDULE_SCHEMA))

    def schedule_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_heap = [(0, shard) for shard in range(num_shards)]
        for batch in batches:
            sizes, counts = batch["size"].to_pylist(), batch["group_size"].to_pylist()
            runs = [
                list(_assign_round_robin(load_heap, size, count))
                for size, count in zip(sizes, counts)
            ]
            yield pa.record_batch({"size": sizes, "turns": runs}, schema)

    histogram_df = ranked_df.where(F.col("position") == 1).select("size", "group_size")
    sorted_histogram_df = histogram_df.repartition(1).sortWithinPartitions(
        F.desc("size")
    )
    schedule_df = sorted_histogram_df.mapInArrow(schedule_batches, _SCHEDULE_SCHEMA)
    num_shard_entries = F.size(F.flatten("turns.shards"))
    run_offset = F.col("position") - F.col("first")
    return (
        Lookup.of(schedule_df, ["size"], weight=num_shard_entries)
        .join(ranked_df)
        .select("group", "position", F.inline("turns"))
        .where((run_offset >= 0) & (run_offset < F.col("count")))
        .select(
            "group",
            F.get("shards", (run_offset % F.size("shards")).cast("int")).alias("shard"),
        )
    )


def _assign_round_robin(
    load_heap: list[tuple[int, int]], size: int, num_groups: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Assign ``num_groups`` equal-sized groups, updating the ``(load, shard)`` heap in place.

    Shards within one group's size of the minimum load are filled round-robin until they catch up
    with the next shard. Yields each such run as its first group (1-based), length and shards.
    """
    num_assigned = 0
    while num_assigned < num_groups:
        active = [heapq.heappop(load_heap)]
        upper_bound = (active[0][0] + size, active[0][1])
        while (
            load_heap
            and load_heap[0] < upper_bound
            and len(active) < num_groups - num_assigned
        ):
            active.append(heapq.heappop(load_heap))
        num_rounds = (num_groups - num_assigned) // len(active)
        if load_heap:
            (next_load, next_shard), (last_load, last_shard) = load_heap[0], active[-1]
            num_rounds = min(
                num_rounds,
                (next_load - last_load - (last_shard > next_shard)) // size + 1,
            )
        for load, shard in active:
            heapq.heappush(load_heap, (load + num_rounds * size, shard))
        yield num_assigned + 1, num_rounds * len(active), [shard for _, shard in active]
        num_assigned += num_rounds * len(active)
