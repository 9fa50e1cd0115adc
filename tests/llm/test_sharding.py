import heapq
import zlib
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from coursepulse.llm import queries
from coursepulse.llm.sharding import _assign_round_robin, assign_shards, write_shards
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    sort_rows,
    generate_text,
    write_corpus,
)


def assign_shards_greedily(sizes, num_shards):
    """Assign sizes, largest first, to the least-loaded shard. Return assignments and shard loads."""
    loads = [(0, shard) for shard in range(num_shards)]
    assignments = []
    for size in sorted(sizes, reverse=True):
        assignments.append(
            heapq.heapreplace(loads, (loads[0][0] + size, loads[0][1]))[1]
        )
    return assignments, Counter({shard: load for load, shard in loads})


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 50)), st.integers(1, 7))
def test_batched_round_robin_matches_greedy_assignment(histogram, num_shards):
    loads = [(0, shard) for shard in range(num_shards)]
    assignments = [
        shard_cycle[i % len(shard_cycle)]
        for size, count in sorted(histogram.items(), reverse=True)
        for _, length, shard_cycle in _assign_round_robin(loads, size, count)
        for i in range(length)
    ]
    assert (
        assignments
        == assign_shards_greedily(Counter(histogram).elements(), num_shards)[0]
    )


def test_shard_loads_match_greedy_assignment(spark, tmp_path):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(document(n, generate_text(n % 700, 3 + n % 7)) for n in range(900)),
    ]
    actual = collect_sorted_rows(
        queries.shard_documents(spark, write_corpus(tmp_path, rows))
    )
    contents = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    assert [row[:4] for row in actual] == sort_rows(
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes") for doc_id, data in contents
    )

    group_sizes, loads = Counter(), Counter()
    for row in rows:
        group_sizes[row["text"]] += len((row["text"] or "").encode()) + 8
    for _, size, _, _, shard, *_ in actual:
        loads[shard] += size
    assert loads == assign_shards_greedily(group_sizes.values(), 24)[1]
    checksum_shard_pairs = {(row[2], row[4]) for row in actual if row[2]}
    assert len(checksum_shard_pairs) == len(dict(checksum_shard_pairs))
    for shard in range(24):
        slots = sorted(row[5] for row in actual if row[4] == shard)
        assert slots == list(range(len(slots)))


def test_hot_key_is_written_to_one_shard_in_slot_order(spark, as_if_huge, tmp_path):
    rows = (
        [("hot", 1, "x")] * 50
        + [(None, None, "x")] * 2
        + [(str(n), 2, "x") for n in range(50)]
    )
    sharded_df = assign_shards(
        make_df(spark, rows, "row string, n int, slot string"), "row", "n", 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=20)

    def read_shard(shard):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*/*.parquet"))
        return [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]

    assert [row["slot"] for row in read_shard(0)] == list(range(52))
    assert Counter(row["row"] for row in read_shard(0)) == {"hot": 50, None: 2}
    assert len(read_shard(1)) == len(read_shard(2)) == 25
