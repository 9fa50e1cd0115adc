import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from coursepulse.llm import queries, simhash
from tests.building import make_df
from tests.comparing import collect_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents_df,
    sort_rows,
    generate_text,
    compute_component_ids,
    write_corpus,
)

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        document(n, f"{generate_text(n % 5, 600)} {generate_text(n, n % 7)}")
        for n in range(40)
    ),
    *(document(n, generate_text(n, n - 49)) for n in range(50, 56)),
    document(60, generate_text(0, 600).upper().replace(" ", " \t\n")),
    document(None, generate_text(1, 600)),
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if (hashes >> bit & 1).sum() > len(hashes) / 2
    )


def find_near_duplicate_pairs(fingerprints):
    pairs = combinations(enumerate(fingerprints), 2)
    return [(i, j) for (i, a), (j, b) in pairs if ((a ^ b) % 2**64).bit_count() <= 4]


@pytest.fixture(scope="module")
def expected():
    ids = [row["doc_id"] for row in ROWS]
    fingerprints = [reference_simhash(row["text"]) for row in ROWS]
    components = compute_component_ids(ids, find_near_duplicate_pairs(fingerprints))
    return sort_rows(zip(ids, map("{:016x}".format, fingerprints), components))


def test_near_duplicate_groups_match_brute_force(spark, tmp_path, expected):
    actual_df = queries.group_similar_documents(spark, write_corpus(tmp_path, ROWS))
    assert collect_sorted_rows(actual_df) == expected
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10


def test_deduplication_keeps_one_row_per_group(spark, expected):
    deduplicated = (
        simhash.drop_near_duplicates(make_documents_df(spark, ROWS))
        .toArrow()
        .to_pylist()
    )
    assert all(row in ROWS for row in deduplicated)
    actual = (
        (row["doc_id"], f"{reference_simhash(row['text']):016x}")
        for row in deduplicated
    )
    assert sort_rows(actual) == sort_rows(
        {row[:2] for row in expected if row[0] == row[2]}
    )


def test_small_cells_and_skew_splitting_preserve_connected_components(spark):
    rng, fingerprints = random.Random(5), {0}
    for step in range(500):
        base = rng.choice(sorted(fingerprints)) if step % 25 else rng.getrandbits(64)
        fingerprints.add(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
        )
    fingerprints.update(rng.getrandbits(64) & 0x1084210842108421 for _ in range(100))
    nodes = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()

    nodes_df = make_df(spark, zip(nodes), "node long")
    edges_df = simhash.link_fingerprints(
        nodes_df, len(nodes), simhash.SimHashConfig(cell_rows=16)
    )
    edges = [
        (nodes.index(src), nodes.index(dst)) for src, dst in collect_rows(edges_df)
    ]
    assert compute_component_ids(nodes, edges) == compute_component_ids(
        nodes, find_near_duplicate_pairs(nodes)
    )


@pytest.mark.parametrize(("cells", "deals"), [(1, 5), (10**5, 15), (10**8, 35)])
def test_fingerprints_at_hamming_distance_four_share_a_key(cells, deals):
    rng = random.Random(cells)
    masks = simhash._build_key_masks(cells, 4)
    assert len(masks) == deals
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)
