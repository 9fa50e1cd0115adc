import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursepulse.llm import bloom
from coursepulse.llm.decontamination import _join_on_seeds, detect_contamination
from coursepulse.llm.keys import hash128
from coursepulse.llm.string_tiling import greedy_string_tiling
from coursepulse.sources.scratch import ScratchTable
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents_df,
    sort_rows,
    generate_text,
)

TOKENS = st.lists(st.integers(1, 3), max_size=40)
TEMPLATE = "which of the following is true"


def naive_greedy_tiling(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(i, j):
        pairs = zip(pattern[i:], text[j : j + len(pattern)])
        return [a is not None and a == b for a, b in [*pairs, (None, None)]].index(
            False
        )

    while True:
        unmarked_tokens = set(pattern) - {None}
        text_positions = [j for j, token in enumerate(text) if token in unmarked_tokens]
        starts = [
            (i, j)
            for j in text_positions
            for i, token in enumerate(pattern)
            if token == text[j]
        ]
        neg_length, i, j = min(
            ((-match_length(*start), *start) for start in starts), default=(0, 0, 0)
        )
        if -neg_length < min_length:
            return tiles
        tiles.append((i, j, -neg_length))
        pattern[i : i - neg_length] = text[j : j - neg_length] = [None] * -neg_length


@settings(max_examples=300, deadline=None, database=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_running_karp_rabin_matches_naive_tiling(pattern, text, min_length):
    arrays = (np.array(tokens, np.uint64) for tokens in (pattern, text))
    assert greedy_string_tiling(*arrays, min_length) == naive_greedy_tiling(
        pattern, text, min_length
    )


def brute_force_contamination(row, items):
    words = re.findall(r"\w+", (row["text"] or "").lower())
    matches = []
    seeds = set(zip(words, words[1:], words[2:], words[3:]))
    for text in {text for _, text in items if text}:
        item_words = re.findall(r"\w+", text.lower())
        if seeds.isdisjoint(
            zip(item_words, item_words[1:], item_words[2:], item_words[3:])
        ):
            continue
        num_covered = sum(
            length for *_, length in naive_greedy_tiling(item_words, words, 4)
        )
        if num_covered >= max(math.ceil(len(item_words) / 2), min(len(item_words), 8)):
            matches.append(
                (
                    -num_covered / len(item_words),
                    min(id_ for id_, item_text in items if item_text == text),
                )
            )
    neg_coverage, item_id = min(matches, default=(0.0, None))
    return row["doc_id"], bool(matches), len(matches), item_id, -neg_coverage


@pytest.mark.parametrize("route", ["spark", "as_if_huge"])
def test_contamination_matches_brute_force(spark, request, route):
    request.getfixturevalue(route)
    words = generate_text(1000, 40).split()
    parts = [" ".join(words[i : i + 5]) for i in range(0, 40, 5)]
    items = [(1, " ".join(words)), (0, " ".join(words)), (2, "so " * 12)]
    items += [(3, None), (4, "too short")]
    items += [(10 + n, f"{TEMPLATE} {generate_text(2000 + n, 14)}") for n in range(12)]
    items += [(30 + n, f"{generate_text(3000, 12)} ending{n}") for n in range(12)]
    texts = [
        f"İ😀 {generate_text(1)}. {' '.join(words).upper()}! {generate_text(2)}",
        " and also ".join(reversed(parts)),
        " x ".join(parts[:4]),
        " x ".join(parts[:3] * 5),
        " x ".join(words),
        "So, " * 300,
        f"too short {TEMPLATE} {generate_text(3)}",
        f"{generate_text(2005, 14).split(maxsplit=9)[-1]} x {TEMPLATE}",
        generate_text(3000, 12),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *map(document, range(9), texts),
        *[document(None, texts[1])] * 3,
    ]

    actual = detect_contamination(
        make_documents_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    ).toArrow()
    assert collect_sorted_rows(actual.drop(["tiles"])) == sort_rows(
        brute_force_contamination(row, items) for row in rows
    )
    tiles = {
        row["doc_id"]: row["tiles"] for row in actual.to_pylist() if row["contaminated"]
    }
    assert set(tiles) == {0, 1, 2, 5, 7, 8, None}
    assert [texts[0][tile["start"] : tile["end"]] for tile in tiles[0]] == [
        " ".join(words).upper()
    ]
    assert [texts[1][tile["start"] : tile["end"]] for tile in tiles[1]] == parts[::-1]


def test_join_spreads_skewed_seed_across_tasks(spark, as_if_huge):
    occurrences_df = spark.range(400).select(
        hash128("id").alias("digest"), F.lit(7).alias("seed")
    )
    index = ScratchTable(
        make_df(spark, [(7, 1), (7, 2), (8, 3)], "seed int, item long")
    )
    joined = (
        _join_on_seeds(occurrences_df, index)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert joined["item"].value_counts().to_dict() == {1: 400, 2: 400}
    assert joined["task"].value_counts().max() < len(joined) / 3


def test_size_capped_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_TABLE_BYTES", 2**15)
    members, non_members = np.random.default_rng(2).integers(
        2**64, size=(2, 10_000), dtype=np.uint64
    )
    hashes_df = make_df(spark, zip(members.view(np.int64).tolist()), "hash long")
    bloom_filter = bloom.build_bloom_filter(hashes_df, len(members))
    assert bloom_filter.nbytes == 2**15
    assert bloom.might_contain(bloom_filter, members).all()
    assert bloom.might_contain(bloom_filter, non_members).mean() < 0.004
