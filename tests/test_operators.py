"""Compare generic operators with brute-force references, using skewed keys and many partitions."""

import logging
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coursepulse.operators import components
from coursepulse.operators.histograms import build_histogram, compute_quantiles
from coursepulse.operators.joins import BROADCAST_ROWS_SETTING, Lookup
from coursepulse.operators.linear_system import SparseMatrix, solve
from coursepulse.operators.neighbours import find_nearest_neighbours
from coursepulse.operators.ordering import with_row_number, with_lag
from coursepulse.operators.overlap import find_overlapping_sets
from tests.building import make_df, settings
from tests.comparing import assert_results_equal, collect_rows, collect_sorted_rows

EDGE_SCHEMA = "source long, target long"
MEMBERSHIP_SCHEMA = "set_id long, member long"
VECTOR_SCHEMA = "id long, dimensions array<int>, values array<double>"


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where about half of the keys are 0 and a quarter are null."""
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, None, rng.randint(1, 60)]), rng.choice([None, 1, 2]), serial)
        for serial in range(600)
    ]
    return make_df(spark, rows, "key long, time int, serial long").repartition(5)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [range(2), range(0, 70, 2), range(1, 70, 2)])
def test_lookup_join_matches_plain_join(spark, as_if_huge, skewed, keys, how):
    lookup_df = make_df(
        spark, [(key, key * 10) for key in keys], "key long, value long"
    )
    assert_results_equal(
        Lookup(lookup_df, ["key"]).join(skewed, how), skewed.join(lookup_df, "key", how)
    )


def test_large_lookup_join_spreads_hot_keys_across_partitions(
    spark, as_if_huge, skewed
):
    joined_df = Lookup(spark.range(70).toDF("key"), ["key"]).join(skewed, "left")
    key_partitions = collect_rows(joined_df.select("key", F.spark_partition_id()))
    for hot_key in (0, None):
        assert (
            len(
                {partition_id for key, partition_id in key_partitions if key == hot_key}
            )
            == 5
        )


def test_with_row_number_matches_window_function(as_if_huge, skewed):
    df = skewed.dropna(subset="key")
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        F.count("*").over(window).alias("group_size"),
        F.row_number()
        .over(window.orderBy("time", "serial"))
        .cast("long")
        .alias("position"),
    )
    assert_results_equal(with_row_number(df, "key", ["time", "serial"]), expected_df)


@pytest.mark.parametrize("size", [1, 9, 17, 600])
def test_with_lag_matches_window_function(as_if_huge, skewed, size):
    df = skewed.where(F.col("serial") < size)
    order_by = ["time", "serial"]
    previous_serial = F.lag("serial").over(Window.partitionBy("key").orderBy(*order_by))
    expected_df = df.withColumn("before", previous_serial)
    assert_results_equal(
        with_lag(df, ["key"], order_by, "serial", "before"), expected_df
    )


def test_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(-3, 9) for _ in range(size)] for size in (1, 2, 3, 4, 5, 50)
    }
    df = make_df(
        spark, [(k, v) for k, values in groups.items() for v in values], "k int, v int"
    )
    probabilities = {"least": 0.0, "low": 0.25, "middle": 0.5, "most": 1.0}
    assert collect_sorted_rows(
        compute_quantiles(build_histogram(df, ["k"], "v"), ["k"], "v", probabilities)
    ) == [
        (key, *np.quantile(values, list(probabilities.values())))
        for key, values in groups.items()
    ]


def brute_force_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def test_connected_components_handle_hubs_self_loops_and_duplicate_edges(
    spark, as_if_huge
):
    edges = [(1000, leaf) for leaf in range(30)] + [
        (-5, -5),
        (2**62, 70),
        (70, 2**62),
        (70, 71),
    ]
    components_df = components.connected_components(make_df(spark, edges, EDGE_SCHEMA))
    assert collect_sorted_rows(components_df) == brute_force_components(edges)


def test_connected_components_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    seeds = []
    choose_leaders = components._choose_leaders

    def spy_choose_leaders(edges_df, seed):
        seeds.append(seed)
        return choose_leaders(edges_df, seed)

    monkeypatch.setattr(components, "_choose_leaders", spy_choose_leaders)
    edges = [(node, node + 1) for node in range(500) if node != 300]
    with settings(spark, {BROADCAST_ROWS_SETTING: "100"}):
        components_df = components.connected_components(
            make_df(spark, edges, EDGE_SCHEMA)
        )
    assert collect_sorted_rows(components_df) == brute_force_components(edges)
    assert 1 <= len(seeds) <= 4


def brute_force_overlaps(memberships, min_common, min_jaccard):
    members = defaultdict(set)
    for set_id, member in memberships:
        members[set_id].add(member)
    return [
        (a, b, common_count, jaccard)
        for a, b in combinations(sorted(members), 2)
        if (common_count := len(members[a] & members[b])) >= min_common
        and (jaccard := common_count / len(members[a] | members[b])) >= min_jaccard
    ]


@pytest.mark.parametrize(
    ("min_common", "min_jaccard", "tile_size"),
    [(1, 0, 4), (3, 0, 1), (5, 0, 4), (5, 0, 100), (2, 0.5, 4), (1, 0.4, 1)],
)
def test_overlaps_match_brute_force_with_frequent_members(
    spark, min_common, min_jaccard, tile_size
):
    rng = random.Random(min_common)
    frequencies = [40, 40, 30, 25, 20, 20, 12, 9, 5] + [
        rng.randint(1, 4) for _ in range(80)
    ]
    memberships = [
        (set_id, member)
        for member, frequency in enumerate(frequencies)
        for set_id in rng.sample(range(-5, 35), frequency)
    ]
    expected = brute_force_overlaps(memberships, min_common, min_jaccard)
    memberships_df = make_df(spark, memberships, MEMBERSHIP_SCHEMA)
    overlaps_df = find_overlapping_sets(
        memberships_df, min_common, min_jaccard, tile_size
    )
    assert expected and collect_sorted_rows(overlaps_df) == expected


def test_overlap_join_is_not_quadratic_when_members_occur_in_every_set(spark):
    # A naive self-join on these four members would produce 80 billion set pairs.
    frequent_members_df = spark.range(200_000).select(
        "id", F.explode(F.lit([-1, -2, -3, -4]))
    )
    memberships_df = make_df(spark, [(7, 1), (9, 1)], MEMBERSHIP_SCHEMA).union(
        frequent_members_df
    )
    assert collect_rows(find_overlapping_sets(memberships_df, 5)) == [(7, 9, 5, 1.0)]


def test_jaccard_threshold_prunes_additional_frequent_members(spark):
    # All 5 billion set pairs share six members, but only one meets the Jaccard threshold.
    unique_members = F.transform(
        F.sequence(F.lit(0), F.lit(3)), lambda i: 4 * F.col("id") + i
    )
    members = F.explode(F.concat(unique_members, F.sequence(F.lit(-6), F.lit(-1))))
    duplicate_set_df = make_df(
        spark, [(-1, member) for member in range(-6, 4)], MEMBERSHIP_SCHEMA
    )
    memberships_df = duplicate_set_df.union(spark.range(100_000).select("id", members))
    assert collect_rows(find_overlapping_sets(memberships_df, 5, min_jaccard=0.8)) == [
        (-1, 0, 10, 1.0)
    ]


def test_solver_matches_numpy_when_hub_edges_span_slices(spark):
    rng = np.random.default_rng(3)
    upper = np.triu(rng.uniform(-1, 1, (30, 30)) * (rng.random((30, 30)) < 0.1), 1)
    upper[0, 1:] = 1.0
    weights = upper + upper.T
    diagonal = np.abs(weights).sum(axis=1) + 2
    rhs = rng.normal(size=30)
    schema = "node long, diagonal double, constant double, tolerance double"
    equations_df = make_df(spark, zip(range(30), diagonal, rhs, [1e-6] * 30), schema)
    edges = [(i, j, weights[i, j]) for i, j in zip(*weights.nonzero())]
    with SparseMatrix(
        make_df(spark, edges, f"{EDGE_SCHEMA}, weight double"), edges_per_slice=5
    ) as matrix:
        solution_df = solve(equations_df, matrix.times)
    expected = np.linalg.solve(np.diag(diagonal) - weights, rhs)
    assert [x for _, x in collect_sorted_rows(solution_df)] == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("size", [0, 1, 2, 6, 7, 23])
def test_identical_vectors_each_get_distinct_neighbours(spark, size):
    vectors_df = make_df(
        spark,
        [(id_, [-3, 2**31 - 1], [1.0, 2.0]) for id_ in range(size)],
        VECTOR_SCHEMA,
    )
    neighbours = collect_rows(find_nearest_neighbours(vectors_df, 5, block_size=6))
    ranks = range(1, min(5, size - 1) + 1)
    assert sorted(row[:2] for row in neighbours) == [
        (i, rank) for i in range(size) for rank in ranks
    ]
    assert all(
        id_ != neighbour_id and cosine == pytest.approx(1)
        for id_, _, neighbour_id, cosine in neighbours
    )
    assert set(
        Counter((id_, neighbour_id) for id_, _, neighbour_id, _ in neighbours).values()
    ) <= {1}


def test_neighbour_search_expands_until_target_recall_is_reached(spark, caplog):
    # Random vectors have no cluster structure, and this block size is far too small for them.
    points = np.random.default_rng(1).exponential(size=(3000, 24))
    rows = [
        (id_, list(range(24)), values) for id_, values in enumerate(points.tolist())
    ]
    with caplog.at_level(logging.INFO, "coursepulse"):
        neighbours = find_nearest_neighbours(
            make_df(spark, rows, VECTOR_SCHEMA), 5, block_size=32
        ).toPandas()
    assert len(caplog.messages) > 1

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    fifth_best_similarity = np.sort(unit_vectors @ unit_vectors.T, axis=1)[:, -6]
    assert len(neighbours) == 5 * len(points)
    assert (
        neighbours.similarity >= fifth_best_similarity[neighbours.id] - 0.02
    ).mean() >= 0.93
