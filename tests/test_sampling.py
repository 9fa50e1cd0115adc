"""Test that samples have the expected size and are drawn uniformly from the input."""

import math
from collections import Counter

import pytest

from coursepulse.operators.sampling import random_sample, sample_table
from coursepulse.reports import queries
from coursepulse.reports.enrolments import (
    aggregate_enrolments,
    stratified_enrolment_sample,
)
from coursepulse.sources.scratch import materialize
from coursepulse.sources.tables import read_logs
from tests.comparing import assert_results_equal, collect_rows


@pytest.mark.parametrize(
    ("query", "size"), [(queries.preview_logs, 10), (queries.random_sample, 5)]
)
def test_preview_and_random_sample_return_subset_of_logs(
    spark, odd_dir, empty_dir, query, size
):
    sample_df = query(spark, odd_dir)
    logs = read_logs(spark, odd_dir)
    assert sample_df.dtypes == logs.dtypes
    assert len(collect_rows(sample_df)) == size
    assert Counter(collect_rows(sample_df)) <= Counter(collect_rows(logs))
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("draw", [random_sample, sample_table])
def test_sampling_is_uniform_across_unevenly_sized_files(spark, draw):
    df = materialize(spark.range(0, 900, 1, 1).union(spark.range(900, 1000, 1, 5)))
    sampled_ids = [id_ for (id_,) in collect_rows(draw(df, 100, seed=1))]
    assert len(set(sampled_ids)) == 100
    assert 80 <= sum(id_ < 900 for id_ in sampled_ids) <= 98
    assert 35 <= sum(id_ < 500 for id_ in sampled_ids) <= 65


@pytest.mark.parametrize("stored", [False, True])
def test_duplicate_rows_are_sampled_individually(spark, stored):
    duplicates_df = spark.range(8).selectExpr("1 AS value")
    df = materialize(duplicates_df) if stored else duplicates_df
    assert sample_table(df, 5).count() == 5
    assert sample_table(df, 20).count() == 8


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_stratified_sample_draws_unbiased_ten_percent_per_grade(
    spark, as_if_huge, request, data
):
    data_dir = request.getfixturevalue(data)
    population = collect_rows(aggregate_enrolments(read_logs(spark, data_dir)))
    sample = collect_rows(queries.stratified_enrolment_sample(spark, data_dir))
    assert len({row[:3] for row in sample} & set(population)) == len(sample)
    for grade in (None, 2, 3, 4, 5):
        stratum = [row[:2] for row in population if row[2] == grade]
        sampled_keys = {row[:2] for row in sample if row[2:] == (grade, len(stratum))}
        assert len(sampled_keys) == math.ceil(len(stratum) / 10)
        for sorted_keys in (
            sorted(stratum),
            sorted(stratum, key=lambda key: key[::-1]),
        ):
            first_half_count = len(
                sampled_keys.intersection(sorted_keys[: len(sorted_keys) // 2])
            )
            assert abs(first_half_count - len(sampled_keys) / 2) <= 1.5 * math.sqrt(
                len(sampled_keys)
            )


def test_stratified_sample_depends_on_seed_not_partitioning_or_duplicates(
    spark, odd_dir
):
    logs = read_logs(spark, odd_dir)
    sample_df = stratified_enrolment_sample(logs, seed=1)
    assert_results_equal(
        stratified_enrolment_sample(logs.union(logs).repartition(7), seed=1), sample_df
    )
    assert set(collect_rows(stratified_enrolment_sample(logs, seed=2))) != set(
        collect_rows(sample_df)
    )
