"""Tests for regression, PageRank, clustering and similarity against dense NumPy solutions."""

import numpy as np
import pandas as pd
import pytest

from coursepulse.models import account_verdicts, queries, study_patterns
from coursepulse.models.grade_effects import PREDICTORS, fit_grade_regression
from coursepulse.models.unusual_accounts import detect_unusual_accounts
from coursepulse.reports.queries import course_centrality
from coursepulse.sources.tables import (
    ACCOUNT_REVIEWS,
    REVIEWED_LOGS,
    read_logs,
    read_table,
)
from tests import brute_force
from tests.building import make_df, log, make_log_df
from tests.comparing import collect_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def weekly_profiles(data_dir):
    return brute_force.build_weekly_profiles(brute_force.table(data_dir))


def test_grade_regression_matches_ordinary_least_squares(spark, data_dir):
    logs = brute_force.table(data_dir)
    counters = list(PREDICTORS)
    logs[counters] = logs[counters].mask(logs[counters] < 0)
    means = brute_force.aggregate_enrolments(
        logs, **{counter: (counter, "mean") for counter in counters}
    )
    graded = means.dropna(subset="grade").fillna(0).astype(float)
    terms = ["intercept", *counters]
    design_matrix = np.log1p(graded[counters]).assign(intercept=1.0)[terms]
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        design_matrix, graded.grade
    )
    r_squared = 1 - residual_sum_squares / len(graded) / graded.grade.var(ddof=0)

    assert collect_rows(queries.grade_regression(spark, data_dir)) == [
        (
            term,
            pytest.approx(value, rel=1e-9),
            pytest.approx(r_squared, rel=1e-9),
            len(graded),
        )
        for term, value in zip(terms, coefficients)
    ]


@pytest.mark.parametrize(
    "case", ["no rows", "too few", "constant", "collinear", "one grade"]
)
def test_grade_regression_handles_degenerate_input(spark, case):
    num_rows = {"no rows": 0, "too few": 4}.get(case, 30)
    counts = np.random.default_rng(1).integers(0, 50, (num_rows, 4))
    counts[:, 0] = {"constant": 7, "collinear": counts[:, 1]}.get(case, counts[:, 0])
    grades = "4444" if case == "one grade" else "2345"
    rows = [
        log(
            1,
            student,
            6,
            namer_level=grades[student % 4],
            **dict(zip(PREDICTORS, values)),
        )
        for student, values in enumerate(counts.tolist())
    ]
    fit_rows = collect_rows(
        fit_grade_regression(make_log_df(spark, rows).repartition(3))
    )
    expected = pytest.approx([4, 0, 0, 0, 0]) if case == "one grade" else [None] * 5
    assert [row[1] for row in fit_rows] == expected
    assert {row[2:] for row in fit_rows} == {(None, num_rows)}


def test_course_difficulty_matches_ridge_regression(spark, data_dir):
    graded = (
        brute_force.aggregate_enrolments(brute_force.table(data_dir))
        .dropna()
        .astype("int64")
    )
    course_dummies, student_dummies = (
        pd.get_dummies(graded[key], dtype=float) for key in ("courseid", "userid")
    )
    design_matrix = np.hstack([course_dummies, student_dummies])
    global_mean = graded.grade.mean()
    regularized_gram = design_matrix.T @ design_matrix + 5 * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(
        regularized_gram, design_matrix.T @ (graded.grade - global_mean)
    )

    result = (
        queries.course_difficulty(spark, data_dir).toPandas().sort_values("courseid")
    )
    assert list(result.courseid) == list(course_dummies.columns)
    assert list(result.graded_count) == list(course_dummies.sum())
    assert np.allclose(result.mean_grade, graded.groupby("courseid").grade.mean())
    assert (
        np.abs(result.adjusted_grade - global_mean - effects[: len(result)]).max()
        <= 0.001
    )


def test_course_centrality_matches_weighted_pagerank(spark, data_dir):
    enrolments = brute_force.aggregate_enrolments(brute_force.table(data_dir))
    enrolment_matrix = pd.crosstab(enrolments.userid, enrolments.courseid)
    co_enrolments = (
        enrolment_matrix.T @ enrolment_matrix * (1 - np.eye(enrolment_matrix.shape[1]))
    )
    has_edges = (co_enrolments >= 5).any()
    weights = co_enrolments.where(co_enrolments >= 5, 0).loc[has_edges, has_edges]
    num_nodes = len(weights)
    transitions = weights / weights.sum()
    exact = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions, np.full(num_nodes, 0.15 / num_nodes)
    )

    result = course_centrality(spark, data_dir).toPandas().sort_values("courseid")
    assert list(result.courseid) == list(weights.index)
    assert list(result.link_count) == list((weights > 0).sum())
    assert list(result.score) == pytest.approx(exact, rel=0.001)
    assert result.score.sum() == pytest.approx(1, abs=1e-12)


def test_clusters_are_compact_and_centroids_are_saved(spark, store, data_dir):
    events = weekly_profiles(data_dir)
    shares = events.div(events.sum(axis=1), axis=0)
    result = queries.study_pattern_clusters(spark, data_dir, store.root).toPandas()
    result = result.set_index("userid").sort_index()
    assert dict(result.total_events) == dict(events.sum(axis=1))
    assert set(result.cluster_id) == {0, 1, 2, 3}

    centroids = shares.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(shares.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_id]
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.97
    assert (result.distance**2).sum() <= 0.75 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()

    saved_profiles = (
        store.read(study_patterns.CLUSTER_PROFILES_TABLE)
        .orderBy("cluster_id")
        .collect()
    )
    assert saved_profiles[0].weeks == list(shares.columns)
    assert np.allclose([row.mean_shares for row in saved_profiles], centroids)


@pytest.mark.parametrize(
    ("patterns", "students"), [(1, 1), (1, 30), (2, 2), (3, 90), (4, 4)]
)
def test_few_distinct_patterns_each_get_a_cluster(spark, store, patterns, students):
    rows = [
        log(1, student, week, 9 if week == student % patterns else 1)
        for student in range(students)
        for week in range(24)
    ]
    clusters_df = study_patterns.cluster_study_patterns(store, make_log_df(spark, rows))
    assert {row[2:] for row in collect_rows(clusters_df)} == {
        (cluster_id, 0.0) for cluster_id in range(patterns)
    }


def test_clustering_supports_any_number_of_weeks(spark, store):
    rows = [log(1, week % 2, week - 5000, 1) for week in range(10_002)]
    clusters_df = study_patterns.cluster_study_patterns(store, make_log_df(spark, rows))
    assert sorted(row[1:] for row in collect_rows(clusters_df)) == [
        (5001, 0, 0.0),
        (5001, 1, 0.0),
    ]


@pytest.mark.parametrize("data", ["large_sample_dir", "odd_dir"])
def test_similar_students_approximate_exact_nearest_neighbours(spark, request, data):
    data_dir = request.getfixturevalue(data)
    events = weekly_profiles(data_dir)
    unit_vectors = events.to_numpy() / np.linalg.norm(events, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)

    result = queries.approx_similar_students(spark, data_dir).toPandas()
    result = result.sort_values(["userid", "place"])
    student_idx, peer_idx = (
        events.index.get_indexer(result[key]) for key in ("userid", "peer_userid")
    )
    assert list(result.place) == [1, 2, 3, 4, 5] * len(events)
    assert not result.duplicated(["userid", "peer_userid"]).any()
    assert result.groupby("userid").similarity.is_monotonic_decreasing.all()
    assert np.allclose(
        result.similarity, similarities[student_idx, peer_idx], rtol=0, atol=1e-9
    )
    fifth_best = np.sort(similarities, axis=1)[student_idx, -5]
    assert (result.similarity >= fifth_best - 0.02).mean() >= 0.98


def test_detects_scripted_and_shared_accounts(spark, sample_dir):
    rng = np.random.default_rng(1)

    # Synthetic accounts, each with one type of anomaly.
    def make_account(userid, num_courses, count_fn, identities=1):
        cohort = {"name_osno": "1", "name_formopril": "1", "leveled": "1"}
        return [
            log(
                course,
                userid,
                week,
                int(count_fn(course, week)),
                kurs=course % identities,
                **cohort,
            )
            for course in range(num_courses)
            for week in range(6, 26)
        ]

    def baseline_count(course, week):
        return rng.exponential(3 + 4 * (course % 5))

    anomalies = {
        "many_courses": make_account(1, 80, baseline_count),
        "several_identities": make_account(2, 8, baseline_count, identities=5),
        "high_volume": make_account(
            3, 7, lambda course, week: 60 * baseline_count(course, week)
        ),
        "burst": make_account(
            4,
            7,
            lambda c, week: 5000 if (c, week) == (0, 9) else baseline_count(c, week),
        ),
        "same_every_week": make_account(5, 7, lambda course, week: 2 + 4 * course),
        "same_in_every_course": make_account(
            6, 7, lambda course, week: ((course + week) % 4) ** 3
        ),
        "courses_rise_together": make_account(
            7, 7, lambda c, week: week % 2 * (9 + baseline_count(c, week))
        ),
    }
    anomalies_df = make_log_df(
        spark, [row for rows in anomalies.values() for row in rows]
    )
    scores = detect_unusual_accounts(
        read_logs(spark, sample_dir).union(anomalies_df)
    ).toPandas()
    scores = scores.sort_values("userid")
    assert list(scores.reason[: len(anomalies)]) == list(anomalies)
    assert scores.flagged[len(anomalies) :].mean() < 0.03


def test_accounts_labelled_as_misused_score_highest(spark, sample_dir):
    scores = detect_unusual_accounts(
        read_table(spark, sample_dir, REVIEWED_LOGS)
    ).toPandas()
    reviewed = scores.merge(brute_force.table(sample_dir, ACCOUNT_REVIEWS).dropna())
    scores_by_verdict = reviewed.groupby("verdict").score
    threshold = scores_by_verdict.get_group("ordinary").quantile(0.9)
    assert (scores_by_verdict.get_group("scripted") > threshold).mean() >= 0.8
    assert (scores_by_verdict.get_group("shared") > threshold).mean() >= 0.5


def test_predicted_verdicts_match_held_out_reviews(spark, store, sample_dir, odd_dir):
    verdicts = queries.classify_accounts(spark, sample_dir, store.root).toPandas()
    metrics = store.read("account_verdicts_quality").toPandas().set_index("verdict")
    assert len(metrics) == 3 and (metrics.recall >= 0.8).all()
    assert (verdicts.verdict == "ordinary").mean() >= 0.9

    edge_case_verdicts = account_verdicts.classify_accounts(
        store.current(), read_logs(spark, odd_dir)
    ).toPandas()
    assert sorted(edge_case_verdicts.userid) == sorted(
        brute_force.table(odd_dir).userid.dropna().unique()
    )
    assert (
        (edge_case_verdicts.scripted + edge_case_verdicts.shared)
        .between(0, 1 + 1e-9)
        .all()
    )


def test_classifier_defaults_to_ordinary_without_reviews(spark, store):
    account_verdicts.learn_verdicts(
        store, make_log_df(spark, []), make_df(spark, [], "userid long, verdict string")
    )
    verdicts_df = account_verdicts.classify_accounts(
        store.current(), make_log_df(spark, [log(1, 1)])
    )
    assert collect_rows(verdicts_df.select("userid", "verdict")) == [(1, "ordinary")]


def test_every_account_gets_a_finite_score(spark, odd_dir):
    scores = queries.detect_unusual_accounts(spark, odd_dir).toPandas()
    assert sorted(scores.userid) == sorted(
        brute_force.table(odd_dir).userid.dropna().unique()
    )
    assert np.isfinite(scores.score).all() and (scores.score >= 0).all()


@pytest.mark.parametrize(
    "query",
    [
        course_centrality,
        queries.course_difficulty,
        queries.study_pattern_clusters,
        queries.approx_similar_students,
        queries.detect_unusual_accounts,
    ],
)
def test_empty_log_returns_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
