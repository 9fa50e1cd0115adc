"""Test that models beat simple baselines on held-out students without data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coursepulse.models import failure_risk, final_grade, forecast, queries
from coursepulse.models.features import build_enrolment_features
from coursepulse.schemas import COUNTERS
from coursepulse.sources.store import Store
from coursepulse.sources.tables import read_facts
from tests import brute_force
from tests.brute_force import ENROLMENT_KEY
from tests.building import log, make_log_df
from tests.comparing import collect_rows, collect_sorted_rows


def known_grades(logs):
    enrolments = brute_force.aggregate_enrolments(logs)
    return enrolments.assign(held_out=enrolments.userid % 5 == 0)


def known_failures(logs):
    early_activity = (
        logs[logs.num_week <= 17].groupby(ENROLMENT_KEY, as_index=False).s_all.mean()
    )
    enrolments = known_grades(logs).merge(
        early_activity.fillna(0).rename(columns={"s_all": "early_mean"})
    )
    return enrolments.assign(failed=enrolments.grade == 2)


def known_weeks(logs):
    valid_logs = logs[logs.s_all >= 0].astype({"num_week": "Int64"})
    weeks = valid_logs.groupby([*ENROLMENT_KEY, "num_week"], as_index=False).agg(
        events=("s_all", "max")
    )
    next_weeks = weeks.assign(num_week=weeks.num_week - 1).rename(
        columns={"events": "next_events"}
    )
    return weeks.merge(next_weeks, how="left").assign(held_out=weeks.userid % 5 == 0)


# (query, reference function for all but the last column, bounds of the prediction in that column)
PREDICTION_CASES = [
    (queries.predict_failing_enrolments, known_failures, (0, 1)),
    (queries.predict_final_grade, known_grades, (2, 5)),
    (queries.forecast_next_week_activity, known_weeks, (0, 1e300)),
]


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    ranks = scores.rank()[is_positive]
    num_positives = is_positive.sum()
    return (
        (ranks.sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~is_positive).sum()
    )


def scramble_columns(logs, condition, columns):
    """Replace the given columns with deterministic noise in rows matching the condition."""
    noise = F.pmod(F.xxhash64("courseid", "userid"), F.lit(4)) + 2
    return logs.withColumns(
        {
            column: F.when(
                condition, noise.cast(logs.schema[column].dataType)
            ).otherwise(F.col(column))
            for column in columns
        }
    )


def assert_close(actual_df, expected_df):
    assert np.array(collect_sorted_rows(actual_df)) == pytest.approx(
        np.array(collect_sorted_rows(expected_df)), abs=1e-7
    )


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "known", "bounds"), PREDICTION_CASES)
def test_every_row_has_prediction_within_bounds(
    spark, request, data, query, known, bounds
):
    data_dir = request.getfixturevalue(data)
    result_df = query(spark, data_dir)
    rows = collect_sorted_rows(result_df)
    expected = known(brute_force.table(data_dir))[result_df.columns[:-1]]
    assert [row[:-1] for row in rows] == brute_force.to_tuples(expected)
    assert all(bounds[0] <= row[-1] <= bounds[1] for row in rows)


def test_failure_risk_auc_beats_early_activity_baseline(spark, store, large_sample_dir):
    risks = queries.predict_failing_enrolments(
        spark, large_sample_dir, store.root
    ).toPandas()
    ground_truth = known_failures(brute_force.table(large_sample_dir))[
        [*ENROLMENT_KEY, "grade", "early_mean"]
    ]
    holdout = risks.merge(ground_truth).query("held_out").dropna()
    auc = area_under_roc(holdout.risk, holdout.grade == 2)
    assert auc > area_under_roc(-holdout.early_mean, holdout.grade == 2)
    assert holdout.risk.mean() == pytest.approx((holdout.grade == 2).mean(), abs=0.02)
    reported_metrics = store.read("failure_risk_quality").first()
    assert reported_metrics.area_under_roc == pytest.approx(auc, abs=0.001)


def test_predicted_grades_beat_median_baseline(spark, store, sample_dir):
    predictions = (
        queries.predict_final_grade(spark, sample_dir, store.root).toPandas().dropna()
    )
    holdout = predictions[predictions.held_out]
    mae = (holdout.predicted_grade - holdout.grade).abs().mean()
    baseline_mae = (
        (predictions[~predictions.held_out].grade.median() - holdout.grade).abs().mean()
    )
    assert mae <= 0.85 * baseline_mae
    reported_metrics = tuple(store.read("final_grade_quality").first())
    assert reported_metrics == pytest.approx((len(holdout), mae, baseline_mae))


def test_forecast_beats_persistence_baseline(spark, store, sample_dir):
    forecasts = queries.forecast_next_week_activity(
        spark, sample_dir, store.root
    ).toPandas()
    holdout = forecasts[forecasts.held_out].dropna()
    mae = (holdout.forecast - holdout.next_events).abs().mean()
    baseline_mae = (holdout.events - holdout.next_events).abs().mean()
    assert mae <= 0.9 * baseline_mae
    reported_metrics = tuple(store.read("next_week_activity_quality").first())
    assert reported_metrics == pytest.approx((len(holdout), mae, baseline_mae))


@pytest.mark.parametrize(
    ("train", "score"),
    [
        (failure_risk.predict_failing_enrolments, failure_risk.score_failure_risk),
        (final_grade.predict_final_grade, final_grade.score_final_grade),
        (forecast.forecast_next_week_activity, forecast.score_next_week_activity),
    ],
)
def test_holdout_data_does_not_leak_into_saved_model(
    spark, store, sample_dir, train, score
):
    logs = read_facts(spark, sample_dir)
    predictions_df = train(Store(spark), logs)
    train(
        store,
        scramble_columns(logs, F.col("userid") % 5 == 0, ["namer_level", *COUNTERS]),
    )

    # Scoring must not depend on grades or real user IDs.
    negated_user_id = {"userid": -F.col("userid")}
    anonymised_df = scramble_columns(logs, F.lit(True), ["namer_level"]).withColumns(
        negated_user_id
    )
    rescored_df = score(Store(spark, store.root).current(), anonymised_df).withColumns(
        negated_user_id
    )
    assert_close(rescored_df, predictions_df.select(rescored_df.columns))


def test_risk_and_forecast_do_not_use_future_data(spark, store, sample_dir):
    logs = read_facts(spark, sample_dir)
    scrambled_future_df = scramble_columns(logs, F.col("num_week") > 17, COUNTERS)
    risks_df = failure_risk.predict_failing_enrolments(store, logs).drop(
        "held_out", "failed"
    )
    assert_close(
        failure_risk.score_failure_risk(store.current(), scrambled_future_df), risks_df
    )

    early_forecasts_df = forecast.forecast_next_week_activity(store, logs).where(
        "num_week <= 17"
    )
    rescored_df = forecast.score_next_week_activity(
        store.current(), scrambled_future_df
    )
    assert_close(
        rescored_df.where("num_week <= 17"),
        early_forecasts_df.select(rescored_df.columns),
    )


@pytest.mark.parametrize(
    ("grade", "low", "high"), [("2", 0.9, 1), ("5", 0, 0.1), (None, 0.5, 0.5)]
)
def test_risk_is_defined_with_single_class_or_no_labels(spark, store, grade, low, high):
    logs = make_log_df(
        spark, [log(1, id_, 6, id_, namer_level=grade) for id_ in range(1, 8)]
    )
    risks = collect_rows(
        failure_risk.predict_failing_enrolments(store, logs).select("risk")
    )
    assert len(risks) == 7 and all(low <= risk <= high for (risk,) in risks)


def test_feature_contributions_sum_to_log_odds_relative_to_baseline(
    spark, sample_dir, empty_dir
):
    factors = (
        queries.explain_failure_risk(spark, sample_dir).toPandas().sort_values("place")
    )
    assert factors.groupby(ENROLMENT_KEY).size().min() == len(failure_risk.FEATURES)
    assert (factors.observed == factors.weekly_mean.notna()).all()
    unranked = factors[factors.place.isna()]
    assert not unranked.observed.any() and not unranked.contribution.any()
    by_enrolment = factors.dropna(subset="place").groupby(ENROLMENT_KEY)
    assert (by_enrolment.cumcount() + 1 == factors.place.dropna()).all()
    assert by_enrolment.contribution.is_monotonic_decreasing.all()

    risk = by_enrolment.risk.first()
    baseline_log_odds = np.log(risk / (1 - risk)) - by_enrolment.contribution.sum()
    assert np.ptp(baseline_log_odds) < 1e-9

    risk_drivers = factors.query("contribution > 0 and observed")
    assert (
        len(risk_drivers)
        and (risk_drivers.weekly_mean < risk_drivers.typical_weekly_mean).all()
    )
    assert queries.explain_failure_risk(spark, empty_dir).isEmpty()


def test_late_starter_explanation_uses_saved_model_without_imputing_weeks(
    spark, store, sample_dir
):
    queries.predict_failing_enrolments(spark, sample_dir, store.root)
    snapshot = store.current()
    logs = make_log_df(
        spark, [log(1, 1, 10 + n) | dict.fromkeys(COUNTERS, 0) for n in range(8)]
    )
    factors = failure_risk.explain_failure_risk(store, logs).toPandas()
    assert store.current().notes == snapshot.notes
    assert set(factors.risk) == {
        failure_risk.score_failure_risk(snapshot, logs).first().risk
    }

    unobserved = factors[factors.last_week == 9]
    assert len(unobserved) == len(COUNTERS) and not unobserved.contribution.any()
    assert unobserved[["weekly_mean", "place"]].isna().all(axis=None)


def test_features_cover_out_of_range_and_null_weeks(spark):
    logs = make_log_df(
        spark, [log(1, n, week, 9) for n, week in enumerate([-3, 0, 99, None])]
    )

    def count_active_students(features):
        return (
            build_enrolment_features(logs, features)
            .where(F.array_max("observed"))
            .count()
        )

    assert count_active_students(final_grade.FEATURES) == 4
    assert count_active_students(failure_risk.FEATURES) == 2
