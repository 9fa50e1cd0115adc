"""Mid-semester early warning model: predict and explain each enrolment's risk of failing.

The model is a logistic regression on early activity. It is additive in the log-odds, so a risk
decomposes exactly into contributions per activity type and period. The activity features are highly
collinear, so unconstrained coefficients could have misleading signs; they are constrained to be
non-positive so that more activity never raises the risk.
"""

from collections.abc import Iterator, Mapping
from statistics import fmean

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.codes import FAILING_GRADE
from coursepulse.functions.predicates import all_not_null
from coursepulse.models import training
from coursepulse.models.features import (
    ActivityFeature,
    build_enrolment_features,
    define_period_features,
)
from coursepulse.reports.enrolments import COUNTER_ALIASES
from coursepulse.schemas import ENROLMENT_KEY
from coursepulse.sources.scratch import materialize
from coursepulse.sources.store import Store, Snapshot

MODEL_NAME = "failure_risk"
LAST_EARLY_WEEK = 17
FEATURES = define_period_features(9, 13, LAST_EARLY_WEEK)

_FEATURE_COLUMNS = [feature.name for feature in FEATURES]
_BASELINE_LEVELS_TABLE = f"{MODEL_NAME}_typical_levels"


def predict_failing_enrolments(store: Store, logs: DataFrame) -> DataFrame:
    """Train and save the model, and return the ``risk`` of each enrolment with an early log row.

    The area under the ROC curve on held-out students is stored as ``failure_risk_quality``.
    """
    scored = _train_and_score(store, logs)
    return scored.select(*ENROLMENT_KEY, "held_out", "failed", "risk")


def score_failure_risk(saved: Snapshot, logs: DataFrame) -> DataFrame:
    """Predict ``risk`` with the saved model for the enrolments in any log, such as next year's."""
    model = training.load_model(saved, MODEL_NAME, LogisticRegressionModel)
    return _score(model, _build_early_features(logs)).select(*ENROLMENT_KEY, "risk")


def explain_failure_risk(store: Store, logs: DataFrame) -> DataFrame:
    """Break down each enrolment's risk by activity type and period, for tutors to review.

    Uses the store's saved model, training one first only if none exists.

    Each row compares the student's ``weekly_mean`` with the ``typical_weekly_mean`` of the training
    enrolments. ``contribution`` is what that difference adds to the log-odds of failing, and
    ``place`` ranks the contributions, with 1 raising the risk most. An enrolment's contributions
    sum to the log-odds of its risk minus those of a typical enrolment. A null ``first_week`` means
    the period has no lower bound.

    A period that was not ``observed`` has a null mean and place, and contributes 0. It is imputed
    from the observed periods, so its weight and baseline level are redistributed to them. An
    activity with no counts in any period gets one additional row spanning all periods.
    """
    if _BASELINE_LEVELS_TABLE not in store.current().tables:
        _train_and_score(store, logs)
    saved = store.current()
    model = training.load_model(saved, MODEL_NAME, LogisticRegressionModel)
    weights = model.coefficients.toArray().tolist()
    baselines = saved.read(_BASELINE_LEVELS_TABLE).first()
    terms = dict(zip(FEATURES, zip(weights, baselines)))
    factors = (
        factor
        for counter in COUNTER_ALIASES
        for factor in _build_risk_factors(
            {
                feature: term
                for feature, term in terms.items()
                if feature.counter == counter
            }
        )
    )
    ranked = F.posexplode(F.sort_array(F.array(*factors), asc=False)).alias(
        "index", "factor"
    )
    rank = F.when(all_not_null("factor.contribution"), F.col("index") + 1).alias(
        "place"
    )
    return (
        materialize(_score(model, _build_early_features(logs)))
        .select(*ENROLMENT_KEY, "risk", ranked)
        .select(*ENROLMENT_KEY, "risk", rank, "factor.*")
        .filter(
            all_not_null("place")
            | all_not_null("first_week")
            | (F.col("last_week") < LAST_EARLY_WEEK)
        )
        .fillna({"contribution": 0.0})
    )


def _build_risk_factors(
    terms: Mapping[ActivityFeature, tuple[float, float]],
) -> Iterator[Column]:
    """Yield the risk factor structs for one counter, given each period's weight and baseline."""
    is_observed = {
        period: F.col("observed")[FEATURES.index(period)] for period in terms
    }
    is_missing = {period: (~flag).cast("int") for period, flag in is_observed.items()}
    missing_weight = sum(
        is_missing[period] * weight for period, (weight, _) in terms.items()
    )
    missing_offset = sum(
        is_missing[period] * weight * baseline
        for period, (weight, baseline) in terms.items()
    )
    observed_count = F.nullif(len(terms) - sum(is_missing.values()), F.lit(0))

    def build_factor(
        feature: ActivityFeature, contribution: Column, actual: Column, typical: Column
    ) -> Column:
        return F.struct(
            contribution.alias("contribution"),
            F.lit(COUNTER_ALIASES[feature.counter]).alias("activity"),
            F.lit(feature.first_week).cast("int").alias("first_week"),
            F.lit(feature.last_week).alias("last_week"),
            actual.isNotNull().alias("observed"),
            F.expm1(actual).alias("weekly_mean"),
            F.expm1(typical).alias("typical_weekly_mean"),
        )

    for period, (weight, baseline) in terms.items():
        effective_weight = weight + missing_weight / observed_count
        offset = weight * baseline + missing_offset / observed_count
        actual = F.when(is_observed[period], F.col(period.name))
        typical = F.coalesce(
            F.when(is_observed[period], F.try_divide(offset, effective_weight)),
            F.lit(baseline),
        )
        yield build_factor(period, effective_weight * actual - offset, actual, typical)

    full_period = ActivityFeature(next(iter(terms)).counter, last_week=LAST_EARLY_WEEK)
    typical = F.lit(fmean(baseline for _, baseline in terms.values()))
    all_missing_contribution = F.when(observed_count.isNull(), -missing_offset)
    yield build_factor(
        full_period, all_missing_contribution, F.lit(None).cast("double"), typical
    )


def _build_early_features(logs: DataFrame) -> DataFrame:
    enrolment_features = build_enrolment_features(
        logs, FEATURES, F.min("num_week").alias("first_week")
    )
    return enrolment_features.filter(F.col("first_week") <= LAST_EARLY_WEEK).select(
        *ENROLMENT_KEY,
        training.is_held_out().alias("held_out"),
        (F.col("grade") == int(FAILING_GRADE)).alias("failed"),
        *_FEATURE_COLUMNS,
        "observed",
    )


def _train_and_score(store: Store, logs: DataFrame) -> DataFrame:
    early_features = materialize(_build_early_features(logs))
    examples = _with_feature_vector(early_features).withColumn("label", F.col("failed"))
    upper_bounds = Matrices.dense(1, len(FEATURES), [0.0] * len(FEATURES))
    estimator = LogisticRegression(
        family="binomial",
        regParam=0.01,
        tol=1e-5,
        upperBoundsOnCoefficients=upper_bounds,
    )
    with store.commit() as commit:
        training.train(
            commit,
            MODEL_NAME,
            estimator,
            examples,
            len(FEATURES),
            prior_labels=[0.0, 1.0],
        )
        model = training.load_model(commit, MODEL_NAME, LogisticRegressionModel)
        scored = _score(model, early_features)
        training.report_metrics(commit, MODEL_NAME, _evaluate_held_out(scored))
        training_set = early_features.filter(
            ~F.col("held_out") & all_not_null("failed")
        )
        baselines = (
            F.zeroifnull(F.avg(column)).alias(column) for column in _FEATURE_COLUMNS
        )
        commit.replace(_BASELINE_LEVELS_TABLE, training_set.agg(*baselines))
    return scored


def _with_feature_vector(early_features: DataFrame) -> DataFrame:
    return early_features.withColumn(
        "features", training.feature_vector(_FEATURE_COLUMNS)
    )


def _score(model: LogisticRegressionModel, early_features: DataFrame) -> DataFrame:
    predictions = model.transform(_with_feature_vector(early_features))
    return predictions.select(
        *early_features.columns, vector_to_array("probability")[1].alias("risk")
    )


def _evaluate_held_out(scored: DataFrame) -> DataFrame:
    holdout_set = scored.filter(F.col("held_out") & all_not_null("failed"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(
        holdout_set.withColumn("label", F.col("failed").cast("double"))
    )
    failed_count = F.count_if("failed")
    passed_count = F.count_if(~F.col("failed"))
    return holdout_set.agg(
        failed_count.alias("held_out_failed"),
        passed_count.alias("held_out_passed"),
        F.when((failed_count > 0) & (passed_count > 0), auc).alias("area_under_roc"),
    )
