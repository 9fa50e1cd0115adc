"""Predict an enrolment's final grade from its activity over the whole semester.

Courses differ in how much activity they require, so the course's mean activity is also a feature.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.codes import FAILING_GRADE, TOP_GRADE
from coursepulse.models import training
from coursepulse.models.features import (
    ActivityFeature,
    build_enrolment_features,
    define_period_features,
)
from coursepulse.operators.joins import Lookup
from coursepulse.schemas import COUNTERS, ENROLMENT_KEY
from coursepulse.sources.scratch import materialize
from coursepulse.sources.store import Store, Snapshot

MODEL_NAME = "final_grade"
FEATURES = (*define_period_features(13, 19, None), *map(ActivityFeature, COUNTERS))

_FEATURE_COLUMNS = [feature.name for feature in FEATURES]
_DEFAULT_GRADE = 4.0


def predict_final_grade(store: Store, logs: DataFrame) -> DataFrame:
    """Train and save a ridge regression, and return a ``predicted_grade`` for each enrolment.

    The held-out errors of the model and of a baseline that always predicts the median training
    grade are stored as ``final_grade_quality``.
    """
    examples = materialize(_build_examples(logs))
    estimator = LinearRegression(solver="normal", regParam=0.001)
    with store.commit() as commit:
        training.train(
            commit, MODEL_NAME, estimator, examples, len(FEATURES) + 1, [_DEFAULT_GRADE]
        )
        scored = _score(commit, examples)
        median = examples.filter(~F.col("held_out")).agg(F.median("grade")).scalar()
        errors = training.compute_mean_absolute_errors(
            scored, "grade", "predicted_grade", median
        )
        training.report_metrics(commit, MODEL_NAME, errors)
    return scored


def score_final_grade(saved: Snapshot, logs: DataFrame) -> DataFrame:
    """Return the saved model's ``predicted_grade`` for the enrolments in any log."""
    return _score(saved, _build_examples(logs)).select(
        *ENROLMENT_KEY, "predicted_grade"
    )


def _build_examples(logs: DataFrame) -> DataFrame:
    enrolment_features = materialize(build_enrolment_features(logs, FEATURES))
    # Exclude held-out students from the course averages too, to avoid data leakage.
    training_set = enrolment_features.filter(~training.is_held_out())
    mean_activity = F.avg(
        sum(F.col(feature.name) for feature in FEATURES if feature.counter == "s_all")
    )
    course_lookup = Lookup.of(
        training_set.groupBy("courseid").agg(mean_activity.alias("level")), ["courseid"]
    )
    course_activity = F.coalesce(
        "level", course_lookup.rows.agg(F.avg("level")).scalar(), F.lit(0.0)
    )
    return course_lookup.join(enrolment_features, "left").select(
        *ENROLMENT_KEY,
        "grade",
        training.is_held_out().alias("held_out"),
        training.feature_vector([*_FEATURE_COLUMNS, course_activity]).alias("features"),
        F.col("grade").alias("label"),
    )


def _score(saved: Snapshot, examples: DataFrame) -> DataFrame:
    predictions = training.load_model(
        saved, MODEL_NAME, LinearRegressionModel
    ).transform(examples)
    clamped = F.least(
        F.greatest("prediction", F.lit(int(FAILING_GRADE))), F.lit(int(TOP_GRADE))
    )
    predicted_grade = F.round(clamped).cast("int").alias("predicted_grade")
    return predictions.select(*ENROLMENT_KEY, "held_out", "grade", predicted_grade)
