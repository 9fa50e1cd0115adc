"""Classify accounts as ordinary, scripted or shared, using staff reviews as labels.

``unusual_accounts`` is unsupervised and only flags an account as an outlier. This model learns
weights for the same indicators from the reviews, and predicts the type of misuse.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.models import training
from coursepulse.models.unusual_accounts import (
    SHARE_COLUMNS,
    build_account_profiles,
    misuse_indicators,
)
from coursepulse.sources.scratch import materialize, scratch_scope
from coursepulse.sources.store import Store, Snapshot

MODEL_NAME = "account_verdicts"
VERDICTS = ["ordinary", "scripted", "shared"]

# Class prior: with no reviews, "ordinary" is the most likely verdict.
_PRIOR_LABELS = [0.0, 0.0, 1.0, 2.0]


@scratch_scope()
def learn_verdicts(store: Store, reviewed_logs: DataFrame, reviews: DataFrame) -> None:
    """Train and save the model, using accounts that have both log rows and a recognised verdict.

    The recall for each verdict on held-out accounts is stored as
    ``account_verdicts_quality``.
    """
    label = F.array_position(F.lit(VERDICTS), F.col("verdict")) - 1
    labels_df = reviews.select("userid", "verdict", label.alias("label")).filter(
        "label >= 0"
    )
    examples_df = materialize(
        _build_account_features(reviewed_logs).join(labels_df, "userid")
    )
    estimator = LogisticRegression(family="multinomial", regParam=0.01, tol=1e-4)
    num_features = len(misuse_indicators()) + 2 * len(SHARE_COLUMNS)
    with store.commit() as commit:
        training.train(
            commit, MODEL_NAME, estimator, examples_df, num_features, _PRIOR_LABELS
        )
        holdout_by_verdict = _predict(commit, examples_df.filter("held_out")).groupBy(
            "verdict"
        )
        recall = F.avg((F.col("prediction") == F.col("label")).cast("int")).alias(
            "recall"
        )
        training.report_metrics(
            commit,
            MODEL_NAME,
            holdout_by_verdict.agg(F.count("*").alias("accounts"), recall),
        )


def classify_accounts(snapshot: Snapshot, logs: DataFrame) -> DataFrame:
    """Return each account's most likely ``verdict`` and the probabilities of both misuse classes.

    The probabilities reflect the population of reviewed accounts, so they overstate misuse across a
    full log. Use them to prioritise reviews; they are not proof of misuse.
    """
    probabilities = vector_to_array("probability")
    return _predict(snapshot, _build_account_features(logs)).select(
        "userid",
        F.lit(VERDICTS)[F.col("prediction").cast("int")].alias("verdict"),
        *(
            probabilities[VERDICTS.index(verdict)].alias(verdict)
            for verdict in VERDICTS[1:]
        ),
    )


def _build_account_features(logs: DataFrame) -> DataFrame:
    # Including each activity share and its logarithm lets the model detect both high and low extremes.
    features = [
        *misuse_indicators().values(),
        *SHARE_COLUMNS,
        *map(F.log, SHARE_COLUMNS),
    ]
    return build_account_profiles(logs).select(
        "userid",
        training.is_held_out().alias("held_out"),
        training.feature_vector([F.zeroifnull(feature) for feature in features]).alias(
            "features"
        ),
    )


def _predict(snapshot: Snapshot, features_df: DataFrame) -> DataFrame:
    return training.load_model(snapshot, MODEL_NAME, LogisticRegressionModel).transform(
        features_df
    )
