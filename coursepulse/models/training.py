"""Shared helpers for the predictive models: holdout split, training, persistence and metrics.

The holdout split is by student, so a model is evaluated on students it has not seen in any course.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.predicates import all_not_null
from coursepulse.sources.store import Commit, Snapshot

HOLDOUT_MODULUS = 5

# Negligible next to real examples, but enough to keep the fit well defined when there are none.
_PRIOR_WEIGHT = 1e-6

logger = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return a predicate that matches the students held out from training for evaluation."""
    return F.col("userid") % HOLDOUT_MODULUS == 0


def feature_vector(features: Sequence[str | Column]) -> Column:
    """Assemble numeric columns into a Spark ML vector."""
    return array_to_vector(F.array(*features).cast("array<double>"))


def train(
    commit: Commit,
    name: str,
    estimator: Estimator,
    examples: DataFrame,
    num_features: int,
    prior_labels: Sequence[float],
) -> None:
    """Fit the estimator to the labelled ``examples`` that are not ``held_out``, and save the model.

    The examples need a ``features`` vector of size ``num_features`` and a ``label``. The
    ``prior_labels`` are added as low-weight pseudo-observations. They keep the fit well defined at
    the start of a semester, when there are no labels yet or only one class.
    """
    training_set = examples.filter(~F.col("held_out") & all_not_null("label")).select(
        "features", F.col("label").cast("double"), F.lit(1.0).alias("weight")
    )
    prior_examples = commit.spark.range(1, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), num_features)).alias("features"),
        F.explode(F.lit(list(prior_labels))).alias("label"),
        F.lit(_PRIOR_WEIGHT).alias("weight"),
    )
    model = estimator.fit(
        training_set.unionByName(prior_examples), {estimator.weightCol: "weight"}
    )
    model_dir = commit.new_part(f"{name}_model")
    model.save(f"{commit.root}/{model_dir}")
    commit.notes[f"model.{name}"] = model_dir


def load_model(snapshot: Snapshot, name: str, model_class: type[Model]) -> Model:
    """Load the model that ``train`` saved under ``name``."""
    return model_class.load(f"{snapshot.root}/{snapshot.notes[f'model.{name}']}")


def report_metrics(commit: Commit, name: str, metrics: DataFrame) -> None:
    """Write a small summary of held-out metrics to the table ``<name>_quality``, and log it."""
    stored_metrics = commit.replace(f"{name}_quality", metrics)
    logger.info(
        "Held-out quality of %s: %s",
        name,
        [row.asDict() for row in stored_metrics.collect()],
    )


def compute_mean_absolute_errors(
    scored: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute the mean absolute error of the model and of a baseline on the held-out rows."""
    return scored.filter(F.col("held_out") & all_not_null(label_col)).agg(
        F.count("*").alias("held_out_count"),
        F.avg(F.abs(F.col(prediction_col) - F.col(label_col))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(baseline - F.col(label_col))).alias("baseline_error"),
    )
