"""Forecast an enrolment's event count one week ahead.

The base forecast is a moving average of the enrolment's last few weeks. A small ridge regression
per calendar week predicts the residual, which captures holidays and exam periods. The correction
shrinks towards zero for weeks with few examples, and is zero for weeks with none.

Counts are square-root transformed. This dampens outliers, and the squared prediction is close to
the median outcome, which keeps the absolute error low.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.predicates import all_not_null
from coursepulse.models import training
from coursepulse.schemas import ENROLMENT_KEY, LOG_KEY
from coursepulse.sources.scratch import materialize
from coursepulse.sources.store import Store, Snapshot

MODEL_NAME = "next_week_activity"
LAST_WEEK_OF_YEAR = 53
WEIGHTS_TABLE = f"{MODEL_NAME}_model"
RECENT_WEEKS = 3
RIDGE_PENALTY = 50.0

_TERMS = ("constant", "this_week", "recently", "so_far")
_WEIGHTS_SCHEMA = pa.schema(
    {"calendar_week": pa.int32(), "weights": pa.list_(pa.float64())}
)


def forecast_next_week_activity(store: Store, logs: DataFrame) -> DataFrame:
    """Train and save the model, and return a ``forecast`` for each enrolment and week.

    The held-out errors of the model and of a naive no-change baseline are stored as
    ``next_week_activity_quality``.
    """
    history = materialize(_build_weekly_history(logs))
    with store.commit() as commit:
        commit.replace(
            WEIGHTS_TABLE,
            _fit(history.filter(~F.col("held_out") & all_not_null("next_events"))),
        )
        scored = _score(commit, history)
        errors = training.compute_mean_absolute_errors(
            scored, "next_events", "forecast", F.col("events")
        )
        training.report_metrics(commit, MODEL_NAME, errors)
    return scored


def score_next_week_activity(saved: Snapshot, logs: DataFrame) -> DataFrame:
    """Return the saved model's ``forecast`` for each enrolment and week in any log."""
    return _score(saved, _build_weekly_history(logs)).select(*LOG_KEY, "forecast")


def _build_weekly_history(logs: DataFrame) -> DataFrame:
    """Return each week's maximum count, the next week's count, and backward-looking features."""
    valid_logs = logs.filter(all_not_null(*LOG_KEY) & (F.col("s_all") >= 0))
    weekly = valid_logs.groupBy(*LOG_KEY).agg(F.max("s_all").alias("events"))
    enrolment_window = Window.partitionBy(*ENROLMENT_KEY).orderBy("num_week")
    has_next_week = (
        F.lead("num_week").over(enrolment_window) == F.col("num_week").cast("long") + 1
    )
    return weekly.withColumn("this_week", F.sqrt("events")).withColumns(
        {
            "held_out": training.is_held_out(),
            "next_events": F.when(
                has_next_week, F.lead("events").over(enrolment_window)
            ),
            "constant": F.lit(1.0),
            "recently": F.avg("this_week").over(
                enrolment_window.rowsBetween(1 - RECENT_WEEKS, 0)
            ),
            "so_far": F.avg("this_week").over(enrolment_window),
        }
    )


def _calendar_week() -> Column:
    return F.pmod("num_week", F.lit(LAST_WEEK_OF_YEAR + 1))


def _fit(examples: DataFrame) -> DataFrame:
    """Fit the ``weights`` per ``calendar_week``, aggregating all normal equations in one pass."""
    residual = F.sqrt("next_events") - F.col("recently")

    def sum_cross_products(column: Column) -> Column:
        return F.array(*(F.sum(column * F.col(term)) for term in _TERMS))

    equations = examples.groupBy(_calendar_week()).agg(
        F.array(*(sum_cross_products(F.col(term)) for term in _TERMS)),
        sum_cross_products(residual),
    )
    ridge = RIDGE_PENALTY * np.eye(len(_TERMS))
    weights_by_week = {
        week: np.linalg.solve(np.array(gram_matrix) + ridge, rhs).tolist()
        for week, gram_matrix, rhs in equations.collect()
    }
    table = pa.table(
        [list(weights_by_week), list(weights_by_week.values())], schema=_WEIGHTS_SCHEMA
    )
    return examples.sparkSession.createDataFrame(table).coalesce(1)


def _score(saved: Snapshot, history: DataFrame) -> DataFrame:
    # Safe to broadcast: the table has at most one row per calendar week.
    weights = F.broadcast(saved.read(WEIGHTS_TABLE))
    correction = sum(
        F.get("weights", index) * F.col(term) for index, term in enumerate(_TERMS)
    )
    sqrt_forecast = F.greatest(F.col("recently") + F.zeroifnull(correction), F.lit(0.0))
    return history.join(
        weights, _calendar_week() == F.col("calendar_week"), "left"
    ).select(
        *LOG_KEY,
        "held_out",
        "events",
        "next_events",
        (sqrt_forecast * sqrt_forecast).alias("forecast"),
    )
