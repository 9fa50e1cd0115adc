"""Query entry points that fit each model to the logs in a data directory.

Queries that save a model take a ``target`` store. If it is omitted, they use a new store in the
shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from coursepulse.models import (
    account_verdicts,
    failure_risk,
    final_grade,
    forecast,
    grade_effects,
    study_patterns,
    unusual_accounts,
)
from coursepulse.sources.store import Store
from coursepulse.sources.tables import (
    ACCOUNT_REVIEWS,
    REVIEWED_LOGS,
    read_facts,
    read_table,
)


def predict_failing_enrolments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each enrolment's risk of failing as of mid-semester."""
    store = Store(spark, target)
    logs = read_facts(spark, data_dir)
    return failure_risk.predict_failing_enrolments(store, logs)


def explain_failure_risk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the factors that raise or lower each enrolment's risk of failing."""
    return failure_risk.explain_failure_risk(
        Store(spark, target), read_facts(spark, data_dir)
    )


def predict_final_grade(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each enrolment's final grade from its activity."""
    return final_grade.predict_final_grade(
        Store(spark, target), read_facts(spark, data_dir)
    )


def forecast_next_week_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Forecast each enrolment's event count for the following week."""
    return forecast.forecast_next_week_activity(
        Store(spark, target), read_facts(spark, data_dir)
    )


def grade_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each activity type on the grade, controlling for the others."""
    return grade_effects.fit_grade_regression(read_facts(spark, data_dir))


def course_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the grade that an average student would get in each course."""
    return grade_effects.estimate_course_difficulty(read_facts(spark, data_dir))


def study_pattern_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster students into four segments by weekly activity profile."""
    return study_patterns.cluster_study_patterns(
        Store(spark, target), read_facts(spark, data_dir)
    )


def approx_similar_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each student's five approximate nearest neighbours by weekly activity profile."""
    return study_patterns.find_approx_similar_students(read_facts(spark, data_dir))


def detect_unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for signs of scripted or shared use."""
    return unusual_accounts.detect_unusual_accounts(read_facts(spark, data_dir))


def classify_accounts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a classifier on staff reviews and predict the verdict for each account."""
    reviewed_logs, reviews = (
        read_table(spark, data_dir, table) for table in (REVIEWED_LOGS, ACCOUNT_REVIEWS)
    )
    store = Store(spark, target)
    account_verdicts.learn_verdicts(store, reviewed_logs, reviews)
    return account_verdicts.classify_accounts(
        store.current(), read_facts(spark, data_dir)
    )
