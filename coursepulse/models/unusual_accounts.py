"""Anomaly detection for scripted or shared accounts, which can distort the activity reports.

Each misuse indicator is compared with the whole population using a robust z-score: the distance
above the median, in standard deviations estimated from the lower quartile. Misuse only increases
an indicator, so it has little effect on either statistic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.aggregates import partial_mean_aggregates, pooled_mean
from coursepulse.functions.predicates import all_not_null
from coursepulse.models.features import null_if_negative
from coursepulse.operators.joins import Lookup
from coursepulse.reports.funding import COHORT_COLUMNS
from coursepulse.schemas import COUNTERS, ENROLMENT_KEY, LOG_KEY
from coursepulse.sources.scratch import materialize

# The standard threshold for robust z-scores (Iglewicz and Hoaglin, 1993).
ANOMALY_THRESHOLD = 3.5

# The coefficient of variation is unreliable with fewer weeks or courses, or with very few events.
_MIN_OBSERVATIONS = 5
_MIN_WEEKLY_EVENTS = 1.0

# Indicators are log-scaled. A floor on their standard deviation stops small differences from
# producing large z-scores when nearly all accounts have similar values.
_MIN_SCALE = 0.25
_MIN_VARIATION = 0.05
_NORMAL_UPPER_QUARTILE = 0.6745

SHARE_COLUMNS = ("view_share", "quiz_share", "module_share", "submission_share")

# Two busy weeks match if their counts fall into the same log-scale bucket of this width.
_BUSY_EVENTS, _BAND_WIDTH = 10, 0.25

# Smoothing prior: this many uncorrelated pairs per account, so that small samples carry little weight.
_PRIOR_PAIRS = 100

# Cap on a week's events when computing activity shares, since a single burst is normal behaviour.
_MAX_MIX_EVENTS = 50


def compute_behaviour_features(logs: DataFrame) -> DataFrame:
    """Compute each account's activity statistics across courses and weeks.

    ``weekly_variation`` is the coefficient of variation of its weekly counts within a course, and
    ``course_variation`` is the coefficient of variation across its courses.
    ``identity_count`` is its number of distinct combinations of funding, form, level and year.
    """
    cohort = F.when(all_not_null(*COHORT_COLUMNS), F.struct(*COHORT_COLUMNS))
    course_stats = (
        logs.filter(all_not_null("userid"))
        .withColumn("s_all", null_if_negative("s_all"))
        .groupBy("userid", "courseid", *COHORT_COLUMNS)
        .agg(
            F.avg("s_all").alias("mean_events"),
            F.max("s_all").alias("peak_events"),
            _coefficient_of_variation(F.col("s_all")).alias("weekly_variation"),
            *partial_mean_aggregates("s_all"),
        )
    )
    return course_stats.groupBy("userid").agg(
        F.count_distinct("courseid").alias("course_count"),
        F.count_distinct(cohort).alias("identity_count"),
        pooled_mean("s_all").alias("mean_events"),
        F.max("peak_events").alias("peak_events"),
        F.avg("weekly_variation").alias("weekly_variation"),
        _coefficient_of_variation(F.col("mean_events")).alias("course_variation"),
    )


def compute_temporal_features(logs: DataFrame) -> DataFrame:
    """Compute each account's weekly cross-course similarity and activity shares (``SHARE_COLUMNS``).

    ``lockstep`` is the probability that two of its courses that are busy in the same week have
    nearly the same count. ``synchrony`` is the correlation between its courses' weekly activity,
    after removing the seasonality common to all accounts.
    """
    grouped_logs = logs.filter(all_not_null(*LOG_KEY) & (F.col("s_all") >= 0)).groupBy(
        *LOG_KEY
    )
    weekly = materialize(
        grouped_logs.agg(
            *(F.max(null_if_negative(name)).alias(name) for name in COUNTERS)
        )
    )
    log_events = F.log1p("s_all")
    seasonal_baseline = Lookup.of(
        weekly.groupBy("num_week").agg(F.avg(log_events).alias("usual")), ["num_week"]
    )
    deseasonalised = log_events - F.col("usual")
    capped_events = F.when(
        all_not_null(*COUNTERS), F.least("s_all", F.lit(_MAX_MIX_EVENTS))
    )
    weighted_shares = {
        share: capped_events
        * F.least(F.zeroifnull(F.try_divide(counter, "s_all")), F.lit(1))
        for share, counter in zip(SHARE_COLUMNS, COUNTERS[1:])
    }
    residual = deseasonalised - F.avg(deseasonalised).over(
        Window.partitionBy(*ENROLMENT_KEY)
    )
    bucket = F.when(
        F.col("s_all") >= _BUSY_EVENTS, F.floor(F.log("s_all") / _BAND_WIDTH)
    )
    enriched = seasonal_baseline.join(weekly).withColumns(
        weighted_shares | {"events": capped_events, "swing": residual, "band": bucket}
    )

    def sum_aggregates(*columns: str) -> list[Column]:
        return [
            F.sum(column).alias(column)
            for column in (*columns, "events", *SHARE_COLUMNS)
        ]

    busy_pairs = F.sum(F.col("busy") * (F.col("busy") - 1))
    weekly_stats = (
        enriched.groupBy("userid", "num_week", "band")
        .agg(
            F.count("*").alias("courses"),
            F.count("band").alias("busy"),
            F.sum(F.col("swing") ** 2).alias("squares"),
            *sum_aggregates("swing"),
        )
        .groupBy("userid", "num_week")
        .agg(
            busy_pairs.alias("alike"),
            *sum_aggregates("courses", "busy", "squares", "swing"),
        )
    )
    matching_pairs = F.sum("alike") + _PRIOR_PAIRS * _BAND_WIDTH / 2
    covariance_sum = F.sum(F.col("swing") ** 2 - F.col("squares"))
    variance_sum = F.sum(F.col("squares") * (F.col("courses") - 1)) + _PRIOR_PAIRS / 4
    return weekly_stats.groupBy("userid").agg(
        (matching_pairs / (busy_pairs + _PRIOR_PAIRS)).alias("lockstep"),
        (covariance_sum / variance_sum).alias("synchrony"),
        *(
            ((F.sum(share) + 10) / (F.sum("events") + 40)).alias(share)
            for share in SHARE_COLUMNS
        ),
    )


def build_account_profiles(logs: DataFrame) -> DataFrame:
    """Join each account's behaviour and temporal features, and materialize the result."""
    return materialize(
        compute_behaviour_features(logs).join(
            compute_temporal_features(logs), "userid", "left"
        )
    )


def misuse_indicators() -> dict[str, Column]:
    """Return log-scaled indicators over account profiles that increase with scripted or shared use."""
    return {
        "many_courses": F.log1p("course_count"),
        "several_identities": F.log(F.greatest("identity_count", F.lit(1))),
        "high_volume": F.log1p("mean_events"),
        "burst": F.log1p("peak_events") - F.log1p("mean_events"),
        "same_every_week": -F.log(F.col("weekly_variation") + _MIN_VARIATION),
        "same_in_every_course": -F.log(F.col("course_variation") + _MIN_VARIATION),
        "courses_in_lockstep": F.log("lockstep") - F.log1p(-F.col("lockstep")),
        "courses_rise_together": 2 * F.atanh("synchrony"),
        "skips_the_material": -2 * F.log(F.col("view_share") + F.col("module_share")),
    }


def detect_unusual_accounts(
    logs: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each account's anomaly ``score``, ``flagged`` status, ``reason`` and features.

    The score is the account's highest indicator z-score, or 0 if no indicator is above its median.
    A flag marks the account for review; it is not proof of misuse.
    """
    accounts = build_account_profiles(logs)
    indicators = misuse_indicators()
    quartile_aggregates = (
        F.percentile_approx(indicator, [0.25, 0.5]) for indicator in indicators.values()
    )
    scores = [
        F.struct(F.lit(0.0).alias("score"), F.lit(None).cast("string").alias("sign"))
    ]
    for (name, indicator), quartiles in zip(
        indicators.items(), accounts.agg(*quartile_aggregates).first()
    ):
        if quartiles:
            lower_quartile, median = quartiles
            scale = max((median - lower_quartile) / _NORMAL_UPPER_QUARTILE, _MIN_SCALE)
            z_score = (indicator - median) / scale
            scores.append(F.struct(z_score.alias("score"), F.lit(name).alias("sign")))

    flagged = F.col("strongest.score") >= threshold
    return accounts.withColumn("strongest", F.array_max(F.array(*scores))).select(
        "userid",
        "strongest.score",
        flagged.alias("flagged"),
        F.when(flagged, F.col("strongest.sign")).alias("reason"),
        *accounts.columns[1:],
    )


def _coefficient_of_variation(values: Column) -> Column:
    """Aggregate the coefficient of variation, or return null if there is too little data."""
    has_enough_data = (F.count(values) >= _MIN_OBSERVATIONS) & (
        F.avg(values) >= _MIN_WEEKLY_EVENTS
    )
    return F.when(has_enough_data, F.stddev_pop(values) / F.avg(values))
