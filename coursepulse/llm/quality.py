"""A document quality classifier trained with positive-unlabelled (PU) learning.

Each text is described by language-independent statistics: character class ratios, word lengths and
repetition. The model is linear in how far each statistic lies above or below its mean over trusted
texts. ``pu_learning`` estimates the class prior (the fraction of the corpus that is good), and fits
the model by minimising the non-negative unbiased risk.
"""

import logging
import operator
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.pu_learning import (
    estimate_prior,
    fit_non_negative_pu,
    fit_pu_classifier,
)
from coursepulse.llm.sampling import hash_sample
from coursepulse.llm.texts import (
    CAPITAL,
    CHARACTER_CLASSES,
    DIGIT,
    STOP,
    SYMBOL,
    character_classes,
    to_code_points,
    map_text,
)
from coursepulse.operators.joins import Lookup
from coursepulse.sources.scratch import materialize, scratch_scope

MIN_SCORE = 0.7

# Smoothing terms added to the denominators of the character and word ratios, so that short texts
# do not get extreme values by chance.
_PADDING_CHARACTERS, _PADDING_WORDS = 100, 20
_NUM_STATISTICS = 10

# Added to each standard deviation as a lower bound on the scale used for standardisation.
_MIN_SCALE = 0.01

# Absolute z-scores up to this threshold map to zero, so the model cannot overfit to which of the
# typical texts happen to be trusted.
_INLIER_THRESHOLD = 1.5
_SCORE_BINS = 1000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityModel:
    """The means (``usual``) and scales (``spread``) of trusted texts, and the fitted ``weights``.

    ``prior`` is the estimated fraction of good texts in the corpus. Empty weights mean that training
    found no evidence of bad texts; such a model rejects only texts with no words.
    """

    prior: float = 1.0
    usual: tuple[float, ...] = ()
    spread: tuple[float, ...] = ()
    weights: tuple[float, ...] = ()

    def inputs(self, statistics: Column) -> Column:
        """Build the features: an intercept, and each z-score's log-scaled upper and lower excess."""

        def deviation_features(value: Column, index: Column) -> Column:
            z_score = (value - F.lit(list(self.usual))[index]) / F.lit(
                list(self.spread)
            )[index]
            excesses = (z_score - _INLIER_THRESHOLD, -z_score - _INLIER_THRESHOLD)
            return F.array(
                *(F.log1p(F.greatest(excess, F.lit(0))) for excess in excesses)
            )

        return F.array_prepend(
            F.flatten(F.transform(statistics, deviation_features)), 1.0
        )

    def score(self, statistics: Column) -> Column:
        """Return a quality score from 0 to 1, where higher means more likely to be good."""
        if not self.weights:
            return statistics.isNotNull().cast("double")
        terms = F.zip_with(
            self.inputs(statistics), F.lit(list(self.weights)), lambda x, w: x * w
        )
        margin = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return F.coalesce(0.5 + 0.5 * F.tanh(margin / 2), F.lit(0.0))


def text_statistics(spark: SparkSession) -> Column:
    """Return the statistics of the full ``text`` column, or null if it is null or has no words."""
    class_table = spark.sparkContext.broadcast(character_classes())
    return map_text(
        lambda text: _compute_statistics(text, class_table.value), "array<double>"
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Compute and materialise the ``doc_id`` and ``statistics`` of every row."""
    statistics = text_statistics(docs.sparkSession).alias("statistics")
    return materialize(docs.select("doc_id", statistics))


@scratch_scope()
def train_quality_model(
    measured: DataFrame, trusted_ids: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Train on the output of ``compute_document_statistics``, with trusted ids as the positives.

    The means and the prior are computed without sampling. The weights are fitted on hash samples of
    at most ``sample_rows`` trusted and as many unlabelled rows. Texts with no words are excluded,
    and trusted ids are deduplicated. With no trusted texts, the returned model has no weights.
    """
    is_trusted = F.isnotnull("trusted")
    labels_df = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    corpus_df = Lookup.of(labels_df, ["doc_id"]).join(
        measured.filter(F.isnotnull("statistics")), "left"
    )
    trusted_stats = [
        F.when(is_trusted, F.col("statistics")[i]) for i in range(_NUM_STATISTICS)
    ]
    num_rows, num_positives, means, scales = corpus_df.agg(
        F.count("*"),
        F.count_if(is_trusted),
        F.array(*(F.round(F.avg(stat), 6) for stat in trusted_stats)),
        F.array(
            *(F.round(F.stddev_pop(stat), 6) + _MIN_SCALE for stat in trusted_stats)
        ),
    ).first()
    if not num_positives:
        logger.warning(
            "There are no trusted texts to learn from, so none will be rejected"
        )
        return QualityModel()
    model = QualityModel(usual=tuple(means), spread=tuple(scales))

    def sample_features(df: DataFrame, row_count: int) -> np.ndarray:
        row_hash = F.xxhash64("doc_id", "statistics")
        sample_df = hash_sample(df, row_hash, sample_rows, row_count).select(
            model.inputs(F.col("statistics"))
        )
        flat_features = (
            sample_df.toArrow().column(0).combine_chunks().flatten().to_numpy()
        )
        return flat_features.reshape(-1, 1 + 2 * _NUM_STATISTICS)

    positives = sample_features(corpus_df.filter(is_trusted), num_positives)
    unlabelled = sample_features(corpus_df, num_rows)
    initial_weights = fit_pu_classifier(positives, unlabelled)
    initial_score = replace(model, weights=tuple(initial_weights.tolist())).score(
        F.col("statistics")
    )
    histogram_df = corpus_df.groupBy(F.floor(initial_score * _SCORE_BINS)).agg(
        F.count_if(is_trusted), F.count("*")
    )
    prior = estimate_prior(
        *np.array(sorted(histogram_df.collect(), reverse=True)).T[1:]
    )
    logger.info("Estimated share of good texts: %.3f", prior)

    # Rule of three: a fraction of bad texts this small is not significant, because the trusted
    # sample could have missed such texts by chance.
    if (1 - prior) * num_positives < 3:
        return QualityModel()
    weights = fit_non_negative_pu(positives, unlabelled, prior, initial_weights)
    return replace(model, prior=prior, weights=tuple(weights.tolist()))


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row from ``compute_document_statistics``.

    Returns one row per input row, including duplicates and null ids. The score depends only on the
    full, untruncated text, so identical texts score the same. Other columns are ignored. Null, empty
    and blank texts score 0. Empty input returns no rows.
    """
    return measured.select("doc_id", model.score(F.col("statistics")).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, with all columns unchanged."""
    return docs.filter(model.score(text_statistics(docs.sparkSession)) >= min_score)


def _compute_statistics(text: str, class_table: np.ndarray) -> list[float] | None:
    words = text.lower().split()
    if not words:
        return None
    class_counts = np.bincount(
        class_table.take(to_code_points(text)), minlength=len(CHARACTER_CLASSES)
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = text.split("\n")
    char_level_counts = (
        *class_counts[[CAPITAL, DIGIT, STOP, SYMBOL]].tolist(),
        sum(map(len, lines)) - sum(map(len, set(lines))),
    )
    word_level_counts = (
        np.count_nonzero(word_lengths == 1),
        np.count_nonzero(word_lengths > 20),
        sum(map(operator.eq, words, words[1:])),
        max(Counter(words).values()) - 1,
        len(lines) - 1,
    )
    return [
        count / (len(text) + _PADDING_CHARACTERS) for count in char_level_counts
    ] + [count / (len(words) + _PADDING_WORDS) for count in word_level_counts]
