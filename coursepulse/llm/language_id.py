"""Language identification based on the characteristic character n-grams of each language.

Each language has a Bloom filter of its n-grams. The filters are bit-sliced, so a single lookup
returns a bitmask of all languages that contain an n-gram. The predicted language is the one with
the most hits across a text's n-grams, after correcting for expected false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.bloom import SlicedBloomFilter, build_sliced_filter, popcounts
from coursepulse.llm.sampling import is_sampled
from coursepulse.llm.texts import (
    CAPITAL,
    MARK,
    character_classes,
    to_code_points,
    map_text,
    sanitized_text,
)
from coursepulse.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_NGRAM_LENGTHS = (2, 4, 6)
_CHARACTERS_PER_CHUNK = 32_768
_TEXTS_PER_BATCH = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Exclude an n-gram from a language if another language uses it at least this many times as often.
_RATE_RATIO = 3


@dataclass(frozen=True)
class LanguageModel:
    """The ``languages`` in descending order of frequency, and their Bloom filters in that order."""

    languages: list[str]
    filters: SlicedBloomFilter


@scratch_scope()
def train_language_model(
    examples: DataFrame,
    texts_per_language: int = 1_000,
    ngrams_per_language: int = 200_000,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows with a null ``lang``.

    Training uses at most ``texts_per_language`` distinct texts per language, sampled by hash. An
    n-gram is counted once per text and must account for at least ``1 / ngrams_per_language`` of
    its language's total, which caps each language at ``ngrams_per_language`` n-grams.
    """
    labelled = examples.select("lang", sanitized_text().alias("text")).filter(
        F.isnotnull("lang")
    )
    lang_counts = labelled.groupBy("lang").count().collect()
    lang_counts.sort(key=lambda row: (-row["count"], row.lang))
    if not lang_counts:
        return LanguageModel([], SlicedBloomFilter(np.zeros((1, 1), np.uint8)))
    languages = [row.lang for row in lang_counts]

    text_hash = F.xxhash64("text")
    lang_index = F.col("slice")
    sample = (
        labelled.withColumn(
            "slice", F.array_position(F.lit(languages), F.col("lang")) - 1
        )
        .filter(
            is_sampled(
                text_hash,
                texts_per_language,
                F.lit([row["count"] for row in lang_counts])[lang_index],
            )
        )
        .select("slice", "text")
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("slice").orderBy(text_hash))
        )
        .filter(F.col("place") <= texts_per_language)
        .repartition(text_hash)
    )
    char_classes = _broadcast_character_classes(examples)
    ngram_counts = materialize(
        sample.mapInArrow(
            lambda batches: _count_ngrams(batches, char_classes),
            "slice long, hash long, n long",
        )
        .groupBy("hash", "slice")
        .agg(F.sum("n").alias("n"))
    )
    totals = dict(ngram_counts.groupBy("slice").agg(F.sum("n")).collect())
    rate = (
        F.col("n")
        / F.lit([totals.get(i, 1) for i in range(len(languages))])[lang_index]
    )
    selected_ngrams = ngram_counts.withColumn(
        "top", F.max(rate).over(Window.partitionBy("hash"))
    ).filter((rate * ngrams_per_language >= 1) & (rate * _RATE_RATIO > F.col("top")))
    return LanguageModel(
        languages,
        build_sliced_filter(selected_ngrams, len(languages), ngrams_per_language),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the fraction of n-grams in the full text that match the predicted language,
    corrected for false positives. Ties go to the language with more training examples.

    There is one output row per input row, including duplicates and null ids; other columns are
    ignored. A text that is null or has no letters gets ``und`` with score 0, as does every text if
    the model was trained on no examples. Empty input returns no rows.
    """
    languages = model.languages
    char_classes = _broadcast_character_classes(docs)
    filter_table = docs.sparkSession.sparkContext.broadcast(model.filters.table)
    fp_rates = model.filters.false_positive_rates()[: len(languages)]

    def predict_language(text: str) -> tuple[str, float]:
        filters = SlicedBloomFilter(filter_table.value)
        hits = 0
        total = 0
        for hashes in _ngram_hashes(text, char_classes.value):
            hits = hits + popcounts(filters.masks(hashes))
            total = total + len(hashes)
        if not (total and languages):
            return UNDETERMINED, 0.0
        scores = np.maximum(hits[: len(languages)] / total - fp_rates, 0) / (
            1 - fp_rates
        )
        return languages[scores.argmax()], float(scores.max())

    prediction = map_text(predict_language, "struct<lang_pred: string, score: double>")
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], char_classes: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each language and n-gram."""
    for batch in batches:
        lang_indices = batch["slice"].to_numpy()
        for lang_index in np.unique(lang_indices):
            texts = batch["text"].filter(lang_indices == lang_index)
            for start in range(0, len(texts), _TEXTS_PER_BATCH):
                text_batch = texts.slice(start, _TEXTS_PER_BATCH).to_pylist()
                ngrams = np.concatenate(
                    [_distinct_ngrams(text, char_classes.value) for text in text_batch]
                )
                hashes, counts = np.unique(ngrams.view(np.int64), return_counts=True)
                columns = {
                    "slice": np.full(len(hashes), lang_index),
                    "hash": hashes,
                    "n": counts,
                }
                yield pa.record_batch(columns)


def _distinct_ngrams(text: str, char_classes: np.ndarray) -> np.ndarray:
    hashes = np.sort(
        np.concatenate([np.empty(0, np.uint64), *_ngram_hashes(text, char_classes)])
    )
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _ngram_hashes(text: str, char_classes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield n-gram hashes in chunks, after normalizing to lowercase words and single spaces."""
    code_points = to_code_points(f" {text.lower()} ")
    class_ids = char_classes.take(code_points)
    if class_ids.min() > CAPITAL:
        return
    in_word = class_ids <= MARK
    normalized = np.where(in_word, code_points, ord(" "))[
        in_word | np.append(True, in_word[:-1])
    ]

    for start in range(0, len(normalized), _CHARACTERS_PER_CHUNK):
        chunk = normalized[
            start : start + _CHARACTERS_PER_CHUNK + max(_NGRAM_LENGTHS)
        ].astype(np.uint64)
        rolling_hash = chunk * _HASH_MULTIPLIER
        ngrams = []
        for length in range(2, max(_NGRAM_LENGTHS) + 1):
            rolling_hash = (rolling_hash[:-1] + chunk[length - 1 :]) * _HASH_MULTIPLIER
            if length in _NGRAM_LENGTHS:
                ngrams.append(rolling_hash[:_CHARACTERS_PER_CHUNK])
        hashes = np.concatenate(ngrams)
        yield hashes ^ (hashes >> 29)


def _broadcast_character_classes(df: DataFrame) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(character_classes())
