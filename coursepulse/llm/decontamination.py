"""Detect documents that contain benchmark test items, even if parts of an item are reordered.

Documents and items are joined on *seeds*, which are hashes of word n-grams. For candidate pairs
whose shared seeds could cover enough of the item, greedy string tiling finds the longest common
spans. The document is contaminated if these tiles cover enough of the item's words.

Tiles consist only of shared seeds, so tiling needs no other document content and the texts are
never shuffled. A Bloom filter drops seeds that occur in no item before the join.
"""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.bloom import build_bloom_filter, might_contain
from coursepulse.llm.keys import hash128, wrap_with_keys
from coursepulse.llm.string_tiling import greedy_string_tiling, window_hashes
from coursepulse.llm.texts import make_arrow_udf, map_text
from coursepulse.llm.words import build_character_role_table, split_words
from coursepulse.operators.joins import Lookup, get_broadcast_limit
from coursepulse.sources.scratch import ScratchTable, materialize

# A seed shared by more than this many items is treated as part of a question template.
_TEMPLATE_ITEM_THRESHOLD = 8

_SEEDS_SCHEMA = "array<struct<seed: long, word: int, start: int, end: int>>"
_TILES_SCHEMA = "array<struct<start: int, end: int, item_word: int, words: int>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching a document to an item. Matching ignores case and punctuation.

    Tiles of at least ``tile_words`` words must cover the fraction ``coverage`` of the item's words,
    and at least ``min_words`` words (all of them if the item is shorter). Items shorter than
    ``tile_words`` never match.
    """

    tile_words: int = 4
    coverage: float = 0.5
    min_words: int = 8


def detect_contamination(
    docs: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and its matched item count, ``n_items``.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by smallest id. For a clean document they are null, 0 and an empty array. See
    ``find_benchmark_matches``.

    The output has one row per input row, including duplicates and null ids; other input columns are
    ignored. Null and empty texts are clean, as is every document if the benchmark is empty. Texts
    are searched in full regardless of length. Empty input produces empty output.
    """
    sort_key = F.struct(-F.col("coverage"), "item_id")
    best_match = F.min_by(F.struct("item_id", "coverage", "tiles"), sort_key)
    match_summary_df = (
        find_benchmark_matches(docs, benchmark_df, config)
        .groupBy("digest")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return (
        Lookup.of(match_summary_df, ["digest"], weight=F.size("best.tiles"))
        .join(docs.select("doc_id", hash128("text").alias("digest")), "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "best.item_id",
            F.zeroifnull("best.coverage").alias("coverage"),
            F.coalesce("best.tiles", F.array()).alias("tiles"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag, preserving all input columns."""
    contaminated_df = (
        find_benchmark_matches(docs, benchmark_df, config).select("digest").distinct()
    )
    clean_df = Lookup.of(contaminated_df, ["digest"]).join(
        wrap_with_keys(docs, digest=hash128("text")), "left_anti"
    )
    return clean_df.select("row.*")


def find_benchmark_matches(
    docs: DataFrame, benchmark_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return one row per distinct text (keyed by ``digest``) and ``item_id`` that it contains.

    ``coverage`` is the fraction of the item's words covered by tiles. Each entry in ``tiles`` has
    ``start`` and ``end`` code point offsets in the document, its first word position in the item
    (``item_word``) and its length in ``words``. Items are deduplicated by text, keeping the
    smallest id.
    """
    char_roles = docs.sparkSession.sparkContext.broadcast(build_character_role_table())
    item_lookup = Lookup.of(
        _hash_benchmark_items(benchmark_df, config, char_roles),
        ["item"],
        weight=F.size("words"),
    )
    occurrences_df = materialize(
        _find_seed_occurrences(docs, item_lookup, config, char_roles)
    )
    shared_seeds_df = (
        item_lookup.join(
            _find_candidate_pairs(occurrences_df, item_lookup.rows, config), costly=True
        )
        .select("digest", "item", F.explode(F.array_distinct("seeds")).alias("seed"))
        .join(occurrences_df, ["digest", "seed"])
        .groupBy("digest", "item")
        .agg(F.collect_list(F.struct("seed", "places")).alias("shared"))
    )
    tiles_udf = make_arrow_udf(
        lambda words, shared_seeds: _compute_tiles(
            words, shared_seeds, config.tile_words
        ),
        _TILES_SCHEMA,
    )
    covered_words = F.aggregate("tiles.words", F.lit(0), lambda acc, x: acc + x)
    return (
        item_lookup.join(shared_seeds_df, costly=True)
        .withColumn("tiles", tiles_udf("words", "shared"))
        .filter(covered_words >= F.col("needed"))
        .select(
            "digest",
            "item_id",
            (covered_words / F.size("words")).alias("coverage"),
            "tiles",
        )
    )


def _hash_benchmark_items(
    benchmark_df: DataFrame, config: OverlapConfig, char_roles: Broadcast
) -> DataFrame:
    """Return each distinct ``item`` with its hashed ``words``, ``seeds`` and ``needed`` word count."""

    def compute_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
        word_hashes = split_words(text, char_roles.value).hashes
        return word_hashes.view(np.int64), window_hashes(
            word_hashes, config.tile_words
        ).view(np.int64)

    word_count = F.size("hashes.words")
    min_words = F.least(word_count, F.lit(config.min_words))
    required_words = F.greatest(F.ceil(word_count * config.coverage), min_words)
    return (
        benchmark_df.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn(
            "hashes",
            map_text(compute_hashes, "struct<words: array<long>, seeds: array<long>>"),
        )
        .filter(word_count >= config.tile_words)
        .select("item_id", "hashes.*", required_words.alias("needed"))
        .withColumn("item", F.monotonically_increasing_id())
    )


def _find_seed_occurrences(
    docs: DataFrame, item_lookup: Lookup, config: OverlapConfig, char_roles: Broadcast
) -> DataFrame:
    """Return the positions (``places``) per distinct text and ``seed`` that passes the Bloom filter."""
    item_seeds_df = item_lookup.rows.select(F.explode("seeds").alias("hash"))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        build_bloom_filter(item_seeds_df, item_lookup.count)
    )

    def extract_candidate_seeds(text: str) -> list[tuple[int, int, int, int]]:
        word_hashes, starts, ends = split_words(text, char_roles.value)
        seeds = window_hashes(word_hashes, config.tile_words)
        first_words = np.flatnonzero(might_contain(bloom_filter.value, seeds))
        if not len(first_words):
            return []
        last_words = first_words + config.tile_words - 1
        columns = (
            seeds[first_words].view(np.int64),
            first_words,
            starts[first_words],
            ends[last_words],
        )
        return list(zip(*(column.tolist() for column in columns)))

    return (
        docs.select(
            hash128("text").alias("digest"),
            map_text(extract_candidate_seeds, _SEEDS_SCHEMA).alias("seeds"),
        )
        .select("digest", F.inline("seeds"))
        .groupBy("digest", "seed")
        .agg(F.collect_set(F.struct("word", "start", "end")).alias("places"))
    )


def _find_candidate_pairs(
    occurrences_df: DataFrame, items_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the (text, item) pairs whose shared seeds cover enough words for a possible match."""
    seed_index = ScratchTable(_build_seed_index(items_df, config))
    return (
        _join_on_seeds(occurrences_df.select("digest", "seed"), seed_index)
        .groupBy("digest", "item", "needed")
        .agg(_count_covered_words(F.col("word"), config).alias("reached"))
        .filter(F.col("reached") >= F.col("needed"))
        .select("digest", "item")
    )


def _join_on_seeds(occurrences_df: DataFrame, seed_index: ScratchTable) -> DataFrame:
    """Join seed occurrences to the index on ``seed``.

    An index above the broadcast limit uses a salted shuffle join to handle skew. Each hot seed's
    occurrences are split into buckets of about that limit, and its index rows are replicated to
    every bucket.
    """
    broadcast_limit = get_broadcast_limit(occurrences_df.sparkSession)
    if seed_index.count <= broadcast_limit:
        return occurrences_df.join(F.broadcast(seed_index.rows), "seed")
    salt_counts_df = occurrences_df.groupBy("seed").agg(
        F.ceil(F.count("*") / broadcast_limit).alias("parts")
    )
    hot_seeds = Lookup.of(salt_counts_df.filter(F.col("parts") > 1), ["seed"])
    num_salts = F.coalesce("parts", F.lit(1))
    salt = F.pmod("digest.low", num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = (
        hot_seeds.join(occurrences_df, "left").withColumn("part", salt).drop("parts")
    )
    replicated_df = (
        hot_seeds.join(seed_index.rows, "left")
        .withColumn("part", all_salts)
        .drop("parts")
    )
    return salted_df.join(replicated_df, ["seed", "part"]).drop("part")


def _build_seed_index(items_df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Build an inverted index from seed to ``item``, first ``word`` and ``needed`` word count.

    A template too short to match on its own is excluded and assumed to match. This keeps a common
    phrase from producing a cross product of all the documents and items that contain it.
    """
    seeds_df = items_df.select(
        "item", "needed", F.posexplode("seeds").alias("word", "seed")
    )
    item_counts_df = seeds_df.groupBy("seed").agg(
        F.count_distinct("item").alias("items")
    )
    template_seeds = Lookup.of(
        item_counts_df.filter(F.col("items") > _TEMPLATE_ITEM_THRESHOLD), ["seed"]
    )
    in_template = F.isnotnull("items")
    exclude_template = F.col("template") < F.col("needed")
    return (
        template_seeds.join(seeds_df, "left")
        .groupBy("item", "needed")
        .agg(
            _count_covered_words(F.when(in_template, F.col("word")), config).alias(
                "template"
            ),
            F.collect_list(F.struct("seed", "word", "items")).alias("seeds"),
        )
        .select("item", "needed", "template", F.inline("seeds"))
        .filter(~(in_template & exclude_template))
        .withColumn(
            "needed",
            F.col("needed") - F.when(exclude_template, F.col("template")).otherwise(0),
        )
        .select("seed", "item", "word", "needed")
    )


def _count_covered_words(first_word: Column, config: OverlapConfig) -> Column:
    """Return an aggregate counting the word positions covered by seeds starting at ``first_word``."""
    spans = F.collect_set(F.sequence(first_word, first_word + config.tile_words - 1))
    return F.size(F.array_distinct(F.flatten(spans)))


def _compute_tiles(
    item_words: list[int], shared_seeds: list[dict], tile_words: int
) -> list[tuple]:
    """Tile an item against the document words reconstructed from ``shared_seeds``."""
    pattern = np.array(item_words, np.int64).view(np.uint64)
    seeds = window_hashes(pattern, tile_words).view(np.int64).tolist()
    item_pos_by_seed = {seed: pos for pos, seed in enumerate(seeds)}
    doc_words, starts, ends = {}, {}, {}
    for shared_seed in shared_seeds:
        ngram = pattern[item_pos_by_seed[shared_seed["seed"]] :][:tile_words].tolist()
        for occurrence in shared_seed["places"]:
            first_word = occurrence["word"]
            doc_words.update(enumerate(ngram, first_word))
            starts[first_word], ends[first_word + tile_words] = (
                occurrence["start"],
                occurrence["end"],
            )

    # Collapse each run of unmatched words into a single sentinel token that matches nothing.
    positions = sorted(doc_words.keys() | ends.keys())
    text = np.array([doc_words.get(pos, 0) for pos in positions], np.uint64)
    return sorted(
        (
            starts[positions[text_pos]],
            ends[positions[text_pos] + length],
            item_pos,
            length,
        )
        for item_pos, text_pos, length in greedy_string_tiling(
            pattern, text, tile_words
        )
    )
