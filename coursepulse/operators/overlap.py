"""Exact set-overlap join: find the pairs of sets with at least a given number of common members.

Generating pairs from each member's sets is linear in the input while members belong to few sets,
but quadratic for a *high-frequency* member that belongs to many. These members are handled by
prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). If two sets share t members, the least
frequent of those is not among the t - 1 most frequent of either set. Each set can therefore *defer*
its t - 1 most frequent members: they generate no candidate pairs, and are only checked against
candidates generated by other members. The remaining high-frequency memberships are paired in tiles
of bounded size, distributed across the cluster. If a minimum Jaccard index is also required, t
grows with the size of the set.

No member or qualifying pair is dropped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.operators.joins import Lookup
from coursepulse.sources.scratch import materialize

# A member of more sets than this is high-frequency. Also the average number of sets per tile.
TILE_SIZE = 64

# Caps the number of deferred members per set. Any further members are paired as usual.
_MAX_DEFERRED = 32

_PAIR_COLUMNS = ("set_a", "set_b", "size_a", "size_b")


def find_overlapping_sets(
    memberships_df: DataFrame,
    min_common: int,
    min_jaccard: float = 0.0,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the pairs ``set_a`` < ``set_b`` whose ``common`` and ``jaccard`` meet the thresholds.

    ``memberships_df`` is a materialized table of distinct, non-null (``set_id``, ``member``) rows.
    """
    frequencies_df = memberships_df.groupBy("member").agg(F.count("*").alias("width"))
    high_freq_members = Lookup.of(
        frequencies_df.filter(F.col("width") > tile_size), ["member"]
    )
    set_sizes = Lookup.of(
        memberships_df.groupBy("set_id").agg(F.count("*").alias("size")), ["set_id"]
    )

    if high_freq_members.count == 0:
        overlaps_df = _count_common_members(
            _generate_low_frequency_pairs(memberships_df)
        ).filter(F.col("common") >= min_common)
        overlaps_df = _join_set_attributes(overlaps_df, set_sizes)
    else:
        high_freq_df = set_sizes.join(
            high_freq_members.join(memberships_df), costly=True
        )
        required_overlap = F.greatest(
            F.lit(min_common), F.floor(min_jaccard * F.col("size"))
        )
        deferred_df = materialize(
            _most_frequent_members_per_set(high_freq_df, required_overlap - 1)
        )
        non_deferred_df = materialize(
            high_freq_df.join(deferred_df, ["set_id", "member"], "left_anti")
        )
        low_freq_df = high_freq_members.join(memberships_df, "left_anti")
        candidates_df = _count_common_members(
            _generate_low_frequency_pairs(low_freq_df).unionByName(
                _generate_tiled_pairs(non_deferred_df, tile_size)
            )
        )
        candidates_df = _join_set_attributes(
            candidates_df, _with_deferred_lists(set_sizes, deferred_df)
        )
        overlaps_df = _add_deferred_members(candidates_df, non_deferred_df, min_common)

    jaccard = F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))
    pairs_df = overlaps_df.select("set_a", "set_b", "common", jaccard.alias("jaccard"))
    return pairs_df.filter(F.col("jaccard") >= min_jaccard)


def explode_ordered_pairs(
    df: DataFrame, array_col: str, *extra_cols: str | Column
) -> DataFrame:
    """Explode a short, sorted array of distinct items into all pairs ``set_a`` < ``set_b``."""
    subsequent_items = F.slice(array_col, F.col("_index") + 2, F.size(array_col))
    exploded_df = df.select("*", F.posexplode(array_col).alias("_index", "set_a"))
    return exploded_df.select(
        "set_a", F.explode(subsequent_items).alias("set_b"), *extra_cols
    )


def _count_common_members(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("set_a", "set_b").agg(F.count("*").alias("common"))


def _generate_low_frequency_pairs(low_freq_df: DataFrame) -> DataFrame:
    member_sets_df = low_freq_df.groupBy("member").agg(
        F.sort_array(F.collect_list("set_id")).alias("sets")
    )
    return explode_ordered_pairs(member_sets_df, "sets")


def _most_frequent_members_per_set(high_freq_df: DataFrame, limit: Column) -> DataFrame:
    # Spark pushes a constant rank limit below the shuffle, so even a huge set shuffles few rows.
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("width"), "member")
    ranked_df = high_freq_df.withColumn("rank", F.row_number().over(frequency_window))
    is_within_limit = (F.col("rank") <= _MAX_DEFERRED) & (F.col("rank") <= limit)
    return ranked_df.filter(is_within_limit).select("set_id", "member")


def _with_deferred_lists(set_sizes: Lookup, deferred_df: DataFrame) -> Lookup:
    deferred_lists_df = deferred_df.groupBy("set_id").agg(
        F.collect_list("member").alias("deferred")
    )
    sets_df = set_sizes.rows.join(deferred_lists_df, "set_id", "left")
    return Lookup.of(
        sets_df.withColumn("deferred", F.coalesce("deferred", F.array())), ["set_id"]
    )


def _generate_tiled_pairs(high_freq_df: DataFrame, tile_size: int) -> DataFrame:
    """Hash each member's sets into tiles, then pair every tile with itself and each later one."""
    tiles_df = (
        high_freq_df.withColumn("tiles", F.ceil(F.col("width") / tile_size))
        .groupBy(
            "member",
            "tiles",
            F.pmod(F.xxhash64("set_id"), F.col("tiles")).alias("tile"),
        )
        .agg(F.collect_list("set_id").alias("sets"))
    )
    row_tiles_df = tiles_df.select(
        "member",
        F.col("tile").alias("row"),
        F.explode(F.sequence("tile", F.col("tiles") - 1)).alias("column"),
        F.col("sets").alias("row_sets"),
    )
    column_tiles_df = tiles_df.select(
        "member",
        F.explode(F.sequence(F.lit(0), "tile")).alias("row"),
        F.col("tile").alias("column"),
        F.col("sets").alias("column_sets"),
    )
    return (
        row_tiles_df.join(column_tiles_df.hint("merge"), ["member", "row", "column"])
        .withColumn("one", F.explode("row_sets"))
        .withColumn("other", F.explode("column_sets"))
        .filter((F.col("row") != F.col("column")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("set_a"),
            F.greatest("one", "other").alias("set_b"),
        )
    )


def _join_set_attributes(pairs_df: DataFrame, set_attributes: Lookup) -> DataFrame:
    """Join ``set_attributes`` to both sides of each pair, with the suffixes ``_a`` and ``_b``."""
    for side in ("a", "b"):
        new_names = {
            column: f"{column.removesuffix('_id')}_{side}"
            for column in set_attributes.rows.columns
        }
        pairs_df = set_attributes.renamed(**new_names).join(pairs_df, costly=True)
    return pairs_df


def _add_deferred_members(
    candidates_df: DataFrame, non_deferred_df: DataFrame, min_common: int
) -> DataFrame:
    """Add common members deferred by either set to the counts, and filter by ``min_common``."""
    upper_bound = F.col("common") + F.size(F.array_union("deferred_a", "deferred_b"))
    pruned_df = materialize(candidates_df.filter(upper_bound >= min_common))

    def match_deferred_members(side: str, other_side: str) -> DataFrame:
        members = F.array_except(f"deferred_{side}", f"deferred_{other_side}")
        probes_df = pruned_df.select(
            *_PAIR_COLUMNS,
            F.col(f"set_{other_side}").alias("set_id"),
            F.explode(members).alias("member"),
        )
        matched_df = probes_df.join(non_deferred_df, ["set_id", "member"], "left_semi")
        return matched_df.select(*_PAIR_COLUMNS, F.lit(1).alias("common"))

    common_deferred_count = F.size(F.array_intersect("deferred_a", "deferred_b"))
    return (
        pruned_df.select(
            *_PAIR_COLUMNS, (F.col("common") + common_deferred_count).alias("common")
        )
        .unionByName(match_deferred_members("a", "b"))
        .unionByName(match_deferred_members("b", "a"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("common").alias("common"))
        .filter(F.col("common") >= min_common)
    )
