"""Skew-aware many-to-one joins against lookup tables that grow with the data."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.predicates import all_of
from coursepulse.sources.scratch import ScratchTable, materialize

# Maximum number of rows to broadcast. Lookup rows are narrow: a few numbers or one file path.
BROADCAST_ROWS_SETTING = "spark.coursepulse.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# Hot keys are detected by sampling. This is the expected sample count of a key at the threshold.
_SAMPLES_PER_HOT_KEY = 100

# 16 keys in four 64-bit words give a Bloom filter false positive rate below 1%.
_FILTER_WORDS = 4
_KEYS_PER_FILTER_ROW = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum row count of a computed table that a single task may receive in full."""
    return max(
        1, int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))
    )


class Lookup:
    """A table with at most one row per key, whose row count determines the join strategy.

    A lookup within the broadcast limit is broadcast. For a larger one, only the rows matching the
    left side's hot keys are broadcast, subject to the same limit. Left rows with hot keys then
    avoid the shuffle, and all other keys use a regular shuffle join.

    ``rows`` should be a plain scan; use ``Lookup.of`` to materialize computed rows first.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], count: int | None = None):
        self.rows = rows
        self.keys = list(keys)
        self.count = rows.count() if count is None else count
        self._limit = get_broadcast_limit(rows.sparkSession)

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], weight: Column | None = None
    ) -> "Lookup":
        """Create a lookup by materializing ``rows`` in the shared scratch directory.

        If rows contain arrays, pass their length as ``weight`` so the limit applies to elements.
        """
        scratch_table = ScratchTable(rows, weight)
        return cls(scratch_table.rows, keys, scratch_table.count)

    @property
    def is_small(self) -> bool:
        """Whether joins broadcast the whole lookup, and so avoid shuffling the left side."""
        return self.count <= self._limit

    def renamed(self, **new_names: str) -> "Lookup":
        """Return a copy of the lookup with columns renamed, given as ``old="new"``."""
        keys = [new_names.get(key, key) for key in self.keys]
        columns = [new_names.get(column, column) for column in self.rows.columns]
        return Lookup(self.rows.toDF(*columns), keys, self.count)

    def join(
        self, rows: DataFrame, how: str = "inner", costly: bool = False
    ) -> DataFrame:
        """Join ``rows``, as the left side, on the lookup's keys. Null keys never match.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Hot key handling reads
        ``rows`` up to three times; set ``costly`` to materialize them first in that case.
        """
        if self.is_small:
            joined_df = rows.join(F.broadcast(self.rows), self.keys, how)
        else:
            joined_df = self._join_hot_keys_apart(
                materialize(rows) if costly else rows, how
            )
        added_columns = [
            column for column in joined_df.columns if column not in rows.columns
        ]
        return joined_df.select(*rows.columns, *added_columns)

    def _join_hot_keys_apart(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys = HotKeys(rows, self.keys, self._limit)
        if not hot_keys.count:
            return rows.join(self.rows, self.keys, how)
        hot_lookup_df, _ = hot_keys.split(self.rows)
        hot_df, cold_df = hot_keys.split(rows)
        hot_joined_df = hot_df.join(F.broadcast(hot_lookup_df), self.keys, how)
        return hot_joined_df.unionByName(cold_df.join(self.rows, self.keys, how))


class SparseLookup(Lookup):
    """A lookup that matches only a few left-side rows, such as the corrections to a table.

    If it is too large to broadcast, a Bloom filter (``KeyFilter``) is broadcast instead, and only
    rows that pass it are joined. The rest avoid the shuffle, at the cost of rescanning ``rows``.
    """

    @cached_property
    def _filter(self) -> "KeyFilter":
        return KeyFilter(self.rows.select(*self.keys), self.count)

    def _join_hot_keys_apart(self, rows: DataFrame, how: str) -> DataFrame:
        candidates_df, unmatched_df = self._filter.split(rows)
        joined_df = super()._join_hot_keys_apart(candidates_df, how)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


class HotKeys:
    """The keys with more than ``threshold`` rows, estimated from a sample.

    They affect only the execution strategy, not the result, so an estimate is sufficient.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], threshold: int):
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        hot_key_table = ScratchTable(
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(*keys)
            .agg(F.count("*").alias("_sightings"))
            .filter(F.col("_sightings") > threshold * fraction)
            .orderBy(F.desc("_sightings"))
            .limit(get_broadcast_limit(rows.sparkSession))
            .select(*(F.col(key).alias(f"_hot_{key}") for key in keys))
        )
        self.count = hot_key_table.count
        self._rows = hot_key_table.rows
        self._is_hot = all_of(
            F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a hot key and the rest."""
        return _split_by_match(rows, self._rows, self._is_hot)


class KeyFilter:
    """A blocked Bloom filter over ``count`` rows of ``keys``, stored as a broadcastable table.

    Each key hashes to one row of the table and one bit in each of that row's words. There are no
    false negatives. The false positive rate is low, but rises once the table size is capped by the
    broadcast limit.
    """

    def __init__(self, keys: DataFrame, count: int):
        num_slots = min(
            count // _KEYS_PER_FILTER_ROW + 1, get_broadcast_limit(keys.sparkSession)
        )
        # Cast first, because equal numbers of different types hash differently.
        key_hash = F.xxhash64(
            *(F.col(key.name).try_cast(key.dataType) for key in keys.schema)
        )
        slot = F.shiftrightunsigned(key_hash, 6 * _FILTER_WORDS) % num_slots

        def bit_mask(word_index: int) -> Column:
            bit_index = (
                F.shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
            )
            return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

        masks = {
            f"_word_{word_index}": bit_mask(word_index)
            for word_index in range(_FILTER_WORDS)
        }
        words = (F.bit_or(mask).alias(word_col) for word_col, mask in masks.items())
        all_bits_set = all_of(
            F.col(word_col).bitwiseAND(mask) != 0 for word_col, mask in masks.items()
        )
        self._rows = materialize(keys.groupBy(slot.alias("_slot")).agg(*words))
        self._passes = (slot == F.col("_slot")) & all_bits_set

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        return _split_by_match(rows, self._rows, self._passes)


def _split_by_match(
    rows: DataFrame, lookup_df: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    lookup_df = F.broadcast(lookup_df)
    return rows.join(lookup_df, condition, "left_semi"), rows.join(
        lookup_df, condition, "left_anti"
    )
