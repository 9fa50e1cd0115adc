"""Bit-sliced Bloom filters, which interleave several filters so that one lookup probes them all."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum table size. Once it is reached, additional members raise the false-positive rate instead.
MAX_TABLE_BYTES = 32 * 1024**2

_NUM_HASHES = 3
_SLOTS_PER_MEMBER = 24
_MIN_SLOTS = 2**19

# A single set is partitioned across the eight filters of a byte by the top three bits of each hash.
_SET_SLICES, _SET_SHIFT = 8, 61


@dataclass(frozen=True)
class SlicedBloomFilter:
    """Bloom filters sharing a ``table`` with one row of bytes per slot. Filter ``i`` uses bit ``i``."""

    table: np.ndarray

    def masks(self, hashes: np.ndarray) -> np.ndarray:
        """Return one bitmask row per 64-bit hash, marking the filters that may contain it."""
        slot_mask = np.uint32(len(self.table) - 1)
        slot = hashes.astype(np.uint32)
        step = (hashes >> 32).astype(np.uint32) | 1
        masks = self.table.take(slot & slot_mask, axis=0)
        for _ in range(1, _NUM_HASHES):
            slot += step
            masks &= self.table.take(slot & slot_mask, axis=0)
        return masks

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false-positive rate of each filter."""
        return (popcounts(self.table) / len(self.table)) ** _NUM_HASHES


def build_sliced_filter(
    members_df: DataFrame, num_slices: int, largest_slice: int
) -> SlicedBloomFilter:
    """Build filters with each ``hash`` in its ``slice``. Only the bit table is collected to the driver."""
    bytes_per_slot = max(1, -(-num_slices // 8))
    target_slots = max(_MIN_SLOTS, largest_slice * _SLOTS_PER_MEMBER)
    num_slots = 2 ** (
        min(target_slots, MAX_TABLE_BYTES // bytes_per_slot).bit_length() - 1
    )

    first_slot = F.pmod("hash", F.lit(num_slots))
    step = F.shiftrightunsigned("hash", 32).bitwiseOR(1)
    probe_slots = (
        (first_slot + probe * step) % num_slots for probe in range(_NUM_HASHES)
    )
    bit_positions = F.array(
        *(slot * bytes_per_slot * 8 + F.col("slice") for slot in probe_slots)
    )
    nonzero_words = (
        members_df.select(F.explode(bit_positions).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_slots * bytes_per_slot // 8, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return SlicedBloomFilter(words.view(np.uint8).reshape(num_slots, bytes_per_slot))


def build_bloom_filter(members_df: DataFrame, count: int) -> np.ndarray:
    """Build the bit table for a single set of ``count`` members from their ``hash`` column."""
    sliced_df = members_df.withColumn("slice", F.shiftrightunsigned("hash", _SET_SHIFT))
    return build_sliced_filter(sliced_df, _SET_SLICES, count).table


def might_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test hashes against a ``build_bloom_filter`` table, with rare false positives and no false negatives."""
    masks = SlicedBloomFilter(table).masks(hashes).ravel()
    return ((masks >> (hashes >> _SET_SHIFT)) & 1).astype(bool)


_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def popcounts(masks: np.ndarray) -> np.ndarray:
    """Count, for each filter, the masks in which its bit is set."""
    return np.concatenate(
        [
            np.bincount(byte_column, minlength=256) @ _BYTE_TO_BITS
            for byte_column in masks.T
        ]
    )
