"""Vectorised word segmentation that returns a hash and a span for each word.

A word is a case-insensitive run of letters and digits. In scripts written without spaces, each
character is a word.
"""

from typing import NamedTuple

import numpy as np

from coursepulse.llm.string_tiling import span_hashes
from coursepulse.llm.texts import (
    CAPITAL,
    DIGIT,
    LETTER,
    character_classes,
    to_code_points,
)

_SEPARATES, _JOINS, _STANDS_ALONE = range(3)

# Inclusive code point ranges of the kana and Han scripts.
_UNSPACED_SCRIPT_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF))

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class WordSpans(NamedTuple):
    """The 64-bit hash of each word, with its start and end offsets in code points."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def build_character_role_table() -> np.ndarray:
    """Build the ``split_words`` lookup table, which maps every code point to its word-break role."""
    is_word_char = np.isin(character_classes(), (LETTER, CAPITAL, DIGIT))
    role_table = np.where(is_word_char, _JOINS, _SEPARATES).astype(np.uint8)
    for first, last in _UNSPACED_SCRIPT_RANGES:
        role_table[first : last + 1] = _STANDS_ALONE
    return role_table


def split_words(text: str, role_table: np.ndarray) -> WordSpans:
    """Return the hashes and spans of all words in the text, in order."""
    # The dotted capital I is the only letter that gets longer when lowercased, which would shift spans.
    code_points = to_code_points(f" {text} ".replace("İ", "I").lower())
    roles = role_table.take(code_points)
    prev_roles, next_roles = roles[:-1], roles[1:]
    boundaries = np.flatnonzero((prev_roles & next_roles) != _JOINS)
    starts = boundaries[next_roles[boundaries] != _SEPARATES]
    ends = boundaries[prev_roles[boundaries] != _SEPARATES]

    # Mix the bits. Otherwise the word hashes combine linearly in a seed (n-gram) hash, and n-grams
    # with letters swapped between words could collide.
    hashes = span_hashes(code_points[1:], starts, ends)
    hashes ^= hashes >> 32
    hashes *= _HASH_MULTIPLIER
    return WordSpans(hashes ^ (hashes >> 32), starts, ends)
