"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class Tile(NamedTuple):
    """A contiguous run of tokens that occurs in both the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def window_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2**64, of each window of ``length`` uint64 tokens."""
    num_windows = max(0, len(tokens) - length + 1)
    return span_hashes(tokens, slice(num_windows), slice(length, None))


def span_hashes(
    tokens: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Return the Karp-Rabin hash of each half-open span ``[start, end)`` of unsigned tokens."""
    prefix_sums = _powers(_HASH_BASE, len(tokens) + 1)
    prefix_sums[1:] *= tokens
    prefix_sums.cumsum(out=prefix_sums)
    return (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        _HASH_BASE_INVERSE, len(tokens)
    )[starts]


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match, down to ``min_length`` tokens.

    Tiles never overlap and may occur in any order. Ties are broken by the earliest position in the
    pattern, then in the text. The search length starts high and is halved on each pass, so long
    matches are marked before their many shorter substrings are examined.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = max(min_length, min(len(pattern), len(text)))
    while True:
        match_heap = _find_maximal_matches(
            pattern, text, pattern_unmarked, text_unmarked, search_length
        )
        heapq.heapify(match_heap)
        while match_heap:
            neg_length, pattern_start, text_start = heapq.heappop(match_heap)
            pattern_span = slice(pattern_start, pattern_start - neg_length)
            text_span = slice(text_start, text_start - neg_length)
            unmarked = pattern_unmarked[pattern_span] & text_unmarked[text_span]
            if unmarked.all():
                tiles.append(Tile(pattern_start, text_start, -neg_length))
                pattern_unmarked[pattern_span] = text_unmarked[text_span] = False
                continue
            for start, end in _find_true_runs(unmarked):
                if end - start >= search_length:
                    heapq.heappush(
                        match_heap,
                        (start - end, pattern_start + start, text_start + start),
                    )
        if search_length == min_length:
            return tiles
        search_length = max(min_length, search_length // 2)


def _find_maximal_matches(
    pattern, text, pattern_unmarked, text_unmarked, search_length
) -> list[tuple[int, int, int]]:
    """Return ``(-length, pattern_start, text_start)`` per unmarked match of ``search_length`` or more."""
    pattern_index = defaultdict(lambda: defaultdict(list))
    for window_hash, prev_token, pattern_start in _iter_unmarked_windows(
        pattern, pattern_unmarked, search_length
    ):
        pattern_index[window_hash][prev_token].append(pattern_start)

    matches = []
    for window_hash, prev_token, text_start in _iter_unmarked_windows(
        text, text_unmarked, search_length
    ):
        for pattern_prev_token, pattern_starts in pattern_index.get(
            window_hash, {}
        ).items():
            if prev_token is not None and prev_token == pattern_prev_token:
                continue  # Not maximal: this match was already found starting one token earlier.
            for pattern_start in pattern_starts:
                max_length = min(
                    len(pattern) - pattern_start,
                    len(text) - text_start,
                    2 * search_length + 1,
                )
                pattern_span = slice(pattern_start, pattern_start + max_length)
                text_span = slice(text_start, text_start + max_length)
                is_match = (
                    (pattern[pattern_span] == text[text_span])
                    & pattern_unmarked[pattern_span]
                    & text_unmarked[text_span]
                )
                length = max_length if is_match.all() else int(is_match.argmin())
                if length >= search_length:
                    matches.append((-length, pattern_start, text_start))
    return matches


def _iter_unmarked_windows(tokens: np.ndarray, unmarked: np.ndarray, length: int):
    """Yield the hash, preceding unmarked token (or None) and start of each unmarked window."""
    for start, end in _find_true_runs(unmarked):
        if end - start >= length:
            hashes = window_hashes(tokens[start:end], length).tolist()
            yield from zip(
                hashes, [None, *tokens[start:end].tolist()], range(start, end)
            )


def _find_true_runs(mask: np.ndarray) -> list[list[int]]:
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
