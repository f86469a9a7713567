"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of word hashes."""

import heapq
from collections.abc import Iterator

import numpy as np

from quotemill.llm.text import GOLDEN_RATIO

INITIAL_SEARCH_LENGTH = 32

# Sentinels that overwrite marked words. They differ, so no match can include a marked word.
PATTERN_MARK = np.uint64(1)
TEXT_MARK = np.uint64(2)


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return common runs of at least ``min_match`` words, in any relative order, as (pattern start, text start, length).

    The longest match is marked first, and tiles never overlap. Ties are broken by the earliest position in the
    pattern, then in the text. Each pass only finds matches of at least the search length, which is halved until
    it reaches ``min_match``.
    """
    pattern, text, tiles = pattern.copy(), text.copy(), []
    search_len = max(INITIAL_SEARCH_LENGTH, min_match)
    while True:
        heap = sorted(
            (-length, p, t)
            for p, t, length in _find_maximal_matches(pattern, text, search_len)
        )
        while heap:
            neg_length, p_start, t_start = heapq.heappop(heap)
            pattern_span = pattern[p_start : p_start - neg_length]
            text_span = text[t_start : t_start - neg_length]
            if (is_match := pattern_span == text_span).all():
                pattern_span[:], text_span[:] = PATTERN_MARK, TEXT_MARK
                tiles.append((p_start, t_start, len(is_match)))
                continue
            # A longer tile overlaps this match. Requeue the unmarked parts.
            for start, end in (
                np.flatnonzero(np.diff(is_match, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if end - start >= search_len:
                    heapq.heappush(
                        heap, (start - end, p_start + start, t_start + start)
                    )
        if (
            search_len == min_match
            or np.count_nonzero(pattern != PATTERN_MARK) < min_match
        ):
            return sorted(tiles)
        search_len = max(search_len // 2, min_match)


def _find_maximal_matches(
    pattern: np.ndarray, text: np.ndarray, search_len: int
) -> Iterator[tuple[int, int, int]]:
    """Yield maximal runs of equal window hashes along each diagonal. The caller verifies the words before marking."""
    pattern_hashes = _rolling_hashes(pattern, search_len)
    text_hashes = _rolling_hashes(text, search_len)
    order = np.argsort(text_hashes, kind="stable")
    lower, upper = (
        np.searchsorted(text_hashes[order], pattern_hashes, side)
        for side in ("left", "right")
    )
    has_match = np.append(upper > lower, False)
    diagonals = starts = empty = np.empty(0, np.int64)
    for window in np.flatnonzero(has_match | np.roll(has_match, 1)).tolist():
        current_diagonals = (
            order[lower[window] : upper[window]] - window
            if has_match[window]
            else empty
        )
        if np.array_equal(current_diagonals, diagonals):
            continue
        is_active = np.isin(diagonals, current_diagonals)
        for start, diagonal in zip(
            starts[~is_active].tolist(), diagonals[~is_active].tolist()
        ):
            yield start, start + diagonal, window - start + search_len - 1
        current_starts = np.full(len(current_diagonals), window)
        current_starts[np.searchsorted(current_diagonals, diagonals[is_active])] = (
            starts[is_active]
        )
        diagonals = current_diagonals
        starts = current_starts


def _rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window, modulo 2**64, in time independent of the window size."""
    n_windows = len(words) - size + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    inverse = np.uint64(pow(int(GOLDEN_RATIO), -1, 2**64))
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        words * np.cumprod(np.full(len(words), GOLDEN_RATIO)), out=prefix_sums[1:]
    )
    return (prefix_sums[size:] - prefix_sums[:n_windows]) * np.cumprod(
        np.full(n_windows, inverse)
    )
