"""Suffix sorting and longest previous factors (LPF) for selected positions in a byte buffer."""

from __future__ import annotations

import numpy as np


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Return the sort order and the LCP array: each suffix's common prefix length with its predecessor, up to ``depth``.
    """
    prefixes = np.lib.stride_tricks.sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    return order, np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    )


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping."""
    prev = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active):
        active = active[positions[prev[active]] > positions[active]]
        min_lcp[active], prev[active] = (
            np.minimum(min_lcp[active], min_lcp[prev[active]]),
            prev[prev[active]],
        )
        active = active[min_lcp[active] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return, in suffix order, the length of each suffix's longest prefix that also starts at a smaller position.

    The longest match is with the previous or next smaller position in suffix order (Crochemore and Ilie,
    "Computing Longest Previous Factor in linear time and applications", 2008). Lengths below
    ``min_length`` are returned as 0. Negate ``positions`` to get the longest match at a later position.
    """
    prev_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    return np.maximum(prev_lcp, next_lcp[::-1])
