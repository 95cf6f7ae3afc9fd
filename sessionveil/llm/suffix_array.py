"""Build suffix arrays for a batch of short sequences using prefix doubling."""

from __future__ import annotations

import numpy as np

from sessionveil.llm.batches import group_start_mask


def suffix_array(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its longest common prefix (LCP) array.

    Each suffix has ``suffix_lengths[position]`` symbols. Different sequences must not share a symbol.
    Each doubling step sorts only the suffixes that are still tied; in prose, few are after two words.
    """
    size = len(symbols)
    order, tied = np.arange(size), np.arange(size)
    ranks = np.zeros(size, np.int64)
    rank_levels: list[np.ndarray] = []
    keys = symbols
    while len(tied):
        sort_indices = np.argsort(keys)
        suffixes = order[tied] = order[tied][sort_indices]
        is_group_start = group_start_mask(keys[sort_indices])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        width = 2 ** len(rank_levels)
        rank_levels.append(ranks.astype(np.int32))

        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        next_ranks = ranks[np.minimum(suffixes + width, size - 1)] + 1
        keys = ranks[suffixes] * (size + 1) + np.where(
            suffix_lengths[suffixes] > width, next_ranks, 0
        )
    return order, _compute_lcp_array(order, rank_levels, suffix_lengths)


def _compute_lcp_array(
    order: np.ndarray, rank_levels: list[np.ndarray], suffix_lengths: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths by binary lifting. Level ``k`` ranks the first ``2 ** k`` symbols."""
    left, right = order[:-1], order[1:]
    pairs, pairs_by_level = np.arange(len(left)), []
    for ranks in rank_levels:
        pairs = pairs[ranks[left[pairs]] == ranks[right[pairs]]]
        pairs_by_level.append(pairs)

    lcp = np.zeros(len(left), np.int64)
    for level in reversed(range(len(rank_levels))):
        pairs = pairs_by_level[level]
        ranks = rank_levels[level]
        pairs = pairs[
            lcp[pairs]
            < np.minimum(suffix_lengths[left[pairs]], suffix_lengths[right[pairs]])
        ]
        is_equal = ranks[left[pairs] + lcp[pairs]] == ranks[right[pairs] + lcp[pairs]]
        lcp[pairs[is_equal]] += 2**level
    return lcp


def maximal_repeats(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeats not contained in another repeat, ordered by start.

    The length of the longest repeat at a position is the depth of the innermost LCP interval around
    its suffix. That repeat is maximal unless it is a suffix of the one starting a symbol earlier.
    """
    order, lcp = suffix_array(symbols, suffix_lengths)
    depths = np.zeros(len(order), np.int64)
    depths[order[1:]] = lcp
    depths[order[:-1]] = np.maximum(depths[order[:-1]], lcp)
    starts = np.flatnonzero((depths > 0) & (depths >= np.append(0, depths[:-1])))
    return starts, depths[starts]
