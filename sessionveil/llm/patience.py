"""Patience diff: align two sequences on the items that are unique in both."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence


def find_common_blocks(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[range]:
    """Return the index ranges of ``new`` that align with a contiguous block of ``old``."""
    blocks: list[range] = []
    prev_match = None
    for old_idx, new_idx in _find_matches(old, new):
        if prev_match == (old_idx - 1, new_idx - 1):
            blocks[-1] = range(blocks[-1].start, new_idx + 1)
        else:
            blocks.append(range(new_idx, new_idx + 1))
        prev_match = old_idx, new_idx
    return blocks


def _find_matches(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Match the common prefix and suffix, anchor on unique items, then repeat between anchors."""
    matches = []
    gaps = [(range(len(old)), range(len(new)))]
    while gaps:
        old_range, new_range = gaps.pop()
        for endpoint, rest in ((0, slice(1, None)), (-1, slice(None, -1))):
            while (
                old_range
                and new_range
                and old[old_range[endpoint]] == new[new_range[endpoint]]
            ):
                matches.append((old_range[endpoint], new_range[endpoint]))
                old_range = old_range[rest]
                new_range = new_range[rest]
        if not old_range or not new_range:
            continue
        old_positions, new_positions = _unique_item_positions(
            old, old_range
        ), _unique_item_positions(new, new_range)
        anchors = _longest_increasing_subsequence(
            [
                (old_positions[item], new_positions[item])
                for item in new_positions
                if item in old_positions
            ]
        )
        if anchors:
            matches += anchors
            bounds = [
                (old_range.start - 1, new_range.start - 1),
                *anchors,
                (old_range.stop, new_range.stop),
            ]
            gaps += [
                (range(low[0] + 1, high[0]), range(low[1] + 1, high[1]))
                for low, high in zip(bounds, bounds[1:])
            ]
    return sorted(matches)


def _unique_item_positions(
    items: Sequence[Hashable], indices: range
) -> dict[Hashable, int]:
    counts = Counter(items[indices.start : indices.stop])
    return {items[idx]: idx for idx in indices if counts[items[idx]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing first elements, using patience sorting."""
    pile_tops: list[int] = []
    pile_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[0])
        pile_tops[pile : pile + 1] = [pair[0]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
