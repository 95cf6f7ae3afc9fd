"""Vectorised word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from sessionveil.llm.batches import (
    to_bytes_list,
    binary_array,
    buffers,
    hash_values,
    sizes_to_offsets,
)

# Odd multipliers with well-distributed bits: 2^64 over the golden ratio, and a SplitMix64 constant.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


class Words:
    """Flattened words of a batch of texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into ``data``. Identical words have the same ``ids``,
    which are local to this batch, and the same ``hashes``, which are stable across batches.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = buffers(texts)
        in_word = ~is_space(self.data)
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~in_word[:-1]
        text_starts = self.offsets[self.offsets < len(in_word)]
        is_word_start[text_starts] = in_word[text_starts]
        is_word_end = in_word.copy()
        is_word_end[:-1] &= is_word_start[1:] | ~in_word[1:]

        self.starts = np.flatnonzero(is_word_start)
        self.ends = np.flatnonzero(is_word_end) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self._letters = self.data[in_word]

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return binary_array(
            self._letters, sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    @cached_property
    def ids(self) -> np.ndarray:
        return self._encoded.indices.to_numpy()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, ordered by id."""
        return self._encoded.dictionary

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_values(to_bytes_list(self.vocabulary))[self.ids]


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine an ordered pair of hashes into one 64-bit hash."""
    mixed = first * _GOLDEN_RATIO_64 + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    return mixed


def _sliding_reduce(values: np.ndarray, width: int, reduce_fn) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = reduce_fn(values, np.roll(values, -step))
        covered_width += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words. Only windows within a single text are valid."""
    return _sliding_reduce(hashes, width, combine)


def window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` hashes."""
    index_mask = np.uint64(2**32 - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    return (_sliding_reduce(packed, width, np.minimum) & index_mask).astype(np.int64)
