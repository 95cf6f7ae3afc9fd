"""Tokenize text through a pre-token cache, so each distinct pre-token is encoded only once.

Tokenizers never merge across pre-tokenizer boundaries. Here a pre-token is a word with its leading
whitespace, or the period or comma after a word. These boundaries are cheap to find, and the
tokenizers split on them too.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sessionveil.llm.batches import to_bytes_list, binary_array, buffers, worker_cache
from sessionveil.llm.words import is_space

CACHE_ENTRIES = 1_300_000
MAX_CACHED_BYTES = 64
MAX_MODEL_BYTES = 256 * 2**20
_ENCODE_BATCH_SIZE = 4_096

# Second-to-last UTF-8 byte of each non-ASCII whitespace character and of SentencePiece's marker.
_MAY_BE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81, 0x96])
# Words and separators used to detect tokenizers that depend on context across whitespace.
_PROBE_WORDS = (
    "a",
    "Of",
    "it's",
    "'s",
    "1",
    "42",
    ".",
    "),",
    "é",
    "\u0301x",
    "ΟΣ",
    "日本",
)
_PROBE_SEPARATORS = (
    ".",
    ", ",
    " ",
    "  ",
    "\n",
    " \n",
    "\n\n ",
    "\t",
    "\r\n",
    " \u00a0",
)

EncodeFn = Callable[[list[str]], Iterable[Sequence[int]]]


def model_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_model(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file so that it only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def set_encoder_threads(num_threads: int | None = None) -> None:
    """Set the worker's tokenizer thread count, defaulting to the task's CPU count.

    Each process has one thread pool, whose size is fixed at creation. Single-threaded encoding does
    not create the pool, so a later job in the same worker can still set its size.
    """
    if task_context := TaskContext.get():
        num_threads = num_threads or task_context.cpus()
        os.environ["RAYON_NUM_THREADS"] = str(num_threads)
        os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()


def is_space_or_stop(data: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace bytes and of periods or commas that follow a Latin letter."""
    mask = is_space(data)
    punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_bytes = data[punct_positions - 1]
    after_ascii_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    after_accented_letter = (data[punct_positions.clip(2) - 2] == 0xC3) & (
        prev_bytes & 0xDF != 0x97
    )
    mask[punct_positions[after_ascii_letter | after_accented_letter]] = True
    return mask


class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    Texts are split before each byte flagged by ``separator_fn``, or left unsplit if it is None.
    Text ``i`` is the concatenation of the ``distinct`` values at
    ``indices[bounds[i]:bounds[i + 1]]``. A text is never split directly after whitespace or before
    its last byte.
    """

    def __init__(
        self, texts: pa.Array, separator_fn: Callable[[np.ndarray], np.ndarray] | None
    ):
        data, offsets = buffers(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        if separator_fn:
            positions = np.flatnonzero(separator_fn(data))
            prev_bytes = data[positions - 1]
            after_space = (prev_bytes <= 0x20) | (prev_bytes >= 0x80) & _MAY_BE_SPACE[
                data[positions.clip(2) - 2]
            ]
            split_mask[positions[~after_space]] = True
            split_mask[offsets[offsets > 0] - 1] = False
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        encoded = binary_array(data, split_offsets).dictionary_encode()
        self.distinct = to_bytes_list(encoded.dictionary)
        self.indices = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(split_offsets, offsets)


class CachedEncoder:
    """Pre-token encoder backed by a bounded cache.

    When full, the cache evicts its newer half, since frequent pre-tokens tend to be seen first.
    """

    def __init__(
        self,
        encode_fn: EncodeFn,
        separator_fn: Callable[[np.ndarray], np.ndarray] | None,
    ):
        self._encode = encode_fn
        self.separates = separator_fn
        self._cache: dict[bytes, bytes] = {}

    def packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        """Return the token ids of each distinct pre-token, packed as 32-bit integers."""
        results = list(map(self._cache.get, pieces))
        miss_indices = [idx for idx, ids in enumerate(results) if ids is None]
        if len(self._cache) + len(miss_indices) > CACHE_ENTRIES:
            self._cache = dict(islice(self._cache.items(), CACHE_ENTRIES // 2))
        for start in range(0, len(miss_indices), _ENCODE_BATCH_SIZE):
            batch_indices = miss_indices[start : start + _ENCODE_BATCH_SIZE]
            encoded = self._encode(
                [pieces[idx].decode(errors="replace") for idx in batch_indices]
            )
            for idx, ids in zip(batch_indices, encoded):
                results[idx] = array("I", ids).tobytes()
                if len(pieces[idx]) <= MAX_CACHED_BYTES:
                    self._cache[pieces[idx]] = results[idx]
        return results

    def lengths(self, pieces: list[bytes]) -> np.ndarray:
        return (
            np.fromiter(map(len, self.packed_ids(pieces)), np.int64, len(pieces)) // 4
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pretokens = PreTokens(texts, self.separates)
        packed = pa.array(self.packed_ids(pretokens.distinct), pa.large_binary())
        data, offsets = buffers(packed.take(pretokens.indices))
        return data.view(np.uint32), offsets[pretokens.bounds] // 4


@worker_cache
def json_encoder(model: bytes) -> CachedEncoder:
    """Return the per-process encoder for a ``tokenizers`` file.

    The encoder does not truncate, pad or add special tokens. It uses the finest split rule that
    preserves the token ids of a set of probe strings, falling back to encoding whole texts.
    """
    set_encoder_threads()
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probes = [
        a + sep + b
        for a in _PROBE_WORDS
        for sep in _PROBE_SEPARATORS
        for b in _PROBE_WORDS
    ]
    probes += [f"a {token} a" for token in added_tokens]
    expected = encode(probes)
    for separator_fn in (is_space_or_stop, is_space):
        encoder = CachedEncoder(encode, separator_fn)
        ids, offsets = encoder.encode(pa.array(probes))
        if [
            probe_ids.tolist() for probe_ids in np.split(ids, offsets[1:-1])
        ] == expected:
            return encoder
    return CachedEncoder(encode, None)
