"""Zero-copy word splitting, and caching of results per distinct word."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa

MEMO_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 120
_NEW_WORD_BATCH_SIZE = 20_000

# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_UNICODE_SPACE_BYTES = [int.from_bytes(chr(code).encode()) for code in _UNICODE_SPACES]


@dataclass(frozen=True)
class Words:
    """Texts split losslessly into words, each of which keeps its leading whitespace.

    Word ``j`` is ``data[edges[j]:edges[j + 1]]``, and text ``i`` has words ``bounds[i]:bounds[i + 1]``.
    Trailing whitespace in a text forms a separate word.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, marks: str = "") -> "Words":
        """Split where ASCII whitespace follows non-whitespace, and where ASCII ``marks`` follow an ASCII letter."""
        data, offsets = get_bytes_and_offsets(texts)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        prev_bytes = sum(
            data[after_multibyte - 1 - i].astype(np.int32) << 8 * i for i in range(3)
        )
        is_boundary[after_multibyte] = ~(
            np.isin(prev_bytes, _UNICODE_SPACE_BYTES)
            | np.isin(prev_bytes & 0xFFFF, _UNICODE_SPACE_BYTES)
        )
        if marks:
            positions = (
                np.flatnonzero((data[1:] > 0x20) & (data[1:] <= ord(max(marks)))) + 1
            )
            prev_lower = data[positions - 1] | 0x20
            is_boundary[positions] = (
                np.isin(data[positions], list(marks.encode()))
                & (prev_lower >= 0x61)
                & (prev_lower <= 0x7A)
            )
        is_boundary[offsets] = True
        edges = np.flatnonzero(is_boundary)
        return cls(data, edges, np.searchsorted(edges, offsets))

    def __len__(self) -> int:
        return len(self.edges) - 1

    def strings(self) -> pa.Array:
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.edges), pa.py_buffer(self.data)
        )

    def glued(self, merge_mask: np.ndarray) -> "Words":
        """Merge each run of consecutive words flagged in ``merge_mask`` into one word, never across texts."""
        keep_mask = np.ones(len(self.edges), bool)
        keep_mask[1:-1] = ~(merge_mask[1:] & merge_mask[:-1])
        keep_mask[self.bounds] = True
        edges = self.edges[keep_mask]
        return Words(self.data, edges, np.searchsorted(edges, self.edges[self.bounds]))


class WordCache:
    """Caches the per-word results of ``compute``, a function that takes a list of words.

    If given, ``normalise`` is applied to the words first to improve the hit rate. When the cache exceeds
    ``MEMO_BYTES``, all but the latest call's words are evicted, which affects speed but not results.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable],
        kind: pa.DataType,
        normalise: Callable[[pa.Array], pa.Array] | None = None,
    ):
        self._compute = compute
        self._kind = kind
        self._simplify = normalise
        self._known = {}
        self._bytes = 0

    def __call__(self, words: Words) -> pa.Array:
        """Return the result for each word, in input order."""
        encoded = words.strings().dictionary_encode()
        word_ids = encoded.indices
        if self._simplify:
            encoded = self._simplify(encoded.dictionary).dictionary_encode()
            word_ids = encoded.indices.take(word_ids)
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, distinct_words))
        cache_misses = [index for index, result in enumerate(results) if result is None]
        for indices in batched(cache_misses, _NEW_WORD_BATCH_SIZE):
            new_words = [distinct_words[index] for index in indices]
            for index, word, result in zip(
                indices, new_words, self._compute(new_words), strict=True
            ):
                results[index] = self._known[word] = result
            self._bytes += _estimate_cache_bytes(new_words)
        if self._bytes > MEMO_BYTES:
            self._known, self._bytes = dict(
                zip(distinct_words, results, strict=True)
            ), _estimate_cache_bytes(distinct_words)
        return pa.array(results, self._kind).take(word_ids)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array that has no nulls."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sum_segments(
    values: np.ndarray, bounds: np.ndarray, kind: type = np.int64
) -> np.ndarray:
    """Sum each segment ``values[bounds[i]:bounds[i + 1]]``. ``bounds`` must run from 0 to ``len(values)``."""
    sums = np.zeros(len(bounds) - 1, kind)
    non_empty = np.flatnonzero(np.diff(bounds))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=kind)
    return sums


def _estimate_cache_bytes(words: list[str]) -> int:
    return _CACHE_ENTRY_BYTES * len(words) + 4 * sum(map(len, words))
