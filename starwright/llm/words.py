"""Vectorized word tokenization for batches of texts, with word and n-gram hashing on NumPy arrays."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from starwright.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    splitmix64_finalize,
    segment_sums,
    translate,
)

# A word is a maximal run of bytes of the same nonzero class. By default, only ASCII whitespace separates words.
SPACE_SEPARATED = bytes(0 if bytes([byte]).isspace() else 1 for byte in range(256))
PUNCTUATION_APART = bytes(
    0 if bytes([byte]).isspace() else 1 if byte > 127 or bytes([byte]).isalnum() else 2
    for byte in range(256)
)

# Texts are processed in slices of about this size, so that the arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about `SLICE_BYTES` each, without splitting any text."""
    _, offsets = flatten_bytes(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word i is `data[starts[i]:ends[i]]`, and text t contains words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, classes: bytes = SPACE_SEPARATED) -> "Words":
        data, offsets = flatten_bytes(texts)
        return cls(data, *runs(translate(data, classes), offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def window_starts(self, width: int) -> np.ndarray:
        return np.flatnonzero(self.remaining >= width)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return segment_sums(values, self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        lengths, heads, long_words, tails, tail_offsets, tail_bounds = self._octets
        salt = np.uint64(_GOLDEN_RATIO_64 * (2 * seed + 1) % 2**64)
        hashes = splitmix64_finalize(heads ^ salt) + lengths * salt
        hashes[long_words] += segment_sums(
            splitmix64_finalize(splitmix64_finalize(tails) + tail_offsets * salt),
            tail_bounds,
        )
        return hashes

    @cached_property
    def _octets(self) -> tuple[np.ndarray, ...]:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        heads = u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tails = (
            u64_view[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        return (
            lengths.astype(np.uint64),
            heads,
            long_words,
            tails,
            offsets.astype(np.uint64),
            lengths_to_offsets(tail_counts),
        )


def runs(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text bounds of runs of the same nonzero class. `offsets` delimits the texts."""
    is_boundary = np.ones(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
    starts = boundaries[nonzero_runs]
    return starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, offsets)


class RollingHash:
    """Polynomial hashes of arbitrary word n-grams, each in constant time. Different seeds give independent hashes."""

    def __init__(self, words: Words, seed: int = 0) -> None:
        base = _GOLDEN_RATIO_64 * (8 * seed + 1) % 2**64
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words.hashes(seed) * _powers(base, len(words)), out=self._sums[1:])
        self._inverse_powers = _powers(pow(base, -1, 2**64), len(words))

    def of(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        return splitmix64_finalize(
            (self._sums[starts + width] - self._sums[starts])
            * self._inverse_powers[starts]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class WordCache:
    """Bounded cache for the integer sequences that an expensive function returns per word, keyed by word hash."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], list[Sequence[int]]],
        dtype: DTypeLike = np.uint32,
        slots: int = 1 << 22,
    ) -> None:
        self._compute = compute
        # Each slot stores a word's hash, and the offset and length of its values in the pool.
        self._slots = np.zeros((slots, 2), np.int64)
        self._pool = np.zeros(5 * slots, dtype)
        self._used = 0

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all words and the number of values per word, computing any cache misses."""
        if self._used > 4 * len(self._slots):
            self._slots[:], self._used = 0, 0
        hashes = words.hashes().view(np.int64)
        slots = hashes % len(self._slots)
        cached_hashes, spans = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        spans[misses] = self._store(words, unique_misses)[inverse]
        self._slots[slots[unique_misses]] = np.column_stack(
            [hashes[unique_misses], spans[unique_misses]]
        )
        lengths = spans & 0xFFFFFFFF
        return self._pool[concat_ranges(spans >> 32, lengths)], lengths

    def _store(self, words: Words, word_ids: np.ndarray) -> np.ndarray:
        data = words.data.tobytes()
        spans = zip(words.starts[word_ids].tolist(), words.ends[word_ids].tolist())
        results = self._compute([data[start:end] for start, end in spans])
        lengths = np.fromiter(map(len, results), np.int64, len(results))
        offsets = self._used + lengths_to_offsets(lengths)
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(results), self._pool.dtype
        )
        self._used = offsets[-1]
        return offsets[:-1] << 32 | lengths
