"""Word shingles, b-bit MinHash signatures, and multi-index hashing keys for finding similar signatures."""

from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwright.llm.arrays import (
    lengths_to_offsets,
    reduce_segments,
    splitmix64_finalize,
)
from starwright.llm.words import RollingHash, Words, slices

_MAX_CHUNKS = 128


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every `width`-word shingle after ASCII lowercasing, and return the hashes with per-text offsets.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    starts = np.flatnonzero(
        words.remaining >= np.minimum(words.counts, width)[words.owners]
    )
    hashes = RollingHash(words).of(starts, np.minimum(words.remaining[starts], width))
    return hashes, np.searchsorted(starts, words.bounds)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return `shingle_hashes` deduplicated within each text, processing large inputs in batches."""
    sets, sizes = [], []
    for batch_slice in slices(texts):
        hashes, offsets = shingle_hashes(texts[batch_slice], width)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        sets.append(hashes[unique_indices])
        sizes.append(np.diff(np.searchsorted(unique_indices, offsets)))
    return np.concatenate(sets), lengths_to_offsets(np.concatenate(sizes))


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing for signatures of `chunks * chunk_symbols` symbols, each an 8-bit MinHash value.

    If two signatures differ in at most `max_distance` symbols, then by the pigeonhole principle some chunk differs in
    at most `chunk_errors` (Norouzi, Punjani and Fleet, 2012). Each chunk produces one key for every way of masking that
    many symbols, so the two signatures are guaranteed to share a key.
    """

    chunks: int
    chunk_symbols: int = 6
    chunk_errors: int = 1

    @classmethod
    def for_similarity(
        cls, similarity: float, max_false_negative_rate: float = 1e-6
    ) -> "MultiIndex":
        """Return the most selective index that meets `max_false_negative_rate` for pairs at exactly `similarity`."""
        for chunk_symbols in range(cls.chunk_symbols, cls.chunk_errors, -1):
            for chunks in range(1, _MAX_CHUNKS + 1):
                if (index := cls(chunks, chunk_symbols)).miss_chance(
                    similarity
                ) <= max_false_negative_rate:
                    return index
        raise ValueError(
            f"A similarity of {similarity} is too low to be found by signatures"
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        return self.chunks * comb(self.chunk_symbols, self.chunk_errors)

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that sets of this Jaccard similarity have signatures over `max_distance` apart."""
        miss_distances = range(self.max_distance + 1, self.symbols + 1)
        return sum(
            comb(self.symbols, n)
            * (1 - similarity) ** n
            * similarity ** (self.symbols - n)
            for n in miss_distances
        )

    def sign(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature per set, using odd multipliers as pseudorandom permutations of the hashes."""
        values = hashes.astype(np.uint32) | 1
        multipliers = (
            splitmix64_finalize(np.arange(1, self.symbols + 1)).astype(np.uint32) | 1
        )
        min_hashes = [
            reduce_segments(np.minimum, values * multiplier, offsets)
            for multiplier in multipliers
        ]
        return (np.column_stack(min_hashes) >> 1).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit index keys per signature."""
        chunks = np.zeros((len(signatures), self.chunks, 8), np.uint8)
        chunks[:, :, : self.chunk_symbols] = signatures.reshape(
            -1, self.chunks, self.chunk_symbols
        )
        mask_positions = combinations(range(self.chunk_symbols), self.chunk_errors)
        masks = ~np.array(
            [
                sum(0xFF << 8 * position for position in positions)
                for positions in mask_positions
            ],
            np.uint64,
        )
        masked = (chunks.view("<u8") & masks).reshape(-1, self.keys_per_signature)
        return splitmix64_finalize(
            masked ^ splitmix64_finalize(np.arange(self.keys_per_signature))
        )
