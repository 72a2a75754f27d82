"""Pairwise similarity checks within tiles, which are size-bounded groups of documents whose signatures share keys."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from starwright.llm.arrays import (
    HashGroups,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    segment_sums,
)
from starwright.llm.shingles import MultiIndex, shingle_sets


@dataclass(frozen=True)
class Likeness:
    """Near-duplicate criterion: a minimum Jaccard `similarity` between sets of `shingle_words`-word shingles."""

    shingle_words: int
    similarity: Fraction
    index: MultiIndex

    @classmethod
    def of(cls, shingle_words: int, similarity: float) -> "Likeness":
        if shingle_words < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be above 0 and at most 1"
            )
        return cls(
            shingle_words,
            Fraction(similarity).limit_denominator(),
            MultiIndex.for_similarity(similarity),
        )

    def is_reached(self, intersection_size, size, other_size):
        """Check whether two sets meet the Jaccard threshold using integer math. Accepts arrays or Spark columns."""
        return (
            intersection_size * self.similarity.denominator
            >= (size + other_size - intersection_size) * self.similarity.numerator
        )

    def signatures(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return flatten_bytes(column)[0].reshape(-1, self.index.symbols)


def having_close_signature(likeness: Likeness, tiles: pa.ListArray) -> pa.RecordBatch:
    """Return the members whose signature is within the Hamming distance threshold of another in the same tile."""
    members = tiles.flatten()
    signatures = likeness.signatures(members.field("signature"))
    is_close = np.zeros(len(members), bool)
    for tile in _member_ranges(tiles):
        distances = (signatures[tile, None] != signatures[tile]).sum(
            axis=2, dtype=np.uint16
        )
        is_close[tile] = (distances <= likeness.index.max_distance).sum(axis=1) > 1
    return pa.RecordBatch.from_struct_array(members.filter(is_close))


def confirmed_links(likeness: Likeness, tiles: pa.ListArray) -> pa.RecordBatch:
    """Return verified edges (`a`, `b`) that preserve the connected components of each tile's similarity graph."""
    members = tiles.flatten()
    hashes, offsets = shingle_sets(members.field("text"), likeness.shingle_words)
    nodes, labels = (members.field(name).to_numpy() for name in ("node", "label"))
    signatures = likeness.signatures(members.field("signature"))
    sizes = np.diff(offsets)
    edges = [
        (tile.start + src, tile.start + dst)
        for tile in _member_ranges(tiles)
        for src, dst in _find_spanning_edges(
            likeness,
            signatures[tile],
            hashes[offsets[tile.start] : offsets[tile.stop]],
            sizes[tile],
            labels[tile].copy(),
        )
    ]
    return pa.record_batch(
        [*nodes[np.array(edges, np.int64).reshape(-1, 2).T]], names=["a", "b"]
    )


def _find_spanning_edges(
    likeness: Likeness,
    signatures: np.ndarray,
    hashes: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield the edges that merge connected components, updating `labels` in place.

    Members with the same label are already connected and are not compared, so a clique costs one comparison per member.
    """
    groups = HashGroups(hashes)
    offsets = lengths_to_offsets(sizes)
    shingle_ids = groups.spread(np.arange(len(groups.sizes)))
    shared_counts = segment_sums(groups.sizes[shingle_ids] > 1, offsets)
    last_seen_in = np.full(len(groups.sizes), -1)
    for member in range(len(sizes) - 1):
        candidates = member + np.flatnonzero(labels[member:] != labels[member])
        candidates = candidates[
            likeness.is_reached(
                np.minimum(shared_counts[member], shared_counts[candidates]),
                sizes[member],
                sizes[candidates],
            )
        ]
        candidates = candidates[
            (signatures[candidates] != signatures[member]).sum(axis=1)
            <= likeness.index.max_distance
        ]
        if not len(candidates):
            continue
        last_seen_in[shingle_ids[offsets[member] : offsets[member + 1]]] = member
        in_intersection = (
            last_seen_in[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == member
        )
        intersection_sizes = segment_sums(
            in_intersection, lengths_to_offsets(sizes[candidates])
        )
        for neighbor in candidates[
            likeness.is_reached(intersection_sizes, sizes[member], sizes[candidates])
        ].tolist():
            if labels[neighbor] != labels[member]:
                labels[labels == labels[neighbor]] = labels[member]
                yield member, neighbor


def _member_ranges(tiles: pa.ListArray) -> Iterator[slice]:
    offsets = lengths_to_offsets(tiles.value_lengths().to_numpy()).tolist()
    return map(slice, offsets[:-1], offsets[1:])
