"""NumPy helpers for flat arrays split into contiguous segments by `offsets`, such as one segment per text."""

import numpy as np
import pyarrow as pa


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segments_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment of rows in `values` as one Arrow binary value."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def translate(codes: np.ndarray, table: bytes) -> np.ndarray:
    """Map bytes through a 256-entry lookup table. Several times faster than NumPy indexing."""
    return np.frombuffer(codes.tobytes().translate(table), np.uint8).reshape(
        codes.shape
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment to one value. Empty segments yield 0."""
    result = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    return reduce_segments(np.add, values, offsets)


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by windows of `width`. `starts` must be distinct."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] = 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, making every output bit depend on all input bits."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class HashGroups:
    """Sort-based grouping of equal hashes, or equal rows of hashes, in ascending order."""

    def __init__(self, hashes: np.ndarray) -> None:
        first_col, *other_cols = np.atleast_2d(hashes.T)
        # np.sort is much faster than np.argsort, so pack each index into the low bits of its hash.
        low_bits = np.uint64((1 << len(first_col).bit_length()) - 1)
        order = (
            np.sort(first_col & ~low_bits | np.arange(len(first_col), dtype=np.uint64))
            & low_bits
        ).view(np.int64)
        nearly_sorted = first_col[order]
        correction = np.argsort(nearly_sorted, kind="stable")
        order, is_start = order[correction], _differs_from_previous(
            nearly_sorted[correction]
        )
        duplicate_indices = np.flatnonzero(~is_start)
        if any(
            (col[order[duplicate_indices]] != col[order[duplicate_indices - 1]]).any()
            for col in other_cols
        ):
            order = np.lexsort([*reversed(other_cols), first_col])
            is_start = np.any(
                [
                    _differs_from_previous(col[order])
                    for col in (first_col, *other_cols)
                ],
                axis=0,
            )
        self.order = order
        self.bounds = np.append(np.flatnonzero(is_start), len(first_col))
        self.sizes = np.diff(self.bounds)

    @property
    def firsts(self) -> np.ndarray:
        """The input index of one representative of each group."""
        return self.order[self.bounds[:-1]]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter one value per group to the input indices of that group's members."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = np.repeat(values, self.sizes)
        return result


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs
