"""Exact substring deduplication: remove passages that occur more than once in a corpus.

Most word windows are unique, so a count-min sketch first filters those out at a fraction of the cost of grouping them.
Each block of documents sketches its own windows, and the sketches are merged by shard, so their total width scales
with the corpus and no broadcast is needed. The sketch never undercounts, so only windows with an estimated count of
two or more are then grouped by 128-bit fingerprint.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import (
    HashGroups,
    lengths_to_offsets,
    window_coverage_mask,
    segments_to_binary,
    flatten_bytes,
    concat_ranges,
    splitmix64_finalize,
    segment_sums,
)
from starwright.llm.corpus import (
    apply_text_udf,
    row_key,
    semi_join_by_key,
    anti_join_by_key,
    sanitized_text,
)
from starwright.llm.shards import Blocks
from starwright.llm.words import RollingHash, Words, runs, slices
from starwright.sources.scratch import materialize

SKETCH_DEPTH = 2
COUNTERS_PER_WINDOW = 6.0

_BYTES_PER_WORD = 6
_MAX_COPIES_PER_BLOCK = 16
# Sketches are shuffled in sparse form: a key that selects one counter per sketch row, and the increment to apply.
_SKETCH_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("count", "u1")])
_EXACT_ENTRY_DTYPE = np.dtype([("fingerprint", "<u8", 2), ("count", "u1")])
_REMOVAL_SCHEMA = "n_words long, n_removed long, removed array<struct<start long, end long>>, text string"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    counters_per_window: float = COUNTERS_PER_WINDOW,
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including repeats within one
    document, and duplicates are detected on the original input. Each input row yields `doc_id`, `n_words`, `n_removed`,
    the `removed` word index ranges (zero-based, end exclusive) and the remaining `text` with its whitespace preserved.
    Texts shorter than one window are unchanged. Duplicate rows count as repeats, and `doc_id` may be null.

    `counters_per_window` controls the sketch width. It affects performance but never the result.

    Null texts are treated as empty. Texts are never truncated, other columns are ignored, and empty input returns no
    rows.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        sanitized_text().alias("text"),
        F.lit(True).alias("is_reported"),
    )
    row_counts = texts.groupBy(
        row_key(texts).alias("row_key"), F.octet_length("text").alias("size")
    ).count()
    effective_bytes = F.col("size") * F.when(
        F.col("count") > _MAX_COPIES_PER_BLOCK, 1
    ).otherwise(F.col("count"))
    total_bytes, max_copies = (
        value or 0
        for value in row_counts.agg(F.sum(effective_bytes), F.max("count")).first()
    )
    remove_passages = partial(
        _remove_in_blocks,
        window_words,
        counters_per_window,
        total_bytes // _BYTES_PER_WORD,
    )
    if max_copies <= _MAX_COPIES_PER_BLOCK:
        return remove_passages(texts)
    # Identical rows hash to the same block. To avoid skew, send one representative and process the copies separately.
    hot_keys = materialize(
        row_counts.filter(F.col("count") > _MAX_COPIES_PER_BLOCK), "repeated"
    )
    copies = semi_join_by_key(texts, hot_keys)
    representatives = copies.distinct().withColumn("is_reported", F.lit(False))
    cleaned_copies = copies.select(
        "doc_id",
        apply_text_udf(
            partial(_remove_duplicate_row_text, window_words),
            f"struct<{_REMOVAL_SCHEMA}>",
        ).alias("cut"),
    )
    return remove_passages(
        anti_join_by_key(texts, hot_keys).union(representatives)
    ).union(cleaned_copies.select("doc_id", "cut.*"))


def _remove_in_blocks(
    width: int, counters_per_window: float, windows: int, texts: DataFrame
) -> DataFrame:
    """Find duplicate windows across all `texts` and return the `is_reported` rows with those windows removed.

    `windows` is the estimated total number of windows.
    """
    estimate_duplicates = partial(
        estimated_repeated, counters_per_window=counters_per_window
    )
    return (
        Blocks.deal(texts, windows)
        .ask(
            partial(_build_sketch_entries, width),
            _SKETCH_ENTRY_DTYPE,
            estimate_duplicates,
            bool,
        )
        .ask(
            partial(_build_candidate_entries, width),
            _EXACT_ENTRY_DTYPE,
            _is_exact_duplicate,
            bool,
        )
        .apply(partial(_deduplicate_block, width), f"doc_id long, {_REMOVAL_SCHEMA}")
    )


def estimated_repeated(entries: np.ndarray, counters_per_window: float) -> np.ndarray:
    """Merge the block sketches for one shard and flag the entries whose count-min estimate is at least two."""
    width = max(1, int(counters_per_window * len(entries)))
    keys = entries["key"].astype(np.uint64)
    counts = entries["count"].astype(np.uint32)
    is_repeated = np.ones(len(entries), bool)
    for row in range(SKETCH_DEPTH):
        buckets = (
            (splitmix64_finalize(keys | np.uint64(row << 32)) >> 32) * np.uint64(width)
            >> 32
        ).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        is_repeated &= counters[buckets] > 1
    return is_repeated


def _is_exact_duplicate(entries: np.ndarray) -> np.ndarray:
    groups = HashGroups(np.ascontiguousarray(entries["fingerprint"]))
    return groups.spread(groups.sizes > 1) | (entries["count"] > 1)


def _compute_fingerprints(width: int, block: pa.Table) -> np.ndarray:
    """Return a 128-bit fingerprint, as two 64-bit hashes, for each window in the block's texts."""
    texts = block["text"].combine_chunks()
    fingerprint_batches = []
    for batch_slice in slices(texts):
        words = Words.of(texts[batch_slice])
        starts = words.window_starts(width)
        fingerprint_batches.append(
            np.column_stack(
                [RollingHash(words, seed).of(starts, width) for seed in (0, 1)]
            )
        )
    return np.concatenate(fingerprint_batches)


def _build_sketch_entries(width: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = _compute_fingerprints(width, block)
    groups = HashGroups(fingerprints)
    hashes = fingerprints[:, 0][groups.firsts]
    entries = np.empty(len(hashes), _SKETCH_ENTRY_DTYPE)
    entries["key"], entries["count"] = hashes.astype(np.uint32), np.minimum(
        groups.sizes, 2
    )
    return hashes, entries


def _build_candidate_entries(
    width: int, block: pa.Table, estimated: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = _compute_fingerprints(width, block)
    groups = HashGroups(fingerprints)
    candidates = fingerprints[groups.firsts[estimated]]
    entries = np.empty(len(candidates), _EXACT_ENTRY_DTYPE)
    entries["fingerprint"], entries["count"] = candidates, np.minimum(
        groups.sizes[estimated], 2
    )
    return candidates[:, 0], entries


def _deduplicate_block(
    width: int, block: pa.Table, estimated: np.ndarray, confirmed: np.ndarray
) -> pa.Table:
    is_repeated = estimated.copy()
    is_repeated[estimated] = confirmed
    duplicate_mask = HashGroups(_compute_fingerprints(width, block)).spread(is_repeated)
    texts = block["text"].combine_chunks()
    results = []
    for batch_slice in slices(texts):
        words = Words.of(texts[batch_slice])
        starts = words.window_starts(width)
        batch_mask, duplicate_mask = np.split(duplicate_mask, [len(starts)])
        results.append(
            pa.table(
                _remove_words(
                    texts[batch_slice],
                    words,
                    window_coverage_mask(starts[batch_mask], width, len(words)),
                )
            )
        )
    return (
        pa.concat_tables(results)
        .add_column(0, "doc_id", block["doc_id"])
        .filter(block["is_reported"])
    )


def _remove_duplicate_row_text(
    width: int, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    """Every window of a repeated row is repeated, so the row loses all its words or, if it has no window, none."""
    words = Words.of(texts)
    return _remove_words(texts, words, (words.counts >= width)[words.owners])


def _remove_words(
    texts: pa.Array, words: Words, is_removed: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    run_starts, run_ends, run_offsets = runs(is_removed, words.bounds)
    byte_lengths = words.ends[run_ends - 1] - words.starts[run_starts]
    data, offsets = flatten_bytes(texts)
    retained_bytes = np.delete(
        data, concat_ranges(words.starts[run_starts], byte_lengths)
    )
    doc_word_offsets = np.repeat(words.bounds[:-1], np.diff(run_offsets))
    removed_ranges = pa.StructArray.from_arrays(
        [run_starts - doc_word_offsets, run_ends - doc_word_offsets], ["start", "end"]
    )
    return {
        "n_words": words.counts,
        "n_removed": words.totals(is_removed),
        "removed": pa.ListArray.from_arrays(
            run_offsets.astype(np.int32), removed_ranges
        ),
        "text": segments_to_binary(
            retained_bytes,
            offsets - lengths_to_offsets(segment_sums(byte_lengths, run_offsets)),
        ).view(pa.string()),
    }
