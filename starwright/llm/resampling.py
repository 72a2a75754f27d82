"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight is
its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k is equivalent to
weighted sampling without replacement.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.corpus import apply_text_udf, prepare_workers, sanitized_text
from starwright.llm.words import PUNCTUATION_APART, RollingHash, Words, slices
from starwright.operators.numbering import number_in_order
from starwright.sources.scratch import materialize

BUCKETS = 10_000

# Weight of the raw distribution mixed into the target model, so an unseen n-gram cannot zero out a document's weight.
SMOOTHING = 0.01


def resample(
    docs: DataFrame,
    target: DataFrame,
    sample_size: int,
    seed: int = 0,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Sample `sample_size` rows of `docs` (or all, if there are fewer) to match the `text` distribution of `target`.

    Returns `doc_id`, `log_weight`, `draw` (1-based sampling rank) and `kept` for each input row. Both models count
    every n-gram in their corpus. The log weight is 0 for a text without words, and for all texts if the target has no
    words. The noise depends only on the seed and the row, so the result is independent of partitioning. Ties go to the
    smaller `doc_id`; duplicate rows get consecutive ranks.

    Null text is treated as empty. Texts are never truncated, other columns are ignored, and empty input returns no
    rows.
    """
    ratios = compute_log_ratios(
        count_ngrams(target, buckets), count_ngrams(docs, buckets)
    )
    log_weight = apply_text_udf(partial(_compute_log_weights, ratios), "double")
    weighted = materialize(
        docs.select(
            "doc_id", log_weight.alias("log_weight"), _gumbel_noise(seed).alias("noise")
        )
    )
    ranked = number_in_order(
        weighted, [(F.col("log_weight") + F.col("noise")).desc(), "doc_id"], "draw"
    )
    return ranked.select(
        "doc_id", "log_weight", "draw", (F.col("draw") <= sample_size).alias("kept")
    )


def count_ngrams(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Count n-grams per hash bucket. Each task pre-aggregates its counts and emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for batch_slice in slices(batch["text"]):
                counts += np.bincount(
                    _hash_ngrams(batch["text"][batch_slice], buckets)[1],
                    minlength=buckets,
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonempty_buckets, counts[nonempty_buckets]], names=["bucket", "count"]
        )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = np.zeros(buckets, np.int64)
    for bucket, total in partial_counts.groupBy("bucket").sum("count").collect():
        totals[bucket] = total
    return totals


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket."""
    if not target_counts.any():
        return np.zeros(len(raw_counts))
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    return np.log(
        (1 - SMOOTHING) * target_counts / target_counts.sum() / raw_probs + SMOOTHING
    )


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram. A run of punctuation counts as a word."""
    words = Words.of(texts, PUNCTUATION_APART)
    hasher = RollingHash(words)
    bigram_starts = words.window_starts(2)
    hashes = np.concatenate(
        [hasher.of(np.arange(len(words)), 1), hasher.of(bigram_starts, 2)]
    )
    text_indices = np.concatenate([words.owners, words.owners[bigram_starts]])
    return text_indices, ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def _compute_log_weights(ratios: np.ndarray, texts: pa.Array) -> np.ndarray:
    text_indices, bucket_ids = _hash_ngrams(texts, len(ratios))
    return np.bincount(text_indices, ratios[bucket_ids], len(texts))


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / float(1 << 52)
    return -F.log(-F.log(uniform))
