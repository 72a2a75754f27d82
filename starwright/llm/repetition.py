"""Repetition-based quality filters, computed with rolling hashes of word n-grams and lines."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import (
    HashGroups,
    window_coverage_mask,
    flatten_bytes,
    reduce_segments,
    splitmix64_finalize,
    segment_sums,
    translate,
)
from starwright.llm.corpus import apply_text_udf
from starwright.llm.words import RollingHash, Words

# Maximum allowed fraction for each repetition metric (Rae et al., 2021, table A1).
DEFAULT_THRESHOLDS = {
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_char_share": 0.20,
    "top_3gram_char_share": 0.18,
    "top_4gram_char_share": 0.16,
    "dup_5gram_char_share": 0.15,
    "dup_6gram_char_share": 0.14,
    "dup_7gram_char_share": 0.13,
    "dup_8gram_char_share": 0.12,
    "dup_9gram_char_share": 0.11,
    "dup_10gram_char_share": 0.10,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_MAX_TOP_NGRAM_SIZE = 4
_MAX_NGRAM_SIZE = 10
_SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))
_WITHIN_LINE = bytes(byte != ord("\n") for byte in range(256))


def apply_repetition_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    limits: Mapping[str, float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return `doc_id`, the repetition metrics below, `base_failed`, `failed_rules` and `kept` for each input row.

    - `n_words` and `word_chars` count the words (split on ASCII whitespace) and their code points. `n_symbols` counts
      the characters in `#*$%&|<>`.
    - `n_dup_lines` counts non-blank lines that duplicate an earlier line. The `dup_line` shares are the fraction of
      non-blank lines that are duplicates, by line count and by character count.
    - `n_repeat_words` counts the words covered by trigrams that occur at least twice, including the first occurrence.
      `dup_<n>gram_char_share` is the fraction of `word_chars` covered by such repeated n-grams.
    - `top_<n>gram_char_share` is the fraction covered by the most frequent repeated n-gram. Ties go to the longest
      n-gram, then to the one whose last occurrence is latest.

    `base_failed` flags texts with fewer than `min_words` words (including null and empty texts) or with more than
    `max_repeat_percent` of their words in `n_repeat_words`. `failed_rules` lists the metrics that exceed their
    `limits`. A text is `kept` if it passes both checks. Rows are evaluated independently, including duplicates.

    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    fields = [f"{name} bigint" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in DEFAULT_THRESHOLDS
    ]
    with_metrics = docs.select(
        "doc_id",
        apply_text_udf(measure_repetition, f"struct<{', '.join(fields)}>").alias(
            "measures"
        ),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    failed_rules = F.array(
        *(F.when(F.col(name) > limit, name) for name, limit in limits.items())
    )
    return (
        with_metrics.select("doc_id", "measures.*")
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
        .withColumn("failed_rules", F.array_compact(failed_rules.cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def measure_repetition(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    continuation_positions = np.flatnonzero(data >> 6 == 2)
    words = Words.of(texts)
    char_counts = _count_code_points(words, continuation_positions)
    word_chars = words.totals(char_counts)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": segment_sums(translate(data, _SYMBOLS).view(bool), offsets),
        **_compute_line_metrics(
            Words.of(texts, _WITHIN_LINE), words, continuation_positions
        ),
    }
    for n, starts, ngram_ids in _find_repeated_ngrams(words):
        if n == 3:
            metrics["n_repeat_words"] = words.totals(
                window_coverage_mask(starts, n, len(words))
            )
        if n <= _MAX_TOP_NGRAM_SIZE:
            name = f"top_{n}gram_char_share"
            starts = _find_top_ngram_starts(words, char_counts, n, starts, ngram_ids)
        else:
            name = f"dup_{n}gram_char_share"
        metrics[name] = _safe_ratio(
            words.totals(char_counts * window_coverage_mask(starts, n, len(words))),
            word_chars,
        )
    return metrics


def _find_repeated_ngrams(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start positions, n-gram ids) for the n-grams repeated within a text. Equal n-grams in a text share an id.

    An n-gram can only repeat if its (n-1)-gram prefix does, so each pass hashes fewer positions than the last.
    """
    hasher = RollingHash(words)
    salts = splitmix64_finalize(np.arange(len(words.counts)))
    starts = np.arange(len(words))
    for n in range(2, _MAX_NGRAM_SIZE + 1):
        starts = starts[words.remaining[starts] >= n]
        groups = HashGroups(hasher.of(starts, n) ^ salts[words.owners[starts]])
        ngram_ids = groups.spread(np.arange(len(groups.sizes)))
        is_repeated = groups.sizes[ngram_ids] > 1
        starts = starts[is_repeated]
        yield n, starts, ngram_ids[is_repeated]


def _find_top_ngram_starts(
    words: Words,
    char_counts: np.ndarray,
    n: int,
    starts: np.ndarray,
    ngram_ids: np.ndarray,
) -> np.ndarray:
    """Filter `starts` to the occurrences of each text's most frequent n-gram."""
    text_indices = words.owners[starts]
    offsets = np.searchsorted(starts, words.bounds)
    rank_keys = np.bincount(ngram_ids)[ngram_ids] << 32 | sum(
        char_counts[starts + i] for i in range(n)
    )
    is_top = rank_keys == reduce_segments(np.maximum, rank_keys, offsets)[text_indices]
    last_top_indices = reduce_segments(
        np.maximum, np.arange(len(starts)) * is_top, offsets
    )
    return starts[ngram_ids == ngram_ids[last_top_indices[text_indices]]]


def _compute_line_metrics(
    lines: Words, words: Words, continuation_positions: np.ndarray
) -> dict[str, np.ndarray]:
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = has_word.copy()
    is_duplicate[
        HashGroups(lines.hashes() ^ splitmix64_finalize(lines.owners)).firsts
    ] = False
    char_counts = _count_code_points(lines, continuation_positions)
    return {
        "n_dup_lines": lines.totals(is_duplicate),
        "dup_line_share": _safe_ratio(
            lines.totals(is_duplicate), lines.totals(has_word)
        ),
        "dup_line_char_share": _safe_ratio(
            lines.totals(char_counts * is_duplicate),
            lines.totals(char_counts * has_word),
        ),
    }


def _count_code_points(words: Words, continuation_positions: np.ndarray) -> np.ndarray:
    """Count each word's code points as its byte length minus its UTF-8 continuation bytes."""
    word_indices = np.searchsorted(words.starts, continuation_positions, "right") - 1
    return words.ends - words.starts - np.bincount(word_indices, minlength=len(words))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
