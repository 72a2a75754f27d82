import math
import re
from collections import Counter

import pytest

from starwright.llm.resampling import SMOOTHING, resample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_numbered_corpus,
    text,
)


def ngrams(doc_text):
    words = re.findall(r"[a-z]+|[!,]+", doc_text or "")
    return [*words, *zip(words, words[1:])]


def test_log_weights_equal_target_to_raw_log_likelihood_ratios(spark):
    texts = ["a b a", "b, c!!", "c", None, "a b"]
    target_texts = ["a b", "a c d"]
    buckets = 100_000
    raw_counts, target_counts = (
        Counter(ngram for doc_text in corpus for ngram in ngrams(doc_text))
        for corpus in (texts, target_texts)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return math.log(
            (
                (1 - SMOOTHING) * target_counts[ngram] / target_counts.total()
                + SMOOTHING * raw_prob
            )
            / raw_prob
        )

    result = collect_sorted_by_id(
        resample(
            make_numbered_corpus(spark, texts),
            make_numbered_corpus(spark, target_texts),
            2,
            buckets=buckets,
        )
    )
    assert [row.log_weight for row in result] == pytest.approx(
        [sum(map(log_ratio, ngrams(doc_text))) for doc_text in texts]
    )


def test_small_sample_matches_target_distribution(spark):
    docs = make_numbered_corpus(spark, ["rare", "usual", "usual", "usual"] * 5000)
    target = make_numbered_corpus(spark, ["rare", "usual"])
    sampled = resample(docs, target, 600, buckets=100).filter("kept").collect()
    assert (
        len(sampled) == 600 and 250 < sum(row.doc_id % 4 == 0 for row in sampled) < 350
    )


def test_excludes_noisy_documents_regardless_of_partitioning(spark):
    clean_texts = [text(seed, 80) for seed in range(60)] + [text(0, 40_000)]
    noisy_texts = [text(seed, 80).replace(" ", "### ") for seed in range(20)]
    target = make_numbered_corpus(spark, [text(seed, 2000) for seed in range(100, 200)])
    results = [
        collect_sorted_by_id(
            resample(
                make_numbered_corpus(spark, clean_texts + noisy_texts, partitions),
                target,
                len(clean_texts),
            )
        )
        for partitions in (1, 4)
    ]
    assert results[0] == results[1]
    assert (
        sum(row.kept for row in results[0][: len(clean_texts)]) >= len(clean_texts) - 1
    )


def test_handles_edge_case_rows_and_empty_target(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, "same"), (50, "same"), (None, "no id")]
    result = resample(
        make_corpus(spark, rows), make_numbered_corpus(spark, []), 99
    ).collect()
    assert sorted(row.draw for row in result) == list(range(1, len(rows) + 1))
    assert {(row.log_weight, row.kept) for row in result} == {(0, True)}
