import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm.near_duplicates import (
    classify_near_duplicates,
    drop_near_duplicates,
)
from starwright.llm.shingles import MultiIndex, shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_numbered_corpus,
    generate_words,
    text,
    words_of,
)


def reference_clusters(texts, width, threshold_percent):
    tokenized = (
        words_of((doc_text or "").encode().lower().decode()) for doc_text in texts
    )
    shingles = [
        {
            tuple(words[n : n + width])
            for n in range(max(bool(words), len(words) - width + 1))
        }
        for words in tokenized
    ]
    labels = list(range(len(shingles)))
    for a, b in combinations(range(len(shingles)), 2):
        if (
            shingles[a]
            and labels[a] != labels[b]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_percent * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


def apply_random_edits(words, rng, num_edits, vocab_size):
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"edit{rng.randrange(vocab_size)}" if n in positions else word
        for n, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    "width, percent, tile_size", [(3, 85, 256), (3, 85, 6), (5, 80, 16)]
)
def test_clusters_match_all_pairs_comparison(spark, width, percent, tile_size):
    rng = random.Random(tile_size)
    variants = [
        apply_random_edits(
            generate_words(1, 120), rng, rng.randint(0, 7), rng.choice([1, 10**6])
        )
        for _ in range(160)
    ]
    variants += [
        apply_random_edits(variant, rng, 1, 10**6) for variant in variants[:60]
    ]
    sliding_windows = [
        generate_words(2, 400)[start : start + 100] for start in range(0, 300, 6)
    ]
    shared_prefix_docs = [
        generate_words(3, 100) + generate_words(100 + n, 25) for n in range(40)
    ]
    texts = EDGE_CASE_TEXTS + [
        " ".join(words) for words in variants + sliding_windows + shared_prefix_docs
    ]
    texts += ["ONE", "one\ntwo", "\u00c9", "\u00e9", text(4, 40_000), text(4, 39_000)]
    texts += [text(5, 22), text(5, 19), text(5, 15)]
    rng.shuffle(texts)
    result = classify_near_duplicates(
        make_numbered_corpus(spark, texts), width, percent / 100, tile_size
    )
    assert collect_sorted_by_id(result.drop("row_key")) == reference_clusters(
        texts, width, percent
    )


@pytest.mark.parametrize(
    "index", [MultiIndex(3, 4, 1), MultiIndex(2, 6, 2), MultiIndex(4, 2, 0)]
)
def test_signatures_within_max_distance_share_a_key(index):
    substitutions = combinations(range(index.symbols), index.max_distance)
    signatures = np.array(
        [
            [n in positions for n in range(index.symbols)]
            for positions in [(), *substitutions]
        ],
        np.uint8,
    )
    keys = index.keys(signatures)
    assert (keys == keys[0]).any(axis=1).all()
    assert not np.isin(index.keys(np.full((1, index.symbols), 9, np.uint8)), keys).any()


def test_signature_distances_match_binomial_model():
    index = MultiIndex.for_similarity(0.85)
    texts = pa.array(
        [
            " ".join(f"{pair}-{n}" for n in range(size))
            for pair in range(3000)
            for size in (100, 85)
        ]
    )
    signatures = index.sign(*shingle_sets(texts, 1))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.15 * index.symbols, rel=0.03)
    assert distances.var() == pytest.approx(0.15 * 0.85 * index.symbols, rel=0.1)
    assert distances.max() <= index.max_distance


def test_keeps_one_row_per_cluster(spark):
    first = text(1, 60)
    second = text(2, 60)
    third = text(3, 60)
    rows = [
        (5, first),
        (5, first),
        (7, f"{first} more"),
        (None, first),
        (7, second),
        (8, None),
        (9, ""),
        (None, third),
    ]
    docs = make_corpus(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[:2] for row in collect_sorted_by_id(deduplicated)] == [
        (5, first),
        (7, second),
        (8, None),
        (9, ""),
        (None, third),
    ]
