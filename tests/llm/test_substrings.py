from collections import Counter

import numpy as np
import pytest

from starwright.llm.shards import Blocks
from starwright.llm.substrings import (
    COUNTERS_PER_WINDOW,
    estimated_repeated,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_numbered_corpus,
    text,
    words_of,
)


def reference_removed_positions(texts, width):
    windows = [
        [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        {
            n + offset
            for n, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        for doc_windows in windows
    ]


def assert_equals_brute_force(spark, rows, width, counters):
    ids, texts = zip(*rows)
    result = collect_sorted_by_id(
        remove_repeated_passages(make_corpus(spark, rows), width, counters)
    )
    assert [row.doc_id for row in result] == list(ids)
    for row, doc_text, removed_positions in zip(
        result, texts, reference_removed_positions(texts, width)
    ):
        assert words_of(row.text) == [
            word
            for pos, word in enumerate(words_of(doc_text))
            if pos not in removed_positions
        ]
        assert [
            pos for start, end in row.removed for pos in range(start, end)
        ] == sorted(removed_positions)
        assert (row.n_words, row.n_removed) == (
            len(words_of(doc_text)),
            len(removed_positions),
        )


@pytest.mark.parametrize(
    "width, counters", [(35, COUNTERS_PER_WINDOW), (35, 0.001), (1, 1), (4, 1)]
)
def test_deduplication_matches_brute_force_for_any_sketch_size(spark, width, counters):
    shared_passage = text(1, 35)
    short_passage = text(2, 34)
    texts = EDGE_CASE_TEXTS + [
        f"{text(10 + n, n)} {shared_passage}\n{text(100 + n, 9)}" for n in range(40)
    ]
    texts += [
        f"x {short_passage} y",
        f"z {short_passage}",
        shared_passage.upper(),
        shared_passage.replace(" ", "\t\n"),
        "la " * 36,
        "lo " * 35,
    ]
    texts += [
        f"{text(3, 60_000)} {text(4, 50)} {text(3, 100)}",
        text(5, 40),
        text(5, 40),
        text(6, 40),
    ]
    ids = [*range(len(texts) - 3), 999, 999, None]
    assert_equals_brute_force(spark, list(zip(ids, texts)), width, counters)


def test_duplicate_rows_are_collapsed_before_blocking_but_still_count_as_repeats(
    spark, monkeypatch
):
    original_deal, row_counts = Blocks.deal, []
    monkeypatch.setattr(
        Blocks,
        "deal",
        lambda df, hashes: row_counts.append(df.count()) or original_deal(df, hashes),
    )
    rows = [
        (1, f"{text(1, 9)} {text(2, 36)}"),
        (2, text(3, 50)),
        *[(3, "too short")] * 40,
        *[(4, None)] * 40,
    ]
    assert_equals_brute_force(
        spark, rows + [(None, f" {text(2, 40)}\n")] * 500, 35, COUNTERS_PER_WINDOW
    )
    assert row_counts == [5]


def test_preserves_whitespace_outside_removed_passages(spark):
    result = collect_sorted_by_id(
        remove_repeated_passages(
            make_numbered_corpus(spark, ["x\ta b c\n\ny ", "a b  c", " p\nq"]), 3
        )
    )
    assert [row.text for row in result] == ["x\t\n\ny ", "", " p\nq"]


def test_sketch_has_few_false_positives_and_no_false_negatives():
    entries = np.ones(20_100, [("key", "u4"), ("count", "u1")])
    entries["key"] = np.resize(
        np.random.default_rng(0).integers(2**32, size=20_000), len(entries)
    )
    is_candidate = estimated_repeated(entries, COUNTERS_PER_WINDOW)
    assert (
        is_candidate[:100].all()
        and is_candidate[-100:].all()
        and is_candidate[100:-100].mean() < 0.04
    )
