import random
import re
from itertools import combinations

import pytest

from starwright.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_leaks,
    leaks_by_document,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_numbered_corpus,
    generate_words,
    text,
)


def make_benchmark(spark, texts):
    return (
        make_numbered_corpus(spark, texts)
        .drop("item_id")
        .withColumnRenamed("doc_id", "item_id")
    )


def reference_is_contaminated(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (doc_text, item_text)
    )
    return len(item_words) >= 8 and any(
        sum(
            0 <= offset + n < len(doc_words) and doc_words[offset + n] == item_words[n]
            for n in range(len(item_words))[start:][:13]
        )
        >= min(11, len(item_words))
        for offset in range(-len(item_words), len(doc_words))
        for start in range(len(item_words))
    )


def test_matches_windows_with_two_substitutions_but_not_three(spark):
    item = generate_words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("changed" if n in positions else word for n, word in enumerate(item))
        for positions in substitutions
    ]
    result = collect_sorted_by_id(
        leaks_by_document(
            make_numbered_corpus(spark, texts), make_benchmark(spark, [" ".join(item)])
        )
    )
    assert [row.contaminated for row in result] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_leaks_match_brute_force_alignment(spark):
    rng = random.Random(4)
    items = [" ".join(rng.choices("ab", k=length)) for length in (7, 8, 10, 12, 20)] + [
        None,
        "",
    ]
    texts = EDGE_CASE_TEXTS + [
        ", ".join(rng.choices("aAbBabc", k=rng.randint(5, 90))) for _ in range(120)
    ]
    expected = [
        sum(reference_is_contaminated(doc_text, item) for item in items)
        for doc_text in texts
    ]
    assert 10 < sum(map(bool, expected)) < 110
    result = collect_sorted_by_id(
        leaks_by_document(
            make_numbered_corpus(spark, texts), make_benchmark(spark, items)
        )
    )
    assert [row.n_items for row in result] == expected


def test_locates_leak_at_end_of_long_document(spark):
    docs = make_numbered_corpus(
        spark, [f"{text(1, 100_000)} {'!! '.join(generate_words(2, 30)[5:25]).upper()}"]
    )
    leaks = find_leaks(docs, make_benchmark(spark, [text(2, 30)])).drop("row_key")
    assert leaks.collect() == [(0, 100_000, 100_020, 20)]


def test_drops_only_contaminated_rows(spark):
    item = text(2, 20)
    docs = make_corpus(
        spark,
        [
            (1, item),
            (1, item),
            (1, "clean"),
            (None, item),
            (None, "clean"),
            (2, None),
            (2, None),
        ],
    )
    benchmark = make_benchmark(spark, [item])
    clean_docs = drop_contaminated(docs, benchmark.union(benchmark))
    assert clean_docs.dtypes == docs.dtypes
    assert [row[:2] for row in collect_sorted_by_id(clean_docs)] == [
        (1, "clean"),
        (2, None),
        (2, None),
        (None, "clean"),
    ]
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == 7


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="can miss"):
        OverlapConfig(masks=("111111",))
