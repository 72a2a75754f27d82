import random
from collections import defaultdict

import pytest

from starwright.llm.repetition import apply_repetition_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_numbered_corpus,
    text,
    words_of,
)


def reference_repetition_metrics(doc_text):
    words = words_of(doc_text)
    lines = [line for line in (doc_text or "").split("\n") if words_of(line)]
    duplicates = [line for index, line in enumerate(lines) if line in lines[:index]]
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in doc_text or ""),
        "n_dup_lines": len(duplicates),
        "dup_line_share": len(duplicates) / max(1, len(lines)),
        "dup_line_char_share": sum(map(len, duplicates)) / max(1, sum(map(len, lines))),
    }
    for width in range(2, 11):
        starts_by_ngram = defaultdict(list)
        for start in range(len(words) - width + 1):
            starts_by_ngram[" ".join(words[start : start + width])].append(start)
        ranked = sorted(
            (len(starts), len(ngram), starts[-1], starts)
            for ngram, starts in starts_by_ngram.items()
            if len(starts) > 1
        )
        dup_positions, top_positions = (
            {s + n for *_, starts in subset for s in starts for n in range(width)}
            for subset in (ranked, ranked[-1:])
        )
        if width == 3:
            metrics["n_repeat_words"] = len(dup_positions)
        prefix, positions = (
            ("top", top_positions) if width < 5 else ("dup", dup_positions)
        )
        metrics[f"{prefix}_{width}gram_char_share"] = sum(
            len(words[n]) for n in positions
        ) / max(1, metrics["word_chars"])
    return metrics


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "bb ",
        "\u00e7\u00e9 ",
        "#$ ",
        "\n",
        "\r\n",
        "a bb\n",
        " ",
        "\U0001f600",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(150)
    ]
    texts += [f"{text(1, 30_000)}\n" * 2, "x " * 5000]
    for row, doc_text in zip(
        collect_sorted_by_id(
            apply_repetition_rules(make_numbered_corpus(spark, texts))
        ),
        texts,
        strict=True,
    ):
        expected = reference_repetition_metrics(doc_text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_flags_short_and_repetitive_documents(spark):
    repetitive_text = f"{text(1, 200)} {text(2, 15)} {text(3, 20)} {text(2, 15)}"
    rows = [
        (0, text(0, 50)),
        (1, text(0, 49)),
        (2, f"{text(0, 40)} " * 2),
        (3, repetitive_text),
        (3, repetitive_text),
        (None, None),
    ]
    result = collect_sorted_by_id(apply_repetition_rules(make_corpus(spark, rows)))
    assert [row.base_failed for row in result] == [
        False,
        True,
        True,
        False,
        False,
        True,
    ]
    assert [row.kept for row in result] == [True, False, False, False, False, False]
    assert "dup_10gram_char_share" in result[3].failed_rules
    assert collect_sorted_by_id(
        apply_repetition_rules(make_corpus(spark, rows), limits={})
    )[3].kept
