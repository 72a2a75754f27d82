import numpy as np
import pyarrow as pa

from starwright.llm.arrays import HashGroups
from starwright.llm.words import RollingHash, WordCache, Words
from tests.llm.corpora import EDGE_CASE_TEXTS, text, words_of


def test_words_match_reference_regex_and_hash_without_collisions():
    similar_words = [
        "a" * n + suffix for n in range(20) for suffix in ("b", "b\0", "b\0\0")
    ] + ["12345678abcdefghABCDEFGH"]
    texts = [doc_text or "" for doc_text in EDGE_CASE_TEXTS] + [
        " ".join(similar_words * 2),
        "12345678ABCDEFGHabcdefgh",
        text(1, 500),
    ]
    words = Words.of(pa.array(["skipped", *texts])[1:])
    actual_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual_words == [word for doc_text in texts for word in words_of(doc_text)]
    assert words.counts.tolist() == [len(words_of(doc_text)) for doc_text in texts]
    assert (
        len(set(zip(actual_words, words.hashes())))
        == len(set(actual_words))
        == len(set(words.hashes()))
    )


def test_rolling_hash_depends_on_word_order_but_not_offset():
    hashes = RollingHash(Words.of(pa.array(["a b c a b", "b a"]))).of(
        np.array([0, 3, 5]), 2
    )
    assert hashes[0] == hashes[1] != hashes[2]


def test_hash_groups_distinguish_rows_differing_only_in_low_bits_or_later_column():
    rows = np.array([[5, 1], [4, 1], [5, 2], [5, 1], [4, 1], [5, 2], [5, 1]], np.uint64)
    groups = HashGroups(rows)
    assert rows[groups.firsts].tolist() == [[4, 1], [5, 1], [5, 2]]
    assert groups.spread(groups.sizes).tolist() == [3, 2, 2, 3, 2, 2, 3]


def test_word_cache_returns_correct_values_when_over_capacity():
    cache = WordCache(lambda words: [list(word[3:]) for word in words], slots=8)
    for seed in (1, 2, 1, 3):
        values, lengths = cache.look_up(Words.of(pa.array([text(seed, 50)])))
        expected = [word.encode()[3:] for word in text(seed, 50).split()]
        assert (values.tolist(), lengths.tolist()) == (
            list(b"".join(expected)),
            list(map(len, expected)),
        )
