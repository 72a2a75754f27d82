import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starwright.llm.token_counts import TokenCounter, count_tokens
from starwright.llm.transducers import (
    END_OF_TEXT,
    BpeMerger,
    PreTokenizer,
    compose_prefixes,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, make_corpus, text

FILE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(str(FILE))


def reference_token_counts(texts):
    return [
        len(REFERENCE_TOKENIZER.encode(doc_text or "", add_special_tokens=False))
        for doc_text in texts
    ]


@pytest.mark.parametrize("chunk_symbols", [1, 3, 128])
def test_pre_tokenizer_matches_reference_on_all_short_character_class_sequences(
    chunk_symbols,
):
    doc_text = "".join(map("".join, product("asrel1!' \n", repeat=4))) + "'r"
    starts = PreTokenizer().piece_starts(
        np.array([*map(ord, doc_text), END_OF_TEXT]), chunk_symbols
    )
    assert starts.tolist() == [
        start
        for _, (start, _) in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(
            doc_text
        )
    ] + [len(doc_text)]


def test_prefix_scan_matches_sequential_composition():
    transitions = np.random.default_rng(0).permuted(
        np.tile(np.arange(9)[:, None], 77), axis=0
    )
    states = np.arange(9)
    for chunk_transition, composed in zip(
        transitions.T, compose_prefixes(transitions).T
    ):
        states = chunk_transition[states]
        assert composed.tolist() == states.tolist()


def test_token_counts_match_reference_on_random_text():
    rng = random.Random(5)
    tokens = [REFERENCE_TOKENIZER.decode([token_id]) for token_id in range(50_256)]
    fragments = [
        *"aesrl'  \n\t\x1c\x85\u00a0\u2003\u00e9\u4e2d1\u00b2=.-\U0001f600",
        "<|endoftext|>",
        "<|endoftext",
        "'ll",
    ]
    unicode_chars = [
        chr(code_point)
        for code_point in rng.sample(range(0x110000), 6000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    pools = (
        tokens,
        fragments,
        unicode_chars + fragments * 100,
        [token.strip() for token in tokens],
    )
    texts = [
        "".join(rng.choices(pool, k=rng.randint(0, 20)))
        for pool in pools
        for _ in range(1500)
    ]
    texts += [
        unit * count
        for unit in ("a", "=", " ", "\n", "ab", "0", "\u00c3\u00c2")
        for count in range(1, 300, 7)
    ]
    assert TokenCounter(FILE.read_text()).count(
        pa.array(texts)
    ).tolist() == reference_token_counts(texts)
    edge_cases = texts[1500:2500]
    assert TokenCounter(FILE.read_text(), stretch_bytes=23).count(
        pa.array(edge_cases)
    ).tolist() == reference_token_counts(edge_cases)


def test_state_cache_eviction_does_not_change_counts():
    words = text(1, 300).split()
    assert list(
        map(BpeMerger(FILE.read_text(), max_states=20).count, map(str.encode, words))
    ) == reference_token_counts(words)


def test_count_tokens_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, text(1, 80_000), "z" * 200_000, "same", "same", "no id"]
    ids = [*range(len(texts) - 3), 99, 99, None]
    result = collect_sorted_by_id(
        count_tokens(make_corpus(spark, list(zip(ids, texts))), str(FILE))
    )
    assert result == list(
        zip(
            ids,
            [len((doc_text or "").encode()) for doc_text in texts],
            reference_token_counts(texts),
        )
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeMerger(FILE.with_name("word_bpe_49k.json").read_text())
