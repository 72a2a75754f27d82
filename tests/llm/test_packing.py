import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from starwright.llm.packing import (
    assemble_sequences,
    chunk_documents,
    partition_by_differencing,
    assign_bins,
    pack_chunks,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, make_numbered_corpus, text

TOKENIZER = "word_bpe_49k.json"


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def test_differencing_matches_textbook_examples():
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]


@pytest.mark.parametrize("count", [1, 2, 7, 30, 100])
def test_differencing_matches_dense_reference_implementation(count):
    lengths = random.Random(count).sample(range(1, 10**9), 80)
    load_vectors = [[0] * (count - 1) + [length] for length in lengths]
    while len(load_vectors) > 1:
        load_vectors.sort(key=lambda loads: loads[-1] - loads[0])
        load_vectors.append(
            sorted(map(sum, zip(load_vectors.pop(), reversed(load_vectors.pop()))))
        )
    bins = partition_by_differencing(lengths, count)
    assert sorted(sum(lengths[index] for index in members) for _, members in bins) == [
        n for n in load_vectors[0] if n
    ]


def test_bin_count_increases_until_all_chunks_fit():
    assert np.bincount(assign_bins(np.full(10, 4), 10)).tolist() == [2] * 5
    lengths = np.random.default_rng(1).lognormal(6, 1, 1000).astype(np.int64) % 2048 + 1
    loads = np.bincount(assign_bins(lengths, 2048), lengths)
    assert loads.max() <= 2048 and loads.mean() > 0.99 * 2048


@pytest.mark.parametrize("tokenizer", [TOKENIZER, "byte_bpe_50k.json"])
def test_packs_every_token_exactly_once_without_gaps(spark, tokenizer):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    )
    texts = (
        EDGE_CASE_TEXTS
        + [text(seed, seed % 17) for seed in range(200)]
        + [text(1, 40_000), "a " * 63, "a " * 64]
    )
    texts += ["It's <|endoftext|>x \u03a3\u039f\u03a3 e\u0301 \u0301e \u0130 12.5 'll"]
    rows = [*enumerate(texts), *[(900, "a repeated row")] * 150, (None, "no id")]
    packed = pack_chunks(
        chunk_documents(make_corpus(spark, rows), tokenizer, 1, 64),
        64,
        pieces_per_group=50,
    )
    expected = []
    for doc_id, doc_text in rows:
        ids = [
            *reference_tokenizer.encode(doc_text or "", add_special_tokens=False).ids,
            1,
        ]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    chunks = packed.orderBy("offset").collect()
    assert sorted(
        repr((c.doc_id, c.start, c.doc_tokens, unpack_token_ids(c))) for c in chunks
    ) == sorted(map(repr, expected))
    chunks_by_sequence = defaultdict(list)
    for chunk in chunks:
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    for sequence in assemble_sequences(packed, pad_id=7, capacity=64).collect():
        sequence_chunks = chunks_by_sequence.pop(sequence.sequence_id)
        assert [*(c.offset for c in sequence_chunks), sequence.n_tokens] == list(
            accumulate((c.length for c in sequence_chunks), initial=0)
        )
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        assert padding >= 0
        assert (
            unpack_token_ids(sequence)
            == [
                token_id
                for chunk in sequence_chunks
                for token_id in unpack_token_ids(chunk)
            ]
            + [7] * padding
        )
    assert not chunks_by_sequence


def test_layout_is_independent_of_partitioning(spark):
    texts = [text(seed, seed % 5) for seed in range(120)]
    layouts = [
        pack_chunks(
            chunk_documents(make_numbered_corpus(spark, texts, n), TOKENIZER, 1, 32),
            32,
            25,
        ).collect()
        for n in (1, 5)
    ]
    assert sorted(layouts[0]) == sorted(layouts[1])


def test_rejects_chunks_exceeding_capacity(spark):
    docs = make_numbered_corpus(spark, [text(1, 50)])
    with pytest.raises(ValueError, match="does not fit"):
        pack_chunks(chunk_documents(docs, TOKENIZER, 1, 64), 32)
