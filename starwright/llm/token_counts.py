"""Compute exact token counts with a tokenizer compiled into transducers, without materializing the tokens."""

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import flatten_bytes
from starwright.llm.corpus import broadcast_tokenizer, apply_text_udf
from starwright.llm.transducers import (
    END_OF_TEXT,
    SPECIAL_TOKEN,
    BpeMerger,
    PreTokenizer,
)
from starwright.llm.words import SLICE_BYTES, WordCache, Words

_END, _SPECIAL = (
    chr(sentinel).encode(errors="surrogateescape")
    for sentinel in (END_OF_TEXT, SPECIAL_TOKEN)
)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each input row, including duplicates. Null texts count as 0.

    `tokenizer` is a byte-level BPE in the JSON format of the `tokenizers` library. Counts match that library's, without
    added tokens, truncation or padding. A special token that appears literally in a text counts as one token.

    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)
    n_tokens = apply_text_udf(
        lambda texts: _get_token_counter(definition.value).count(texts), "bigint"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))


class TokenCounter:
    def __init__(self, definition: str, stretch_bytes: int = 2 * SLICE_BYTES) -> None:
        merger = BpeMerger(definition)
        self._splitter = PreTokenizer()
        self._stretch_bytes = stretch_bytes
        self._special_tokens = "|".join(
            map(re.escape, sorted(merger.special_tokens, key=len, reverse=True))
        )
        self._piece_counts = WordCache(
            lambda pretokens: [(merger.count(pretoken),) for pretoken in pretokens]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        text_bytes = texts.cast(pa.binary())
        if self._special_tokens:
            text_bytes = pc.replace_substring_regex(
                text_bytes, self._special_tokens, _SPECIAL
            )
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(text_bytes, _END, b"")
        )
        totals = np.zeros(len(texts), np.int64)
        for start, boundaries in self._pieces(data):
            pretokens = Words(
                data[start : start + boundaries[-1]],
                boundaries[:-1],
                boundaries[1:],
                boundaries[:-1].searchsorted(offsets - start),
            )
            counts, _ = self._piece_counts.look_up(pretokens)
            totals += pretokens.totals(counts.astype(np.int64))
        # Each sentinel is a single-byte pre-token that counts as one token, so subtract the end-of-text sentinel.
        return totals - 1

    def _pieces(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Pre-tokenize in chunks to limit memory use, yielding each chunk's start offset and pre-token boundaries."""
        start, chunk_size = 0, self._stretch_bytes
        while start < len(data):
            chunk = data[start : start + chunk_size]
            is_last = start + chunk_size >= len(data)
            char_starts = np.flatnonzero(chunk >> 6 != 2)
            decoded = (chunk[: char_starts[-1]].tobytes() + _END).decode(
                errors="surrogateescape"
            )
            code_points = np.frombuffer(
                decoded.encode("utf-32-le", errors="surrogatepass"), "<u4"
            )
            boundaries = char_starts[self._splitter.piece_starts(code_points)]
            # If more input follows, the last two pre-tokens before the sentinel may still change, so defer them.
            boundaries = (
                np.append(boundaries, len(chunk)) if is_last else boundaries[:-2]
            )
            if len(boundaries) > 1:
                yield start, boundaries
                start = start + boundaries[-1]
                chunk_size = self._stretch_bytes
            else:
                chunk_size *= 2


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    """Return the compiled token counter, cached per worker for reuse across tasks."""
    return TokenCounter(definition)
