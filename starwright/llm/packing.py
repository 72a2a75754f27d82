"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

`chunk_documents` tokenizes and chunks, `pack_chunks` assigns chunks to sequences, and `assemble_sequences` builds the
sequences. Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from starwright.llm.arrays import lengths_to_offsets, segments_to_binary, concat_ranges
from starwright.llm.corpus import broadcast_tokenizer, apply_text_udf, prepare_workers
from starwright.llm.words import WordCache, Words
from starwright.operators.joins import broadcast_if_small
from starwright.sources.scratch import materialize_with_metrics

MAX_SEQUENCE_LENGTH = 2048

# Chunks are hash-partitioned into groups of about this size, and each group is packed independently.
CHUNKS_PER_GROUP = 1024

_MAX_COPIES_PER_GROUP = 16
_ID_BYTES = 4
_SEQUENCE_BITS = 24


def chunk_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of `capacity` tokens plus a remainder.

    Returns one row per chunk: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids`. A
    document that fits in one sequence is never split, and a null or empty text yields only `end_id`. Duplicate rows are
    treated as separate documents. `tokenizer` can be any tokenizer in the `tokenizers` library's JSON format; its
    special tokens are not added. If it drops whitespace and encodes words independently, token ids are cached per word.

    `doc_id` may be null. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")
    chunk_fn = partial(
        _tokenize_and_chunk,
        broadcast_tokenizer(docs.sparkSession, tokenizer),
        end_id,
        capacity,
    )
    tokenized = docs.select(
        "doc_id",
        apply_text_udf(
            chunk_fn, "struct<doc_tokens bigint, pieces array<binary>>"
        ).alias("cut"),
    )
    return tokenized.select(
        "doc_id",
        "cut.doc_tokens",
        F.posexplode_outer("cut.pieces").alias("piece", "ids"),
    ).select(
        "doc_id",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.octet_length("ids") / _ID_BYTES).cast("bigint").alias("length"),
        "doc_tokens",
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_group: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, based on its `doc_id`, `start` and `length`.

    Chunks in a sequence are contiguous from offset 0 and total at most `capacity` tokens. Sequence ids are not
    consecutive. Existing assignments are overwritten and other columns are preserved. Ties are broken by chunk values,
    so the result is independent of partitioning unless there are duplicate rows, which are packed like any others.
    """
    chunk = F.struct("*").alias("piece")
    numbered = chunks.drop("sequence_id", "offset").select(
        chunk, F.monotonically_increasing_id().alias("row")
    )
    materialized, metrics = materialize_with_metrics(
        numbered, "pieces", count=F.count("*"), longest=F.max("piece.length")
    )
    if (metrics["longest"] or 0) > capacity:
        raise ValueError(
            f"A piece of {metrics['longest']} tokens does not fit a sequence of {capacity}"
        )
    # Copies of a heavily duplicated chunk would all hash to the same group, so hash their row ids to avoid skew.
    keyed = materialized.withColumn(
        "key", F.xxhash64("piece.doc_id", "piece.start", "piece.length")
    )
    hot_keys = broadcast_if_small(
        keyed.groupBy("key").count().filter(F.col("count") > _MAX_COPIES_PER_GROUP)
    )
    partition_hash = F.when(F.isnull("count"), F.col("key")).otherwise(
        F.xxhash64("row")
    )
    group_id = F.pmod(partition_hash, max(1, ceil(metrics["count"] / pieces_per_group)))
    with_groups = keyed.join(hot_keys, "key", "left").select(
        "piece", "row", partition_hash.alias("ticket"), group_id.alias("group")
    )
    prepare_workers(chunks.sparkSession)
    schema = (
        StructType([with_groups.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = with_groups.groupBy("group").applyInArrow(
        lambda group: _pack_group(capacity, group), schema
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: `sequence_id`, `n_tokens` and `ids`.

    Each sequence is padded to `capacity` with `pad_id`, unless its length is a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )
    padded = F.rpad(
        "ids", capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


def assign_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a bin index for each length, balancing the loads and adding bins until none exceeds `capacity`."""
    n_bins = max(
        1, ceil(lengths.sum() / capacity), np.count_nonzero(2 * lengths > capacity)
    )
    bin_ids = np.zeros(len(lengths), np.int64)
    while True:
        for bin_id, (_, items) in enumerate(
            partition_by_differencing(lengths.tolist(), n_bins)
        ):
            bin_ids[items] = bin_id
        excess = np.maximum(
            _rebalance_bins(lengths, bin_ids, capacity) - capacity, 0
        ).sum()
        if not excess:
            return bin_ids
        n_bins += ceil(excess / capacity)


def _rebalance_bins(
    lengths: np.ndarray, bin_ids: np.ndarray, capacity: int
) -> np.ndarray:
    """Swap items in place until the heaviest bin fits `capacity` or no swap improves it, and return the bin loads.

    With only a few items per bin, differencing leaves an imbalance of a few percent, all of which would become padding.
    """
    loads = np.bincount(bin_ids, lengths, 1).astype(np.int64)
    while loads[heaviest := loads.argmax()] > capacity:
        heaviest_items = np.flatnonzero(bin_ids == heaviest)
        deltas = lengths[heaviest_items, None] - lengths
        peak_loads = np.maximum(loads[heaviest] - deltas, loads[bin_ids] + deltas)
        out_idx, in_idx = np.unravel_index(peak_loads.argmin(), peak_loads.shape)
        if peak_loads[out_idx, in_idx] >= loads[heaviest]:
            break
        loads[[heaviest, bin_ids[in_idx]]] += (
            -deltas[out_idx, in_idx],
            deltas[out_idx, in_idx],
        )
        bin_ids[[heaviest_items[out_idx], in_idx]] = bin_ids[in_idx], heaviest
    return loads


def partition_by_differencing(
    lengths: Sequence[int], n_bins: int
) -> list[tuple[int, list[int]]]:
    """Partition `lengths` into at most `n_bins` balanced bins, each returned as (load, item indices).

    Each length starts as its own partial partition. The two partitions with the largest spread between their heaviest
    and lightest bins are merged, pairing the heavy bins of one with the light bins of the other, until one partition
    remains. A partition is stored as a heap of its occupied bins; empty bins are implicit.
    """
    partitions = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, index, max_load, bins), (_, _, other_max_load, other_bins) = heappop(
            partitions
        ), heappop(partitions)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        # Each side's heaviest bins pair with the other side's empty bins; the rest are paired in opposite load order.
        pairs = range(len(bins) + len(other_bins) - n_bins)
        lightest = zip(
            [heappop(bins) for _ in pairs],
            reversed([heappop(other_bins) for _ in pairs]),
        )
        merged = [(left[0] + right[0], left[1] + right[1]) for left, right in lightest]
        max_load = max(max_load, other_max_load)
        for bin_entry in other_bins + merged:
            heappush(bins, bin_entry)
            max_load = max(max_load, bin_entry[0])
        min_load = bins[0][0] if len(bins) == n_bins else 0
        heappush(partitions, (min_load - max_load, index, max_load, bins))
    return partitions[0][3] if partitions else []


def _pack_group(capacity: int, group: pa.Table) -> pa.Table:
    # Break hash ties by the materialized row id so that a retried task produces the same assignments.
    chunks = group.sort_by([("ticket", "ascending"), ("row", "ascending")])[
        "piece"
    ].combine_chunks()
    lengths = chunks.field("length").to_numpy().astype(np.int64)
    sequence_ids = len(lengths) + np.arange(len(lengths))
    is_partial = lengths < capacity
    sequence_ids[is_partial] = assign_bins(lengths[is_partial], capacity)
    order = np.argsort(sequence_ids, kind="stable")
    sequence_ids = sequence_ids[order]
    offsets = lengths_to_offsets(lengths[order])[:-1]
    return pa.table(
        {
            "piece": chunks.take(order),
            "sequence_id": (group["group"][0].as_py() << _SEQUENCE_BITS) + sequence_ids,
            "offset": offsets - offsets[np.searchsorted(sequence_ids, sequence_ids)],
        }
    )


def _tokenize_and_chunk(
    definition: Broadcast, end_id: int, capacity: int, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    token_ids, token_counts = _get_encoder(definition.value)(texts)
    ids = np.insert(token_ids.astype("<u4"), np.cumsum(token_counts), end_id)
    chunk_counts = token_counts // capacity + 1
    starts = np.repeat(
        lengths_to_offsets(token_counts + 1)[:-1], chunk_counts
    ) + capacity * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunks = segments_to_binary(ids, np.append(starts, len(ids)))
    return {
        "doc_tokens": token_counts + 1,
        "pieces": pa.ListArray.from_arrays(
            lengths_to_offsets(chunk_counts).astype(np.int32), chunks
        ),
    }


@lru_cache(maxsize=1)
def _get_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function mapping texts to flattened token ids and per-text counts. Cached per worker across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[bytes]) -> list[list[int]]:
        return [
            tokenizer.encode(text.decode(), add_special_tokens=False).ids
            for text in texts
        ]

    def encode_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = encode(texts.cast(pa.binary()).to_pylist())
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def encode_by_word(
        cache: WordCache, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        ids, lengths = cache.look_up(words)
        return ids, words.totals(lengths)

    first_ids, second_ids, combined_ids = encode(
        [b"one", b"two", b" one \t\n\v\f\rtwo one\n"]
    )
    if combined_ids != first_ids + second_ids + first_ids:
        return encode_by_text
    return partial(
        encode_by_word,
        WordCache(encode, np.min_scalar_type(tokenizer.get_vocab_size())),
    )
