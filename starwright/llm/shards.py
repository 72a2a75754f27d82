"""Sharded corpus-wide hash queries that shuffle packed arrays instead of one row per hash.

Rows are partitioned into blocks, and the hash space is range-partitioned into the same number of shards. A block sends
each shard one packed message for its distinct hashes in that range and receives one value per hash, so a hot key costs
only one entry per block. Block and shard counts scale with the input to keep the work per task constant. Once shards
outnumber a block's hashes, a message holds a single entry and the cost is the same as one row per hash.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import segments_to_binary, flatten_bytes
from starwright.llm.corpus import prepare_workers
from starwright.operators.frames import union_all
from starwright.session import shuffle_partitions

HASHES_PER_BLOCK = 1_000_000

_MESSAGE_SCHEMA = "block bigint, shard bigint, payload binary"


@dataclass(frozen=True)
class Blocks:
    """Rows partitioned into blocks, along with the replies to their previous queries."""

    rows: DataFrame
    count: int
    replies: tuple[DataFrame, ...] = ()
    reply_types: tuple[DTypeLike, ...] = ()

    @classmethod
    def deal(cls, rows: DataFrame, estimated_hash_count: int) -> "Blocks":
        """Hash-partition `rows` into enough blocks for a total of `estimated_hash_count` hashes."""
        prepare_workers(rows.sparkSession)
        num_blocks = max(
            shuffle_partitions(rows.sparkSession),
            ceil(estimated_hash_count / HASHES_PER_BLOCK),
        )
        return cls(
            rows.withColumn(
                "block", F.pmod(F.xxhash64(*rows.columns), num_blocks)
            ).repartition("block"),
            num_blocks,
        )

    def ask(
        self,
        build_query: Callable[..., tuple[np.ndarray, np.ndarray]],
        entry_type: DTypeLike,
        evaluate_query: Callable[[np.ndarray], np.ndarray],
        reply_type: DTypeLike,
    ) -> "Blocks":
        """Query the shards and return a copy with their replies appended.

        `build_query` takes a block's rows, in any order, and its previous replies, and returns ascending hashes with
        one entry each. `evaluate_query` takes all entries sent to one shard and returns one value per entry.
        """
        num_shards = self.count

        def build_requests(block: pa.Table, *previous_replies: np.ndarray) -> pa.Table:
            hashes, entries = build_query(block, *previous_replies)
            shard_ids = ((hashes >> 32) * np.uint64(num_shards) >> 32).view(np.int64)
            shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
            payloads = segments_to_binary(
                entries, np.append(shard_starts, len(shard_ids))
            )
            block_ids = pa.repeat(block["block"][0], len(shard_starts))
            return pa.table(
                {
                    "block": block_ids,
                    "shard": shard_ids[shard_starts],
                    "payload": payloads,
                }
            )

        def build_replies(requests: pa.Table) -> pa.Table:
            data, offsets = flatten_bytes(requests["payload"])
            values = evaluate_query(np.frombuffer(data, entry_type)).astype(reply_type)
            payloads = segments_to_binary(
                values, offsets // np.dtype(entry_type).itemsize
            )
            return requests.select(["block", "shard"]).append_column(
                "payload", payloads
            )

        replies = (
            self.apply(build_requests, _MESSAGE_SCHEMA)
            .groupBy("shard")
            .applyInArrow(build_replies, _MESSAGE_SCHEMA)
        )
        # Repartition the replies so that later stages can reuse the shuffle output.
        tagged_replies = replies.withColumn(
            "question", F.lit(len(self.replies))
        ).repartition("block")
        return replace(
            self,
            replies=(*self.replies, tagged_replies),
            reply_types=(*self.reply_types, reply_type),
        )

    def apply(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block's rows and reply arrays. Each array follows the order of the queried hashes."""
        if not self.replies:
            return self.rows.groupBy("block").applyInArrow(
                lambda block: func(block), schema
            )
        reply_types = self.reply_types

        def apply_with_replies(block: pa.Table, replies: pa.Table) -> pa.Table:
            sorted_replies = replies.sort_by("shard")
            reply_arrays = [
                np.frombuffer(
                    flatten_bytes(
                        sorted_replies["payload"].filter(
                            pc.equal(sorted_replies["question"], query_id)
                        )
                    )[0],
                    dtype,
                )
                for query_id, dtype in enumerate(reply_types)
            ]
            return func(block, *reply_arrays)

        cogrouped = self.rows.groupBy("block").cogroup(
            union_all(self.replies).groupBy("block")
        )
        return cogrouped.applyInArrow(apply_with_replies, schema)
