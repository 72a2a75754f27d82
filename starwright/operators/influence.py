"""PageRank on a bipartite membership graph: distinct edges with the non-negative integer columns `group` and `member`.

Members and groups are partitioned into blocks, whose edges are cached and never reshuffled. Blocks exchange messages
over channels (the `wire` column). A channel combines all edges from one member to a group block, or from one
high-degree group to a member block. Both blocks list their channels in the same order, so an iteration shuffles one
value per channel in each direction, and no ids. Groups that share members are co-located in the same block, which
leaves far fewer channels than edges.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.graph import (
    PartitionedEdges,
    both_routes,
    member_degrees,
    approximate_communities,
)
from starwright.sources.scratch import checkpoint_with_count, materialize

_ITERATIONS_PER_CHECKPOINT = 5

# High enough to balance the blocks, and low enough for the labels to compress well.
_LABELS_PER_BLOCK = 64

# Per block: the `nodes` with their `degrees` and endpoint counts (`ends`), the channel index of each endpoint
# (`wires`), and the destination blocks (`peers`) with the number of channels to each (`widths`).
_BLOCK_ARRAY_DTYPES = {
    "nodes": "i8",
    "degrees": "i8",
    "ends": "i4",
    "wires": "i4",
    "peers": "i4",
    "widths": "i4",
}


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each `member`'s PageRank `score` after a fixed number of iterations. The scores sum to one.

    In each iteration, members split their score evenly among their groups, and groups split what they received evenly
    among their members.
    """
    with both_routes(edges) as (to_groups, to_members), ExitStack() as cleanup:
        degrees, member_count = checkpoint_with_count(member_degrees(edges))
        uniform_score = 1 / max(member_count, 1)
        num_blocks = to_members.partitions

        def cache_by_block(df: DataFrame) -> DataFrame:
            df = df.repartition(num_blocks, "block").persist()
            cleanup.callback(df.unpersist)
            return df

        assigned_edges = _assign_edge_blocks(to_groups, to_members, degrees)
        high_degree_edges = assigned_edges.filter("wire < 0")
        channels = high_degree_edges.groupBy("block", "peer", "wire", "group").agg(
            F.sum("links").alias("links")
        )
        group_endpoints = cache_by_block(
            assigned_edges.filter("wire >= 0").drop("member").unionByName(channels)
        )
        channels = (
            group_endpoints.filter("wire >= 0")
            .groupBy("block", "peer", "wire")
            .agg(F.sum("links").alias("links"))
        )
        member_endpoints = channels.withColumn("member", F.col("wire")).unionByName(
            high_degree_edges.drop("group")
        )
        member_endpoints = member_endpoints.withColumns(
            {"block": F.col("peer"), "peer": F.col("block")}
        )
        group_blocks = cache_by_block(_pack_blocks(group_endpoints, "group"))
        member_blocks = cache_by_block(
            _pack_blocks(member_endpoints.repartition(num_blocks, "block"), "member")
        )

        messages = _propagate_scores(
            member_blocks, uniform_score, 0, is_last=iterations < 1
        )
        for remaining in reversed(range(iterations)):
            group_messages = _propagate_scores(
                _deliver(messages, group_blocks, num_blocks), 0, 1
            )
            messages = _propagate_scores(
                _deliver(group_messages, member_blocks, num_blocks),
                (1 - damping) * uniform_score,
                damping,
                not remaining,
            )
            if remaining and remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                messages = materialize(messages, "shares")
        return materialize(messages, "scores")


def _assign_edge_blocks(
    to_groups: PartitionedEdges, to_members: PartitionedEdges, degrees: DataFrame
) -> DataFrame:
    """Assign each edge a group `block`, member block (`peer`) and channel (`wire`). These do not affect the scores."""
    num_blocks = to_members.partitions
    chunk_size = to_members.piece_size
    seeds = degrees.withColumn(
        "label", F.pmod(F.hash("node"), num_blocks * _LABELS_PER_BLOCK)
    )
    groups = materialize(
        approximate_communities(to_groups, to_members, seeds), "groups"
    )
    chunk_counts = groups.groupBy("label").agg(
        F.ceil(F.sum("degree") / chunk_size).alias("pieces")
    )
    block = F.pmod(
        F.col("label") + F.pmod(F.xxhash64("node"), F.col("pieces")), num_blocks
    ).cast("int")
    groups = groups.join(F.broadcast(chunk_counts), "label").select(
        "node",
        F.col("node").alias("group"),
        block.alias("block"),
        (F.col("degree") > chunk_size).alias("is_huge"),
    )
    return to_members.send(groups).select(
        "group",
        F.col("node").alias("member"),
        "block",
        F.pmod(F.hash("node"), num_blocks).alias("peer"),
        F.when(F.col("is_huge"), F.bitwise_not("group"))
        .otherwise(F.col("node"))
        .alias("wire"),
        F.lit(1).cast("bigint").alias("links"),
    )


def _pack_blocks(ends: DataFrame, node_col: str) -> DataFrame:
    """Pack the channel endpoints (`ends`) of the nodes in `node_col` into one row of binary arrays per block."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def pack(block: pa.Table) -> pa.Table:
        channel_order = np.lexsort([block["wire"].to_numpy(), block["peer"].to_numpy()])
        peer, channel, node, edge_counts = (
            block[name].to_numpy()[channel_order]
            for name in ("peer", "wire", node_col, "links")
        )
        is_channel_start = np.append(
            True, (peer[1:] != peer[:-1]) | (channel[1:] != channel[:-1])
        )
        peers, channel_counts = np.unique(peer[is_channel_start], return_counts=True)
        node_order = np.argsort(node, kind="stable")
        nodes, offsets, endpoint_counts = np.unique(
            node[node_order], return_index=True, return_counts=True
        )
        degrees = np.add.reduceat(edge_counts[node_order], offsets)
        channel_indices = np.cumsum(is_channel_start)[node_order] - 1
        arrays = zip(
            _BLOCK_ARRAY_DTYPES.items(),
            (nodes, degrees, endpoint_counts, channel_indices, peers, channel_counts),
        )
        packed = {
            name: [array.astype(dtype).tobytes()] for (name, dtype), array in arrays
        }
        return pa.table({"block": block["block"][:1], **packed})

    schema = ", ".join(
        ["block int", *(f"{name} binary" for name in _BLOCK_ARRAY_DTYPES)]
    )
    # Materialize to truncate the lineage; otherwise every iteration's plan would repeat the block assignment.
    return materialize(ends.groupBy("block").applyInArrow(pack, schema), "layout")


def _deliver(sent: DataFrame, layouts: DataFrame, blocks: int) -> DataFrame:
    """Join each block to an `inbox` of the score contributions sent by its peers, in channel order."""
    inbox = F.sort_array(F.collect_list(F.struct("peer", "shares")))["shares"].alias(
        "inbox"
    )
    return layouts.join(
        sent.repartition(blocks, "block")
        .groupBy("block")
        .agg(inbox)
        .hint("shuffle_hash"),
        "block",
    )


def _propagate_scores(
    layouts: DataFrame, base_score: float, factor: float, is_last: bool = False
) -> DataFrame:
    """Score each node as `base_score` plus `factor` times the sum of its incoming contributions.

    Returns the scores if `is_last`, and otherwise messages that split each score evenly among the node's edges.
    """

    def propagate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            nodes, degrees, endpoint_counts, channel_indices, peers, channel_counts = (
                np.frombuffer(block[name], _BLOCK_ARRAY_DTYPES[name])
                for name in _BLOCK_ARRAY_DTYPES
            )
            scores = np.full(len(nodes), base_score, float)
            if "inbox" in block:
                incoming = np.frombuffer(b"".join(block["inbox"]))
                scores += factor * np.add.reduceat(
                    incoming[channel_indices],
                    np.cumsum(endpoint_counts) - endpoint_counts,
                )
            if is_last:
                yield pa.record_batch({"member": nodes, "score": scores})
                continue
            outgoing = np.split(
                np.bincount(
                    channel_indices, np.repeat(scores / degrees, endpoint_counts)
                ),
                np.cumsum(channel_counts)[:-1],
            )
            sender = np.full_like(peers, block["block"])
            yield pa.record_batch(
                {
                    "block": peers,
                    "peer": sender,
                    "shares": [part.tobytes() for part in outgoing],
                }
            )

    schema = (
        "member bigint, score double"
        if is_last
        else "block int, peer int, shares binary"
    )
    return layouts.mapInArrow(propagate, schema)
