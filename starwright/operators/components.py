"""Connected components by iterative graph contraction.

Each task finds the local components in its chunk of edges and contracts each one to a single node. Two contracted
nodes are adjacent in the next, much smaller graph if their components shared a node. Each component is labelled with
its first node in a new random ordering, so the graph shrinks geometrically even if it is one long path (Bögeholz,
Brand and Todor, 2020).
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import splittable_join
from starwright.sources.scratch import materialize, materialize_with_metrics

# Per-task memory limits: the maximum number of Arrow batches to buffer, and a hard cap on buffered edges regardless of
# the session's batch size. The resulting components do not depend on how the edges are chunked.
MAX_CONCURRENT_BATCHES = 200
EDGES_AT_ONCE = 1_000_000


def connected_components(
    links: DataFrame, batches_per_chunk: int = MAX_CONCURRENT_BATCHES
) -> DataFrame:
    """Assign a `component` label to each `member` in the `group`-`member` links. IDs must be non-negative.

    Two members have the same label if and only if a path of shared groups connects them.
    """
    edges = links.select(
        F.bitwise_not("group").alias("a"), F.col("member").alias("b")
    ).hint("rebalance", "a")
    batch_size = int(
        links.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    chunk_size = (
        min(batches_per_chunk * batch_size, EDGES_AT_ONCE)
        if batch_size > 0
        else EDGES_AT_ONCE
    )
    levels = []
    for iteration in count():
        roots = materialize(_find_local_roots(edges, iteration, chunk_size), "roots")
        leaders = roots.groupBy("node").agg(F.min("root").alias("leader"))
        levels.append(leaders)
        cross_edges = splittable_join(roots, leaders, "node").filter(
            F.col("root") != F.col("leader")
        )
        cross_edges = cross_edges.select(
            F.col("leader").alias("a"), F.col("root").alias("b")
        ).distinct()
        edges, metrics = materialize_with_metrics(
            cross_edges, "edges", edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        # Larger chunks contract more, so reduce the number of tasks as the graph shrinks.
        edges = edges.hint("rebalance", "a").coalesce(
            ceil(metrics["edges"] / chunk_size)
        )
    labels = reduce(_resolve_leaders, reversed(levels)).filter(F.col("node") >= 0)
    return labels.select(
        F.col("node").alias("member"), F.col("leader").alias("component")
    )


def _resolve_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map each node in the `earlier` level to its final leader. A leader missing from `later` is already final."""
    joined = splittable_join(earlier, later.toDF("leader", "final"), "leader", "left")
    return joined.select("node", F.coalesce("final", "leader").alias("leader"))


def _find_local_roots(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Return each `node` with the `root` of its local component, once per edge chunk that contains the node."""

    # Nested so that they are pickled by value and executors do not need this package installed.
    def contract_chunk(chunk: np.ndarray) -> pa.RecordBatch:
        # Index the chunk's nodes 0..n-1 in hash order; `endpoints` holds the two node indices of each edge.
        order = np.argsort(chunk[2:], axis=None).astype(np.int32)
        is_first = np.append(True, np.diff(chunk[2:].take(order)) != 0)
        nodes = chunk[:2].take(order[is_first])
        endpoints = np.empty(chunk[:2].shape, np.int32)
        endpoints.put(order, np.cumsum(is_first, dtype=np.int32) - 1)
        root = np.arange(len(nodes), dtype=np.int32)
        # Union-find: attach each edge's higher endpoint to its lower one, compress paths, and keep cross-tree edges.
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch([nodes, nodes[root]], names=["node", "root"])

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = np.empty((4, chunk_size), np.int64)
        offset = 0
        for batch in batches:
            while batch.num_rows:
                length = min(batch.num_rows, chunk_size - offset)
                chunk[:, offset : offset + length] = [
                    column[:length].to_numpy() for column in batch.columns
                ]
                batch, offset = batch.slice(length), offset + length
                if offset == chunk_size:
                    yield contract_chunk(chunk)
                    offset = 0
        if offset:
            yield contract_chunk(chunk[:, :offset])

    # For a given seed, this hash is a bijection on 64-bit integers, so it permutes the nodes without collisions.
    hashes = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_place")
        for endpoint in ("a", "b")
    ]
    return edges.select("a", "b", *hashes).mapInArrow(
        contract_partition, "node bigint, root bigint"
    )
