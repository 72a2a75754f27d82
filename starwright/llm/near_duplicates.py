"""Near-duplicate document clustering using a multi-index Hamming join on b-bit MinHash signatures.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes whose signatures are within the Hamming threshold share an index key. Nodes that share a key are assigned to
   the candidate group of its minimum node (the pivot), which consolidates the many keys that similar nodes share.
3. Each candidate group is compared in tiles of bounded size: first by signature, then by full shingle set.
4. For oversized groups, which need several tiles, a first pass connects most members in linear time. Each member
   outside the largest component is then compared with all others, unless its unique shingles already rule out a match.

A candidate pair is therefore skipped only if it is already connected, and only a spanning forest of edges is written.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.llm.arrays import (
    HashGroups,
    segments_to_binary,
    reduce_segments,
    splitmix64_finalize,
    segment_sums,
)
from starwright.llm.corpus import (
    apply_text_udf,
    row_key,
    semi_join_by_key,
    anti_join_by_key,
    sanitized_text,
)
from starwright.llm.shards import Blocks
from starwright.llm.shingles import shingle_sets
from starwright.llm.tiles import Likeness, confirmed_links, having_close_signature
from starwright.operators.components import connected_components
from starwright.operators.joins import splittable_join
from starwright.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Approximate number of documents per tile. Each additional 1,000 shingles in a document counts as another document.
TILE_SIZE = 256
_SHINGLES_PER_DOCUMENT = 1000

_KEY_ENTRY_DTYPE = np.dtype([("key", "<u8"), ("node", "<i8")])
_SHINGLE_ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("is_shared", "?")])


def classify_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning `row_key`, `doc_id`, `n_shingles`, `component_id` and `kept` per input row.

    Each document is represented by its set of `shingle_words`-word shingles, split on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Two documents match if their Jaccard similarity, verified on the
    full sets, is at least `similarity`. The false negative rate is one in a million at the threshold and far lower
    above it. `component_id` is the smallest `doc_id` in the connected component, and that document is marked `kept`.

    A text without words has no shingles and no matches. Duplicate rows get the same result. A null `doc_id` sorts last,
    and if two texts in a cluster share an id, only one is kept. `tile_size` affects performance, never the result.

    Null text is treated as empty. Texts are never truncated, other columns are ignored, and empty input returns no
    rows.
    """
    likeness = Likeness.of(shingle_words, similarity)
    sketch = apply_text_udf(
        partial(_compute_signatures, likeness),
        "struct<n_shingles bigint, set_hash binary, signature binary>",
    )
    sketched = docs.select(
        row_key(docs).alias("row_key"), sketch.alias("sketch")
    ).select("row_key", "sketch.*")
    sketches = materialize(sketched, "sketches")
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_hash", "n_shingles", "signature")
        .agg(_first_row())
    )
    numbered = distinct_sets.withColumn("node", F.monotonically_increasing_id())
    nodes, metrics = materialize_with_metrics(numbered, "nodes", count=F.count("*"))

    candidate_groups = materialize(
        _find_candidate_groups(nodes, metrics["count"], likeness), "neighbourhoods"
    )
    labelled = _with_component_labels(
        nodes, _find_components(docs, nodes, candidate_groups, likeness, tile_size)
    )
    canonical_rows = labelled.groupBy("label").agg(_first_row("keeper"))
    clusters = splittable_join(
        labelled.select("set_hash", "label"), canonical_rows, "label"
    )
    canonical_key = F.coalesce("keeper", "row_key")
    return splittable_join(sketches, clusters, "set_hash", "left").select(
        "row_key",
        "row_key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("row_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep one row of `docs` per cluster, preserving all columns. Exact duplicate rows are also deduplicated."""
    row_counts = (
        classify_near_duplicates(docs, shingle_words, similarity)
        .groupBy("row_key", "kept")
        .count()
    )
    affected, metrics = materialize_with_metrics(
        row_counts.filter("NOT kept OR count > 1"), "affected", kept=F.count_if("kept")
    )
    unaffected = anti_join_by_key(docs, affected)
    if not metrics["kept"]:
        return unaffected
    return unaffected.union(
        semi_join_by_key(docs, affected.filter("kept")).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _first_row(name: str = "row_key") -> Column:
    return F.min(F.struct(F.col("row_key.doc_id").isNull(), "row_key"))[
        "row_key"
    ].alias(name)


def _compute_signatures(
    likeness: Likeness, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    shingles, offsets = shingle_sets(texts, likeness.shingle_words)
    set_hashes = np.column_stack(
        [
            segment_sums(shingles, offsets),
            segment_sums(splitmix64_finalize(shingles), offsets),
        ]
    )
    row_offsets = np.arange(len(offsets))
    return {
        "n_shingles": np.diff(offsets),
        "set_hash": segments_to_binary(set_hashes, row_offsets),
        "signature": segments_to_binary(
            likeness.index.sign(shingles, offsets), row_offsets
        ),
    }


def _find_candidate_groups(
    nodes: DataFrame, n_nodes: int, likeness: Likeness
) -> DataFrame:
    """Pair each `node` with the `pivot` of every index key it shares with another node."""
    keys_per_node = likeness.index.keys_per_signature

    def compute_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = likeness.index.keys(likeness.signatures(block["signature"]))
        return keys.ravel(), np.repeat(block["node"].to_numpy(), keys_per_node)

    def find_local_pivots(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, node_ids = compute_keys(block)
        groups = HashGroups(keys)
        entries = np.empty(len(groups.sizes), _KEY_ENTRY_DTYPE)
        entries["key"], entries["node"] = keys[groups.firsts], _least(groups, node_ids)
        return entries["key"], entries

    def compute_pivot_deltas(entries: np.ndarray) -> np.ndarray:
        """Return each key's block-local minimum node minus its global minimum, which is usually 0 and compresses well."""
        groups = HashGroups(np.ascontiguousarray(entries["key"]))
        return entries["node"] - groups.spread(_least(groups, entries["node"]))

    def assign_pivots(block: pa.Table, deltas: np.ndarray) -> pa.Table:
        keys, node_ids = compute_keys(block)
        groups = HashGroups(keys)
        pivots = groups.spread(_least(groups, node_ids) - deltas)
        assignments = pa.table({"pivot": pivots, "node": node_ids}).filter(
            pivots != node_ids
        )
        return assignments.group_by(["pivot", "node"], use_threads=False).aggregate([])

    assignments = (
        Blocks.deal(nodes.select("node", "signature"), n_nodes * keys_per_node)
        .ask(find_local_pivots, _KEY_ENTRY_DTYPE, compute_pivot_deltas, np.int64)
        .apply(assign_pivots, "pivot bigint, node bigint")
    )
    return assignments.select(
        "pivot", F.explode(F.array("pivot", "node")).alias("node")
    ).distinct()


def _least(groups: HashGroups, values: np.ndarray) -> np.ndarray:
    return reduce_segments(np.minimum, values[groups.order], groups.bounds)


def _find_components(
    docs: DataFrame,
    nodes: DataFrame,
    candidate_groups: DataFrame,
    likeness: Likeness,
    tile_size: int,
) -> DataFrame:
    """Return the connected `component` of each node (`member`) that has at least one match."""
    members = candidate_groups.join(nodes.drop("set_hash"), "node")
    tile_counts = members.groupBy("pivot").agg(
        _required_tile_count(F.lit(True), tile_size).alias("tiles")
    )
    members = materialize(splittable_join(members, tile_counts, "pivot"), "members")
    oversized_groups = members.filter("tiles > 1")
    small_groups = members.filter("tiles = 1")
    signature_matches = _map_tiles(
        small_groups,
        ["pivot"],
        small_groups.columns,
        partial(having_close_signature, likeness),
        small_groups.schema,
    )
    candidates = materialize(signature_matches, "close").unionByName(oversized_groups)

    candidate_docs = semi_join_by_key(docs, candidates)
    texts = materialize(
        candidate_docs.select(
            row_key(candidate_docs).alias("row_key"), sanitized_text().alias("text")
        ).distinct(),
        "texts",
    )

    def find_edges(tiled: DataFrame) -> DataFrame:
        fields = ["node", "label", "signature", "text"]
        verify_fn = partial(confirmed_links, likeness)
        return _map_tiles(
            tiled.join(texts, "row_key"),
            ["pivot", "tile"],
            fields,
            verify_fn,
            "a bigint, b bigint",
        )

    # Assign each member of an oversized group to two random tiles so that components can merge across tiles.
    tile_ids = [
        F.pmod(F.xxhash64("pivot", "node", F.lit(salt)), 2 * F.col("tiles") - 1)
        for salt in (0, 1)
    ]
    tiled = candidates.withColumns(
        {
            "tile": F.explode(F.array_distinct(F.array(*tile_ids))),
            "label": F.col("node"),
        }
    )
    edges = materialize(find_edges(tiled), "links")
    components = _materialize_components(edges)
    if oversized_groups.isEmpty():
        return components

    remaining_candidates = materialize(
        _with_component_labels(
            _prune_candidates(oversized_groups, texts, likeness), components
        ),
        "hopeful",
    )
    new_edges, metrics = materialize_with_metrics(
        find_edges(_build_remaining_tiles(remaining_candidates, tile_size)),
        "links",
        n=F.count("*"),
    )
    return (
        _materialize_components(edges.union(new_edges)) if metrics["n"] else components
    )


def _required_tile_count(condition: Column, tile_size: int) -> Column:
    """Count the tiles needed for members matching `condition`, allowing a few per tile regardless of their length."""
    weight = F.sum(
        F.when(
            condition, F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT)
        ).otherwise(0)
    )
    return F.least(F.ceil(weight / tile_size), F.ceil(F.count_if(condition) / 4))


def _map_tiles(
    members: DataFrame,
    tile_keys: list[str],
    fields: list[str],
    compare_fn: Callable[[pa.ListArray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    tiles = (
        members.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(F.collect_list(F.struct(*fields)).alias("members"))
    )
    return tiles.select("members").mapInArrow(
        lambda batches: (compare_fn(batch["members"]) for batch in batches), schema
    )


def _materialize_components(edges: DataFrame) -> DataFrame:
    memberships = edges.select(
        F.col("a").alias("group"), F.explode(F.array("a", "b")).alias("member")
    )
    return materialize(connected_components(memberships), "components")


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `label` column identifying each node's connected component."""
    joined = nodes.join(components, F.col("node") == F.col("member"), "left")
    return joined.select(*nodes.columns, F.coalesce("component", "node").alias("label"))


def _prune_candidates(
    oversized_groups: DataFrame, texts: DataFrame, likeness: Likeness
) -> DataFrame:
    """Keep the members that could meet the similarity threshold against the smallest shingle set in their group.

    A shingle that is unique to one member across all oversized groups cannot be in any pair's intersection. This bound
    prunes documents that only share a passage, as well as copies with too many unique edits.
    """
    nodes = oversized_groups.select("node", "row_key", "n_shingles").distinct()

    def compute_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return shingle_sets(block["text"].combine_chunks(), likeness.shingle_words)

    def deduplicate_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, _ = compute_shingles(block)
        groups = HashGroups(shingles)
        entries = np.empty(len(groups.sizes), _SHINGLE_ENTRY_DTYPE)
        entries["shingle"], entries["is_shared"] = (
            shingles[groups.firsts],
            groups.sizes > 1,
        )
        return entries["shingle"], entries

    def is_shared(entries: np.ndarray) -> np.ndarray:
        groups = HashGroups(np.ascontiguousarray(entries["shingle"]))
        return groups.spread(groups.sizes > 1) | entries["is_shared"]

    def count_shared(block: pa.Table, shared_mask: np.ndarray) -> pa.Table:
        shingles, offsets = compute_shingles(block)
        return pa.table(
            {
                "node": block["node"],
                "shared": segment_sums(
                    HashGroups(shingles).spread(shared_mask), offsets
                ),
            }
        )

    shared_counts = (
        Blocks.deal(
            nodes.join(texts, "row_key").select("node", "text"),
            nodes.agg(F.sum("n_shingles")).first()[0],
        )
        .ask(deduplicate_shingles, _SHINGLE_ENTRY_DTYPE, is_shared, bool)
        .apply(count_shared, "node bigint, shared bigint")
    )
    n_shared = F.col("shared")
    n_shingles = F.col("n_shingles")
    members = materialize(
        oversized_groups.join(shared_counts, "node").filter(
            likeness.is_reached(n_shared, n_shingles, n_shared)
        ),
        "members",
    )
    min_sizes = members.groupBy("pivot").agg(F.min(n_shingles).alias("smallest"))
    return splittable_join(members, min_sizes, "pivot").filter(
        likeness.is_reached(n_shared, n_shingles, F.col("smallest"))
    )


def _build_remaining_tiles(oversized_groups: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component with every other group member.

    Members outside that component are hashed into blocks 0, 1, ... and the rest into -1, -2, ...; a tile is a pair of
    blocks.
    """
    largest_components = (
        oversized_groups.groupBy("pivot", "label").count().groupBy("pivot")
    )
    largest_components = largest_components.agg(
        F.max(F.struct("count", "label"))["label"].alias("core"),
        F.count("*").alias("components"),
    )
    members = splittable_join(
        oversized_groups, largest_components.filter("components > 1"), "pivot"
    )
    is_outside_largest = F.col("label") != F.col("core")
    block_size = max(1, tile_size // 2)
    block_counts = members.groupBy("pivot").agg(
        _required_tile_count(is_outside_largest, block_size).alias("outer"),
        _required_tile_count(~is_outside_largest, block_size).alias("inner"),
    )
    node_hash = F.xxhash64("node")
    block_id = F.when(is_outside_largest, F.pmod(node_hash, "outer")).otherwise(
        -1 - F.pmod(node_hash, "inner")
    )
    partner_block_ids = F.sequence(
        F.when(is_outside_largest, -F.col("inner")).otherwise(0), F.col("outer") - 1
    )
    paired = splittable_join(members, block_counts, "pivot").withColumn(
        "partner", F.explode(partner_block_ids)
    )
    return paired.withColumn("tile", F.sort_array(F.array(block_id, "partner")))
