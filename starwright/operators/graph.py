"""Iterative algorithms on a bipartite graph, given as distinct links with integer `group` and `member` columns.

Two members are neighbours if they share a group. Member pairs are never materialized; messages pass from members to
groups and back, so each step costs at most one pass over the links regardless of group size. Steps are checkpointed
to shared storage, which truncates lineage and limits recomputation after an executor is lost.
"""

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from decimal import Decimal
from functools import partial
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.frames import union_all
from starwright.operators.joins import join_by_size
from starwright.operators.sizing import sized_for_rows
from starwright.session import run_concurrently, shuffle_partitions
from starwright.sources.scratch import (
    checkpoint_with_count,
    materialize,
    materialize_with_metrics,
)

MIN_LINKS_PER_PARTITION = 25_000

# A node is salted if its links would otherwise exceed this fraction of a partition.
_MAX_PARTITION_SHARE = 0.25

# Size of a row containing a single integer node ID.
_NODE_BYTES = 16

# Members and groups above these degrees are increasingly weak signals of community membership.
_ORDINARY_MEMBER_DEGREE = 100
_ORDINARY_GROUP_DEGREE = 16
_FULL_VOTE = 10_000

# A tally caches its early counts while they have many voters. Later counts are small and are compacted periodically.
MANY_VOTERS = 10_000
_MAX_CACHED_TALLIES = 6
_MAX_SMALL_TALLIES = 3


class PartitionedEdges:
    """Directed edges, partitioned once by source node and cached so that only node values are shuffled.

    To mitigate skew, the edges of each hub (high-degree node) are salted across several partitions, and its value is
    replicated to each of them. There can be only a few hubs per partition, so the hub table is small.
    """

    def __init__(
        self, links: DataFrame, source: str, target: str, link_count: int
    ) -> None:
        default_partitions = shuffle_partitions(links.sparkSession)
        self.partitions = min(
            default_partitions, link_count // MIN_LINKS_PER_PARTITION + 1
        )
        self._matches_shuffles = self.partitions == default_partitions
        self.piece_size = (
            max(link_count / self.partitions, MIN_LINKS_PER_PARTITION)
            * _MAX_PARTITION_SHARE
        )
        edges = links.select(F.col(source).alias("node"), F.col(target).alias("target"))
        salt_counts = edges.groupBy("node").agg(
            F.ceil(F.count("*") / self.piece_size).cast("int").alias("pieces")
        )
        self._hubs, self._hub_count = checkpoint_with_count(
            salt_counts.filter("pieces > 1")
        )
        self.keys = ["node", "piece"] if self._hub_count else ["node"]
        self.is_hub = F.col("piece") > 0 if self._hub_count else F.lit(False)
        self._links = (
            self.gather(edges, "target").sortWithinPartitions("target").persist()
        )

    def gather(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Repartition rows keyed by source `node` on `keys`, salting hub rows by a hash of `spread_by`."""
        salted = self._with_piece(
            rows, lambda salt_count: F.pmod(F.hash(spread_by), salt_count)
        )
        return salted.repartition(self.partitions, *self.keys)

    def send(self, messages: DataFrame) -> DataFrame:
        """Emit each message once per outgoing edge of its `node`, replacing `node` with the edge's target."""
        payload = [column for column in messages.columns if column != "node"]
        messages = self._with_piece(
            messages, lambda salt_count: F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        if not self._matches_shuffles:
            messages = messages.repartition(self.partitions, *self.keys)
        return self._links.join(messages.hint("shuffle_hash"), self.keys).selectExpr(
            "target AS node", *payload
        )

    def release(self) -> None:
        self._links.unpersist()

    def _with_piece(
        self, rows: DataFrame, salt_func: Callable[[Column], Column]
    ) -> DataFrame:
        if not self._hub_count:
            return rows
        salted = join_by_size(
            rows, self._hubs, 2 * self._hub_count * _NODE_BYTES, "node", "left"
        )
        salted = salted.withColumn("piece", salt_func(F.coalesce("pieces", F.lit(1))))
        return salted.withColumn(
            "piece", F.col("piece") + F.isnotnull("pieces").cast("int")
        ).drop("pieces")


@contextmanager
def both_routes(links: DataFrame) -> Iterator[list[PartitionedEdges]]:
    """Yield the member-to-group and group-to-member edges, with tasks sized for the link count inside the context."""
    spark = links.sparkSession
    link_count = links.count()
    build_edges = partial(PartitionedEdges, links, link_count=link_count)
    with sized_for_rows(spark, link_count):
        edge_sets = run_concurrently(
            spark,
            partial(build_edges, "member", "group"),
            partial(build_edges, "group", "member"),
        )
        try:
            yield edge_sets
        finally:
            for edges in edge_sets:
                edges.release()


def compute_hop_distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the members reachable from any `member` in `sources`, with their shortest distance in `hops`.

    The breadth-first search alternates between member and group levels. Links only connect adjacent levels, so
    excluding the previous frontier is enough and no global visited set is needed.
    """
    is_new = F.every("is_new").alias("is_new")
    previous_frontier, (frontier, frontier_size) = None, checkpoint_with_count(
        sources.select("member")
    )
    member_levels = []
    for depth, (source_column, target_column) in enumerate(
        cycle([("member", "group"), ("group", "member")])
    ):
        if source_column == "member":
            member_levels.append(frontier.withColumn("hops", F.lit(depth // 2)))
        if not frontier_size:
            break
        frontier_links = join_by_size(
            links, frontier, frontier_size * _NODE_BYTES, source_column, "left_semi"
        )
        candidates = frontier_links.selectExpr(target_column, "true AS is_new")
        if previous_frontier is not None:
            candidates = candidates.union(
                previous_frontier.selectExpr(target_column, "false")
            )
        unvisited = (
            candidates.groupBy(target_column)
            .agg(is_new)
            .filter("is_new")
            .select(target_column)
        )
        previous_frontier, (frontier, frontier_size) = frontier, checkpoint_with_count(
            unvisited
        )
    return union_all(member_levels)


def propagate_labels(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Assign each `member` a community `label`, starting from a distinct integer `label` per member in `seeds`.

    Each group starts with the label of its highest-degree member within `_ORDINARY_MEMBER_DEGREE`. Members and groups
    then alternately adopt the label with the most votes across their links (Raghavan, Albert and Kumara, 2007). Votes
    from high-degree members and groups are damped so that their labels do not dominate the graph. Votes are integers,
    so the result is deterministic.

    Iteration stops when no label changes. Labels cannot oscillate: the two sides update alternately, and each update
    either increases the total weight of links whose endpoints share a label or wins a tiebreak.
    After the first round, only changed nodes send messages, retracting their old votes and casting new ones.
    """
    members = member_degrees(links).join(
        seeds.withColumnRenamed("member", "node"), "node"
    )
    vote_deltas = F.stack(F.lit(2), "label", "votes", "former", -F.col("votes")).alias(
        "label", "votes"
    )
    with (
        both_routes(links) as (to_groups, to_members),
        closing(_VoteTally(to_groups)) as member_tally,
        closing(_VoteTally(to_members)) as group_tally,
    ):
        initial_labels = _assign_labels_by_vote(
            to_groups, to_members, members, _initial_vote()
        )
        initial_labels, metrics = materialize_with_metrics(
            initial_labels, "opening", nodes=F.count("*")
        )
        changed = initial_labels.withColumn(
            "former", F.lit(None).cast(seeds.schema["label"].dataType)
        )
        phases = [
            (to_members, member_tally, _ORDINARY_GROUP_DEGREE),
            (to_groups, group_tally, _ORDINARY_MEMBER_DEGREE),
        ]
        for step, (edges, tally, degree_threshold) in enumerate(cycle(phases)):
            messages = edges.send(
                changed.select(
                    "node",
                    "label",
                    "former",
                    _damped_vote(degree_threshold).alias("votes"),
                )
            )
            tally.add(
                messages.select("node", vote_deltas).filter(F.isnotnull("label")),
                metrics["nodes"],
            )
            updates = tally.moves()
            if step == 1:
                # The first group count replaces the initial vote, which is not recorded in any tally.
                updates = updates.drop("former").join(
                    initial_labels.selectExpr("node", "label AS former"), "node"
                )
                updates = updates.filter("label != former")
            changed, metrics = materialize_with_metrics(
                updates, "moves", nodes=F.count("*")
            )
            if not metrics["nodes"]:
                break
        return materialize(
            member_tally.winners().select(F.col("node").alias("member"), "label"),
            "labels",
        )


def approximate_communities(
    to_groups: PartitionedEdges, to_members: PartitionedEdges, members: DataFrame
) -> DataFrame:
    """Return each group's `node`, `degree` and `label` after three label propagation steps starting from `members`."""
    groups = _assign_labels_by_vote(to_groups, to_members, members, _initial_vote())
    members = _assign_labels_by_vote(
        to_members, to_groups, groups, _damped_vote(_ORDINARY_GROUP_DEGREE)
    )
    return _assign_labels_by_vote(
        to_groups, to_members, members, _damped_vote(_ORDINARY_MEMBER_DEGREE)
    )


class _VoteTally:
    """Votes received by the source nodes of `edges`, stored as an initial full count followed by deltas.

    Large counts are cached and co-partitioned, so summing them does not shuffle them again.
    """

    def __init__(self, edges: PartitionedEdges) -> None:
        self._routes = edges
        self._counts: list[DataFrame] = []
        self._cached = 0

    def add(self, votes: DataFrame, voter_count: int) -> None:
        uncached = self._counts[self._cached :]
        if len(uncached) >= _MAX_SMALL_TALLIES:
            compacted = (
                union_all(uncached)
                .groupBy("node", "label")
                .agg(*_sums("votes", "degree"))
            )
            self._counts[self._cached :] = [
                materialize(compacted.filter("votes != 0 OR degree != 0"), "votes")
            ]
        # The first batch has one vote row per link, so degrees are taken from that batch only.
        is_first = F.lit(not self._counts).cast("bigint")
        if (
            voter_count >= MANY_VOTERS
            and not uncached
            and self._cached < _MAX_CACHED_TALLIES
        ):
            count_df = (
                _count_votes(self._routes, votes)
                .withColumn("degree", F.col("degree") * is_first)
                .persist()
            )
            self._cached += 1
        else:
            count_df = materialize(votes, "votes").withColumn("degree", is_first)
        self._counts.append(count_df)

    def moves(self) -> DataFrame:
        """Return each `node` whose `label` changed in the latest count, with its `degree` and any `former` label."""
        keys = self._routes.keys
        is_hub = self._routes.is_hub
        votes = self._votes()
        if 0 < self._cached < len(self._counts):
            affected_keys = (
                self._routes.gather(self._counts[-1], "label").groupBy(*keys).count()
            )
            votes = votes.join(affected_keys.hint("shuffle_hash"), keys, "left").filter(
                F.isnotnull("count") | is_hub
            )
        totals = self._totals(votes).withColumn(
            "former", F.when(F.col("former_votes") > 0, F.col("label"))
        )
        agg_exprs = [
            *_top_label_aggregates("label", "votes"),
            *_top_label_aggregates("former", "former_votes"),
            F.sum("degree").alias("degree"),
        ]
        has_changed = ~F.col("label").eqNullSafe(F.col("former"))
        partials = totals.groupBy(*keys).agg(*agg_exprs).filter(has_changed | is_hub)
        return (
            partials.groupBy("node")
            .agg(*agg_exprs)
            .filter(has_changed)
            .select("node", "label", "former", "degree")
        )

    def winners(self) -> DataFrame:
        return _select_top_labels(self._routes, self._totals(self._votes()))

    def close(self) -> None:
        for count_df in self._counts[: self._cached]:
            count_df.unpersist()

    def _votes(self) -> DataFrame:
        count_dfs = [
            count_df.withColumn("former_votes", F.col("votes"))
            for count_df in self._counts[:-1]
        ]
        count_dfs.append(
            self._counts[-1].withColumn("former_votes", F.lit(0).cast("bigint"))
        )
        if uncached := count_dfs[self._cached :]:
            count_dfs[self._cached :] = [
                self._routes.gather(union_all(uncached), "label")
            ]
        return union_all(count_dfs)

    def _totals(self, votes: DataFrame) -> DataFrame:
        return votes.groupBy(*self._routes.keys, "label").agg(
            *_sums("votes", "former_votes", "degree")
        )


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def member_degrees(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("member").alias("node")).agg(
        F.count("*").alias("degree")
    )


def _damped_vote(degree_threshold: int) -> Column:
    return F.ceil(_FULL_VOTE * F.least(F.lit(1.0), degree_threshold / F.col("degree")))


def _initial_vote() -> Column:
    return F.when(
        F.col("degree") <= _ORDINARY_MEMBER_DEGREE, F.col("degree")
    ).otherwise(0)


def _assign_labels_by_vote(
    edges: PartitionedEdges,
    reverse_edges: PartitionedEdges,
    voters: DataFrame,
    weight: Column,
) -> DataFrame:
    """Return each target node with its `degree` and the `label` with the highest weighted vote."""
    votes = edges.send(voters.select("node", "label", weight.alias("votes")))
    return _select_top_labels(reverse_edges, _count_votes(reverse_edges, votes))


def _count_votes(edges: PartitionedEdges, votes: DataFrame) -> DataFrame:
    grouped = edges.gather(votes, "label").groupBy(*edges.keys, "label")
    return grouped.agg(F.sum("votes").alias("votes"), F.count("*").alias("degree"))


def _select_top_labels(edges: PartitionedEdges, totals: DataFrame) -> DataFrame:
    agg_exprs = [
        *_top_label_aggregates("label", "votes"),
        F.sum("degree").alias("degree"),
    ]
    return (
        totals.groupBy(*edges.keys)
        .agg(*agg_exprs)
        .groupBy("node")
        .agg(*agg_exprs)
        .drop("votes")
    )


def _top_label_aggregates(label: str, votes: str) -> list[Column]:
    """Return aggregate expressions for the top-voted label and its vote count. A hash of the label breaks ties."""
    # Use exact decimal arithmetic so that a recount selects the same label that was propagated.
    score = F.col(votes).cast("decimal(17)") * F.lit(Decimal(2**64)) + F.xxhash64(label)
    return [F.max_by(label, score).alias(label), F.max(votes).alias(votes)]
