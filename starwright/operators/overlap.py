"""Exact set similarity self-join that avoids generating pairs for frequent items.

Two sets that share at least `t` items must share one that is not among either set's `t - 1` most frequent items (the
prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Each set therefore defers that many of its frequent items.
Candidate pairs are generated from the remaining items, and deferred items are looked up only for pairs that can still
reach the threshold. An item that occurs in a third of all sets is deferred by all of them and generates no pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.measures import Measure, row_parts, values
from starwright.operators.cube import roll_up
from starwright.operators.frames import union_all
from starwright.operators.joins import estimate_hot_keys, salted_join, splittable_join
from starwright.operators.ranking import top_per_group
from starwright.operators.sizing import sized_for_rows
from starwright.session import shuffle_partitions
from starwright.sources.scratch import materialize, materialize_with_metrics

# Up to this frequency, pairing an item's owners is cheaper than looking the item up later.
COMMON_FREQUENCY = 24

# If more sets than this share an item after prefix filtering, its pairs are spread over several tasks.
TILE_SIZE = 1_024

# Keeps each set's deferred list short. Deferring fewer items than allowed is safe, as it only adds candidates.
_MAX_DEFERRED = 512

_SHARED_COUNT = Measure("shared", "count")
_PAIR_COLUMNS = ["a", "b", "sizes"]


@dataclass(frozen=True)
class OverlapThreshold:
    """The minimum intersection size and Jaccard similarity for a pair of sets."""

    min_shared: int
    min_jaccard: float = 0.0

    def __post_init__(self) -> None:
        if self.min_shared < 1 or not 0 <= self.min_jaccard <= 1:
            raise ValueError(
                "min_shared must be positive and min_jaccard between 0 and 1"
            )

    def needed_by(self, size: Column) -> Column:
        """Return the minimum overlap a set of this size needs with any match. Floating-point error only lowers it."""
        return F.greatest(
            F.lit(self.min_shared), F.ceil(size * (self.min_jaccard * (1 - 1e-12)))
        )

    def needed_by_pair(self, sizes: Column) -> Column:
        return self.needed_by(sizes / (1 + self.min_jaccard))


def find_overlapping_pairs(
    links: DataFrame,
    threshold: OverlapThreshold,
    item_values: DataFrame | None = None,
    measures: Sequence[Measure] = (),
) -> DataFrame:
    """Return owner pairs `a` < `b` that meet the threshold, with `shared`, `jaccard` and `measures` over shared items.

    `links` must be unique on `owner` and `item`. The measures read `item_values`, which has one row per `item`.
    """
    measures = [_SHARED_COUNT, *measures]

    def with_partial_aggregates(df: DataFrame) -> DataFrame:
        enriched = df if item_values is None else df.join(item_values, "item")
        return enriched.select(*df.columns, *row_parts(measures))

    spark = links.sparkSession
    link_count = links.count()
    with sized_for_rows(spark, link_count):
        frequencies = links.groupBy("item").agg(F.count("*").alias("frequency"))
        untiled_pair_count = _pair_count(
            F.when(F.col("frequency") <= TILE_SIZE, F.col("frequency"))
        )
        frequencies, untiled_metrics = materialize_with_metrics(
            frequencies, "frequencies", pairs=untiled_pair_count
        )
        common_items = materialize(
            frequencies.filter(F.col("frequency") > COMMON_FREQUENCY), "common-items"
        )
        common_links = splittable_join(links, common_items, "item")
        owner_stats = materialize(
            _compute_owner_stats(links, common_links, threshold), "owners"
        )
        hot_owners = estimate_hot_keys(links, "owner")
        hot_item_links = common_links.filter(F.col("frequency") > TILE_SIZE)
        hot_items = (
            _drop_deferred_items(hot_item_links, owner_stats, hot_owners)
            .groupBy("item")
            .count()
        )
        hot_items, tiled_metrics = materialize_with_metrics(
            hot_items, "crowds", pairs=_pair_count(F.col("count")), most=F.max("count")
        )

    prefixes = _drop_deferred_items(
        splittable_join(links, common_items, "item", "left"), owner_stats, hot_owners
    )
    bounds = {
        "sizes": F.col("size_a") + F.col("size_b"),
        "slack": F.greatest("slack_a", "slack_b"),
    }
    can_meet_threshold = _SHARED_COUNT.value() + F.col(
        "slack"
    ) >= threshold.needed_by_pair(F.col("sizes"))
    jaccard = _SHARED_COUNT.value() / (F.col("sizes") - _SHARED_COUNT.value())
    meets_threshold = (F.col("shared") >= threshold.min_shared) & (
        F.col("jaccard") >= threshold.min_jaccard
    )
    with sized_for_rows(
        spark, link_count + untiled_metrics["pairs"] + tiled_metrics["pairs"]
    ):
        pairs = _generate_candidate_pairs(
            with_partial_aggregates(prefixes),
            prefixes,
            hot_items if (tiled_metrics["most"] or 0) > TILE_SIZE else None,
        )
        pairs = pairs.filter(
            F.least("size_a", "size_b")
            >= threshold.needed_by(F.greatest("size_a", "size_b"))
        )
        prefix_overlaps = roll_up(
            pairs.withColumns(bounds), [*_PAIR_COLUMNS, "slack"], measures
        )
        candidates = materialize(
            prefix_overlaps.filter(can_meet_threshold), "candidates"
        )

        complete = candidates.filter(F.col("slack") == 0)
        partial = candidates.filter(F.col("slack") > 0)
        deferred_matches = with_partial_aggregates(
            _find_deferred_matches(partial, owner_stats, common_links)
        )
        overlaps = union_all(
            [
                complete,
                roll_up(
                    union_all([partial, deferred_matches]), _PAIR_COLUMNS, measures
                ),
            ]
        )
        result = overlaps.select(
            "a", "b", jaccard.alias("jaccard"), *values(measures)
        ).filter(meets_threshold)
        return materialize(result, "pairs")


def join_both_owners(
    pairs: DataFrame, owners: DataFrame, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Join `owners` to each pair's `a` and `b`, adding its columns as `<column>_a` and `<column>_b`.

    `owners` has at most one row per `owner`. One owner may be in most pairs, so each join is salted by the other side.
    """
    hot_owners = estimate_hot_keys(
        pairs.select(F.explode(F.array("a", "b")).alias("owner")), "owner"
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        suffixed_owners = owners.toDF(
            *(side if name == "owner" else f"{name}_{side}" for name in owners.columns)
        )
        pairs = salted_join(
            pairs, suffixed_owners, side, hot_owners, other_side, how=how
        )
    return pairs


def _pair_count(owner_count: Column) -> Column:
    """Return an aggregate for the total number of pairs generated by items with `owner_count` owners each."""
    return F.coalesce(F.sum(owner_count / 2 * (owner_count - 1)), F.lit(0.0))


def _compute_owner_stats(
    links: DataFrame, common_links: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Return each owner's set `size`, its `deferred` items, their count (`slack`) and the rarest of them (`cut`).

    Owners with fewer than `min_shared` items are dropped.
    """
    most_frequent_items = (
        top_per_group(
            common_links, "owner", [F.desc("frequency"), F.desc("item")], _MAX_DEFERRED
        )
        .groupBy("owner")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("frequency", "item")), asc=False
            ).alias("commonest")
        )
    )
    sizes = (
        links.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= threshold.min_shared)
    )
    deferred_limit = F.least(
        threshold.needed_by(F.col("size")) - 1, F.lit(_MAX_DEFERRED)
    ).cast("int")
    return (
        sizes.join(most_frequent_items, "owner", "left")
        .select(
            "owner", "size", F.slice("commonest", 1, deferred_limit).alias("deferred")
        )
        .withColumn("slack", F.coalesce(F.array_size("deferred"), F.lit(0)))
        .withColumn("cut", F.try_element_at("deferred", F.lit(-1)))
    )


def _drop_deferred_items(
    links: DataFrame, owner_stats: DataFrame, hot_owners: Sequence
) -> DataFrame:
    in_prefix = (
        F.isnull("frequency")
        | F.isnull("cut")
        | (F.struct("frequency", "item") < F.col("cut"))
    )
    return (
        salted_join(links, owner_stats, "owner", hot_owners, "item")
        .filter(in_prefix)
        .select("item", "owner", "size", "slack")
    )


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, hot_items: DataFrame | None
) -> DataFrame:
    """Return one row per item and owner pair. Items with a large `count` in `hot_items` are split into tiles."""
    # A fixed partition count stops AQE from coalescing partitions whose input is small but whose output is large.
    num_partitions = shuffle_partitions(left.sparkSession)
    left = left.withColumnsRenamed({"owner": "a", "size": "size_a", "slack": "slack_a"})
    right = right.withColumnsRenamed(
        {"owner": "b", "size": "size_b", "slack": "slack_b"}
    )
    if hot_items is None:
        left, right = (
            side.repartition(num_partitions, "item") for side in (left, right)
        )
        return left.join(right.hint("merge"), "item").filter(F.col("a") < F.col("b"))

    tiles = hot_items.select(
        "item", F.ceil(F.col("count") / TILE_SIZE).alias("tiles")
    ).filter(F.col("tiles") > 1)
    tile_count = F.coalesce("tiles", F.lit(1))
    left = (
        left.join(tiles, "item", "left")
        .withColumn("tile", F.pmod(F.xxhash64("a"), tile_count))
        .drop("tiles")
    )
    right = right.join(tiles, "item", "left").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), tile_count - 1))
    )
    left, right = (
        side.repartition(num_partitions, "item", "tile") for side in (left, right)
    )
    return left.join(right.hint("merge"), ["item", "tile"]).filter(
        F.col("a") < F.col("b")
    )


def _find_deferred_matches(
    pairs: DataFrame, owner_stats: DataFrame, common_links: DataFrame
) -> DataFrame:
    """Return one row per pair and shared `item` that the prefix filter excluded from candidate generation.

    Every such item was deferred by the owner with the lower `cut`, so only that owner's list has to be looked up.
    """
    owners_with_deferred = owner_stats.filter(F.col("slack") > 0).select(
        "owner", "cut", "deferred"
    )
    a_has_lower_cutoff = F.isnull("cut_b") | (F.col("cut_a") <= F.col("cut_b"))
    lookups = join_both_owners(pairs, owners_with_deferred, "left").select(
        *_PAIR_COLUMNS,
        F.when(a_has_lower_cutoff, F.col("b")).otherwise(F.col("a")).alias("owner"),
        F.explode(
            F.when(a_has_lower_cutoff, F.col("deferred_a.item")).otherwise(
                F.col("deferred_b.item")
            )
        ).alias("item"),
    )
    return lookups.join(common_links, ["owner", "item"], "left_semi")
