"""Collaboration graph analyses. A person and a title share a single edge if at least one credit links them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.movies.model import AVERAGE_RATING
from starwright.movies.network import CreditNetwork, community_tables
from starwright.movies.star import star_from_exports
from starwright.movies.tables import DIM_COMMUNITY
from starwright.operators.components import connected_components
from starwright.operators.graph import compute_hop_distances
from starwright.operators.influence import page_rank
from starwright.operators.overlap import (
    OverlapThreshold,
    join_both_owners,
    find_overlapping_pairs,
)
from starwright.operators.sizing import sized_for_rows
from starwright.sources.scratch import materialize
from starwright.sources.warehouse import Warehouse


def frequent_collaborators(
    spark: SparkSession, input_dir: str, min_titles: int = 3
) -> DataFrame:
    """Find pairs of people who share at least `min_titles` titles, with the average rating of those titles."""
    network = CreditNetwork.of(star_from_exports(spark, input_dir))
    filmographies = network.links.withColumnsRenamed(
        {"member": "owner", "group": "item"}
    )
    ratings = network.titles.withColumnRenamed("group", "item")
    pairs = find_overlapping_pairs(
        filmographies, OverlapThreshold(min_titles), ratings, [AVERAGE_RATING]
    )
    person_pairs = _map_pairs_to_catalog_ids(
        pairs, network.persons.select("member", "person_id"), "person"
    )
    return person_pairs.select(
        "person_a", "person_b", F.col("shared").alias("shared_titles"), "average_rating"
    )


def titles_with_shared_crew(
    spark: SparkSession, input_dir: str, min_people: int = 4, min_overlap: float = 0.5
) -> DataFrame:
    """Find pairs of titles with largely the same crew, such as sequels, episodes of one series and duplicates.

    `overlap` is the Jaccard similarity of the two crews.
    """
    network = CreditNetwork.of(star_from_exports(spark, input_dir))
    crews = network.links.withColumnsRenamed({"group": "owner", "member": "item"})
    pairs = find_overlapping_pairs(crews, OverlapThreshold(min_people, min_overlap))
    title_pairs = _map_pairs_to_catalog_ids(
        pairs, network.titles.select("group", "movie_id"), "movie"
    )
    return title_pairs.select(
        "movie_a",
        "movie_b",
        F.col("shared").alias("shared_people"),
        F.col("jaccard").alias("overlap"),
    )


def collaboration_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of people linked by shared titles, each labelled with its lowest person ID."""
    network = CreditNetwork.of(star_from_exports(spark, input_dir))
    return network.name_clusters(connected_components(network.links), "component")


def collaboration_communities(
    spark: SparkSession,
    input_dir: str,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Detect communities of collaborators, each labelled with its lowest person ID, and return one row per person.

    Cubes expose them as `community_id`. If `database` is set, they are saved there so its cubes can reuse them.
    """
    tables = community_tables(star_from_exports(spark, input_dir))
    if database is not None:
        Warehouse.open(spark, database, location).replace(tables)
    return tables[DIM_COMMUNITY]


def degrees_of_separation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each person's distance in shared-title hops from the person with the most titles; null if unreachable."""
    network = CreditNetwork.of(star_from_exports(spark, input_dir))
    title_counts = materialize(
        network.links.groupBy("member").count().join(network.persons, "member"),
        "credited",
    )
    source = title_counts.orderBy(F.desc("count"), "person_id").limit(1)
    return title_counts.join(
        compute_hop_distances(network.links, source), "member", "left"
    ).select("person_id", "hops")


def person_influence(
    spark: SparkSession, input_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each person's PageRank centrality using a person-title-person random walk."""
    network = CreditNetwork.of(star_from_exports(spark, input_dir))
    return (
        page_rank(network.links, iterations, damping)
        .join(network.persons, "member")
        .select("person_id", "score")
    )


def _map_pairs_to_catalog_ids(
    pairs: DataFrame, id_lookup: DataFrame, prefix: str
) -> DataFrame:
    """Replace node IDs `a` and `b` with catalog IDs, the lower as `<prefix>_a` and the higher as `<prefix>_b`."""
    ordered_ids = {
        f"{prefix}_a": F.least("id_a", "id_b"),
        f"{prefix}_b": F.greatest("id_a", "id_b"),
    }
    with sized_for_rows(pairs.sparkSession, pairs.count() + id_lookup.count()):
        mapped_pairs = join_both_owners(
            pairs, id_lookup.toDF("owner", "id")
        ).withColumns(ordered_ids)
        return materialize(mapped_pairs.drop("a", "b", "id_a", "id_b"), "named-pairs")
