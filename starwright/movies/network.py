"""The bipartite graph of persons and the titles they are credited on."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.movies.links import credited_pairs, join_by_person
from starwright.movies.tables import DIM_COMMUNITY
from starwright.operators.cube import Star
from starwright.operators.graph import propagate_labels
from starwright.operators.joins import splittable_join
from starwright.operators.sizing import sized_for_files
from starwright.schema import Table
from starwright.session import run_concurrently
from starwright.sources.scratch import materialize


@dataclass(frozen=True)
class CreditNetwork:
    """Deduplicated edges between existing persons and titles, with integer ids to keep repeated shuffles cheap.

    Attributes:
        persons: Person vertices, with columns `member` and `person_id`.
        titles: Title vertices, with columns `group`, `movie_id` and `average_rating`.
        links: Edges, with the `group` and `member` columns that the graph operators expect.
    """

    persons: DataFrame
    titles: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, star: Star) -> "CreditNetwork":
        persons = star.table("dim_person").select("person_id")
        titles = star.table("titles").select("movie_id", "average_rating")
        persons, titles = run_concurrently(
            persons.sparkSession,
            lambda: materialize(
                persons.withColumn("member", F.monotonically_increasing_id()), "persons"
            ),
            lambda: materialize(
                titles.withColumn("group", F.monotonically_increasing_id()), "titles"
            ),
        )
        credits = (
            credited_pairs(star).join(titles, "movie_id").select("group", "person_id")
        )
        with sized_for_files(credits):
            edges = join_by_person(
                star, credits, persons, spread_by="group", distinct=True
            ).select("group", "member")
            return cls(
                persons,
                titles,
                materialize(edges.sortWithinPartitions("member"), "links"),
            )

    def name_clusters(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Group persons by `label_col` and return each with its cluster's id (the minimum `person_id`) and size."""
        persons = materialize(
            labels.join(self.persons, "member").select("person_id", label_col),
            label_col,
        )
        clusters = persons.groupBy(label_col).agg(
            F.min("person_id").alias(f"{label_col}_id"),
            F.count("*").alias(f"{label_col}_size"),
        )
        return splittable_join(persons, clusters, label_col).drop(label_col)


def community_tables(star: Star) -> dict[Table, DataFrame]:
    """Detect communities of credited persons by label propagation, identifying each by its minimum `person_id`."""
    network = CreditNetwork.of(star)
    labels = propagate_labels(
        network.links,
        network.persons.select("member", F.xxhash64("person_id").alias("label")),
    )
    return {
        DIM_COMMUNITY: network.name_clusters(
            labels.withColumnRenamed("label", "community"), "community"
        )
    }
