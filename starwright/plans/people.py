"""Cast and crew analyses. Unlike the cubes, these do not merge people who share a name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.measures import Measure
from starwright.functions.periods import decade
from starwright.model import Dimension
from starwright.movies.links import credited_pairs, join_by_person, profession_sets
from starwright.movies.model import AVERAGE_RATING, NUM_VOTES
from starwright.movies.star import star_from_exports
from starwright.operators.cube import Star, aggregate
from starwright.operators.joins import broadcast_if_small
from starwright.operators.ranking import top_per_group
from starwright.operators.statistics import correlations_from_counts

CREDIT_COUNT = Measure("credit_count", "count")


def person_careers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each credited person's distinct titles: count, active years, average rating, votes and top title."""
    return _compute_career_stats(star_from_exports(spark, input_dir))


def top_people_per_profession(
    spark: SparkSession, input_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top people in each profession by total votes across their titles, regardless of credited role."""
    star = star_from_exports(spark, input_dir)
    careers = _compute_career_stats(star).fillna({"num_votes": 0})
    candidates = careers.join(profession_sets(star), "person_id").withColumn(
        "profession", F.explode("professions")
    )
    top_people = top_per_group(
        candidates, "profession", [F.desc("num_votes"), F.asc("person_id")], limit
    )
    return top_people.select(
        "profession", "position", "person_id", "name", "title_count", "num_votes"
    )


def rating_by_role_and_age(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by credited role and the person's age at release, in ten-year bands."""
    star = star_from_exports(spark, input_dir)
    age = F.col("start_year") - F.col("birth_year")
    credits = (
        join_by_person(
            star, star.table("bridge_movie_principals"), star.table("dim_person")
        )
        .join(star.table("titles"), "movie_id")
        .join(broadcast_if_small(star.table("dim_profession")), "profession_id")
        .filter(age >= 0)
        .withColumn("age_band", decade(age))
    )
    return aggregate(
        credits, ["profession", "age_band"], (CREDIT_COUNT, AVERAGE_RATING, NUM_VOTES)
    )


def birth_year_rating_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between a credited person's birth year and the title's rating.

    Years and one-decimal ratings have low cardinality, so credits are pre-aggregated into counts per (year, rating)
    pair to avoid sorting or ranking individual rows.
    """
    star = star_from_exports(spark, input_dir)
    birth_year = Dimension("birth_year", "dim_person", required=True)
    rating = Dimension("average_rating", star.model.fact, required=True)
    counts = star.cells([birth_year, rating], [CREDIT_COUNT]).withColumn(
        "credit_count", CREDIT_COUNT.value()
    )
    return correlations_from_counts(
        counts, "birth_year", "average_rating", "credit_count"
    )


def _compute_career_stats(star: Star) -> DataFrame:
    rating = F.col("average_rating")
    votes = F.col("num_votes")
    sort_key = F.struct(-rating, votes.isNull(), -votes, "movie_id")
    career_stats = (
        credited_pairs(star)
        .distinct()
        .join(star.table("titles"), "movie_id")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("title_count"),
            F.min("start_year").alias("first_year"),
            F.max("start_year").alias("last_year"),
            F.avg(rating).alias("average_rating"),
            F.sum(votes).alias("num_votes"),
            F.min_by("movie_id", F.when(rating.isNotNull(), sort_key)).alias(
                "best_movie_id"
            ),
        )
    )
    return (
        star.table("dim_person")
        .select("person_id", "name")
        .join(career_stats, "person_id")
    )
