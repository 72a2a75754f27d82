"""Simple listings and summary statistics for the catalog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.labels import format_label
from starwright.movies.model import AVERAGE_RATING, AVERAGE_RUNTIME
from starwright.movies.star import StarBuilder, star_from_exports, year_span
from starwright.movies.tables import DIM_PERSON
from starwright.operators.cube import aggregate
from starwright.operators.numbering import number_by_position, number_in_order


def title_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each title's primary and original name for search indexing."""
    return (
        star_from_exports(spark, input_dir)
        .table("dim_movie")
        .select("primary_title", "original_title", "movie_id")
    )


def raw_persons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the person records with warehouse column names and unparsed values."""
    return StarBuilder(spark, input_dir).draft(DIM_PERSON)


def titles_with_year_and_length(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return titles with a non-null release year and runtime, as required by the runtime trend."""
    titles = star_from_exports(spark, input_dir).table("titles")
    required_cols = ["start_year", "runtime_minutes"]
    return titles.dropna(subset=required_cols).select(
        "movie_id", *required_cols, "average_rating"
    )


def title_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each title's rating and year as chart labels."""
    titles = star_from_exports(spark, input_dir).table("titles")
    rating = format_label(titles, "average_rating")
    year = format_label(titles, "start_year")
    return titles.select(
        "movie_id", rating.alias("rating_label"), year.alias("year_label")
    )


def credit_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys 1..N to the distinct credits, ordered by source ID."""
    credits = (
        star_from_exports(spark, input_dir)
        .table("bridge_movie_principals")
        .select("principal_id")
        .dropna()
        .distinct()
    )
    return number_by_position(credits, "principal_id", "credit_key")


def release_year_span(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the earliest and latest release year."""
    return year_span(
        star_from_exports(spark, input_dir)
        .table("titles")
        .select(F.col("start_year").alias("year"))
    )


def rating_by_title_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the average rating per title type, in descending order."""
    return star_from_exports(spark, input_dir).cube(["title_type"], ["average_rating"])


def votes_by_title_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the total votes per title type, in descending order."""
    return star_from_exports(spark, input_dir).cube(["title_type"], ["num_votes"])


def runtime_by_title_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the average runtime in whole minutes per title type, in descending order."""
    return star_from_exports(spark, input_dir).cube(["title_type"], [AVERAGE_RUNTIME])


def genres_by_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the genre cube with votes as the first measure, making it the primary sort key."""
    return star_from_exports(spark, input_dir).cube(
        ["genre_name"], ["num_votes", "average_rating"]
    )


def title_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all primary titles with their `position` when ranked by rating, then votes."""
    cube = star_from_exports(spark, input_dir).cube(["primary_title"])
    sort_order = [
        F.desc_nulls_last("average_rating"),
        F.desc_nulls_last("num_votes"),
        F.asc_nulls_last("primary_title"),
    ]
    return number_in_order(cube, sort_order, "position").orderBy("position")


def top_titles_by_weighted_rating(
    spark: SparkSession, input_dir: str, limit: int = 250, prior_votes: int = 1_000
) -> DataFrame:
    """Return the top titles by Bayesian average rating, so high ratings with few votes do not dominate.

    Each rating is smoothed with a prior of `prior_votes` votes at the catalog's mean rating.
    """
    rating = F.col("average_rating")
    votes = F.col("num_votes")
    titles = (
        star_from_exports(spark, input_dir)
        .table("titles")
        .filter(rating.isNotNull() & (votes > 0))
    )
    catalog_mean = aggregate(titles, [], [AVERAGE_RATING]).scalar()
    adjusted_rating = (rating * votes + catalog_mean * prior_votes) / (
        votes + prior_votes
    )
    sort_order = [F.desc("adjusted_rating"), F.asc("movie_id")]
    scored = titles.select(
        "movie_id",
        "primary_title",
        rating,
        votes,
        adjusted_rating.alias("adjusted_rating"),
    )
    return (
        scored.orderBy(*sort_order)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*sort_order)))
    )


def title_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all primary titles with their rating, votes and `position` in code point order."""
    cube = star_from_exports(spark, input_dir).cube(["primary_title"])
    return number_in_order(
        cube, [F.asc_nulls_last("primary_title")], "position"
    ).orderBy("position")
