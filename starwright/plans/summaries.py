"""Tables derived from the star schema for downstream tools: subtotals, a reusable summary and denormalized tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.measures import row_parts, sum_partial_aggregates, values
from starwright.functions.periods import decade
from starwright.movies.links import genre_sets, join_by_person, titles_with_genres
from starwright.movies.model import LINK_MEASURES, TITLE_MEASURES
from starwright.movies.star import star_from_exports
from starwright.operators.cube import roll_up
from starwright.operators.joins import broadcast_if_small
from starwright.sources.parquet import store


def cube_with_subtotals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate by genre, title type and decade with all subtotals, without double counting multi-genre titles.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for genre, 2 for title type and 1 for decade. Subtotals
    across genres cannot be derived from the per-genre aggregates, so each title is also counted under a null genre.
    """
    star = star_from_exports(spark, input_dir)
    titles = titles_with_genres(star).withColumn("decade", decade(F.col("start_year")))
    partial_aggs = titles.select(
        "genres", "title_type", "decade", *row_parts(TITLE_MEASURES)
    )
    genres_and_total = F.array_append("genres", F.lit(None).cast("string"))
    grouping_sets = [
        ["genre_name", *cols]
        for cols in (("title_type", "decade"), ("title_type",), ("decade",), ())
    ]
    cube_df = (
        roll_up(partial_aggs, ["genres", "title_type", "decade"], TITLE_MEASURES)
        .withColumn("genre_name", F.explode(genres_and_total))
        .groupingSets(grouping_sets, "genre_name", "title_type", "decade")
        .agg(
            F.grouping_id().alias("summed_over"),
            *sum_partial_aggregates(TITLE_MEASURES)
        )
    )
    grouping_mask = F.col("summed_over") + F.when(
        F.col("genre_name").isNull(), 4
    ).otherwise(0)
    return cube_df.select(
        grouping_mask.cast("int").alias("rolled_up"),
        "genre_name",
        "title_type",
        "decade",
        *values(TITLE_MEASURES)
    )


def cube_from_summary(
    spark: SparkSession, input_dir: str, summary_path: str | None = None
) -> DataFrame:
    """Write a summary of the expensive profession join by title type and year, then roll it up to decades."""
    summary = star_from_exports(spark, input_dir).cells(
        ["profession", "title_type", "start_year"], LINK_MEASURES
    )
    return profession_by_decade(store(summary, summary_path))


def profession_by_decade(summary: DataFrame) -> DataFrame:
    """Roll up a summary written by `cube_from_summary` to profession and decade."""
    cube_df = roll_up(
        summary,
        ["profession", decade(F.col("start_year")).alias("decade")],
        LINK_MEASURES,
    )
    return cube_df.select("profession", "decade", *values(LINK_MEASURES))


def title_wide_table(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per title with its genres, cast size and top-billed name, for tools that can't join bridges."""
    star = star_from_exports(spark, input_dir)
    # Sort null orderings last: 2**31 exceeds every signed 32-bit value.
    billing_order = F.coalesce(F.col("ordering").cast("bigint"), F.lit(2**31)).alias(
        "place"
    )
    credits_with_title = star.table("bridge_movie_principals").filter(
        F.col("movie_id").isNotNull()
    )
    credits = credits_with_title.select(
        "movie_id", "person_id", billing_order, "principal_id"
    )
    sort_key = F.struct("place", "principal_id")
    cast_stats = (
        join_by_person(star, credits, star.table("dim_person"), least=True)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("person_count"),
            F.min_by("name", sort_key).alias("top_billed"),
        )
    )
    joined_df = (
        star.table("titles")
        .join(genre_sets(star), "movie_id", "left")
        .join(cast_stats, "movie_id", "left")
    )
    wide_df = joined_df.select(
        "movie_id",
        "primary_title",
        "start_year",
        "average_rating",
        "num_votes",
        F.array_join("genres", "|").alias("genre_list"),
        F.coalesce("person_count", F.lit(0)).alias("person_count"),
        "top_billed",
    )
    return store(wide_df, output)


def credit_wide_table(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Write the denormalized detail behind the person and profession cubes, one row per credit and profession."""
    star = star_from_exports(spark, input_dir)
    titles = star.table("titles").select(
        "movie_id", "title_type", "start_year", "average_rating", "num_votes"
    )
    persons = (
        star.table("bridge_principal_professions")
        .join(broadcast_if_small(star.table("dim_profession")), "profession_id")
        .join(star.table("dim_person"), "person_id")
        .select("person_id", "name", "birth_year", "profession")
    )
    credits = star.table("bridge_movie_principals").select(
        "principal_id", "movie_id", "person_id"
    )
    wide_df = join_by_person(star, credits.join(titles, "movie_id"), persons)
    return store(
        wide_df.select("principal_id", *titles.columns, *persons.columns), output
    )
