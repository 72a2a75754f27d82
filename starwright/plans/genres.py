"""Genre analyses beyond the standard cubes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.measures import row_parts, values
from starwright.movies.links import credited_pairs, genre_sets, titles_by_genre
from starwright.movies.model import AVERAGE_RATING, LINK_COUNT, TITLE_COUNT
from starwright.movies.star import star_from_exports
from starwright.operators.cube import roll_up
from starwright.operators.frames import union_all
from starwright.operators.joins import splittable_join
from starwright.operators.ranking import top_per_group

_PIVOT_DECADES = (1980, 1990, 2000, 2010)
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# 2^13 registers give a standard error of about 1.2%.
_PEOPLE_SKETCH_BITS = 13


def genre_rating_trend(
    spark: SparkSession, input_dir: str, window_years: int = 5
) -> DataFrame:
    """Compute the average rating per genre and calendar year, and a pooled average over the trailing `window_years`."""
    star = star_from_exports(spark, input_dir)
    measures = (LINK_COUNT, AVERAGE_RATING)
    # The years fit in one small array, which is exploded per genre to build a dense genre-year grid.
    all_years = star.table("dim_date").agg(F.collect_list("year")).scalar()
    grid = (
        star.table("dim_genre")
        .withColumn("years", all_years)
        .select("genre_name", F.explode("years").alias("year"))
    )
    cells = roll_up(
        union_all([star.cells(["genre_name", "year"], measures), grid]),
        ["genre_name", "year"],
        measures,
    )
    trailing_window = (
        Window.partitionBy("genre_name")
        .orderBy("year")
        .rangeBetween(1 - window_years, 0)
    )
    rolling_sums = [
        F.sum(part).over(trailing_window).alias(part)
        for part in AVERAGE_RATING.part_names
    ]
    return (
        cells.select("genre_name", "year", *values(measures), *rolling_sums)
        .withColumn("moving_rating", AVERAGE_RATING.value())
        .drop(*AVERAGE_RATING.part_names)
    )


def genre_decade_pivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot average ratings, with genres as rows and release decades as columns."""
    year = F.col("start_year")
    lower_bound = _PIVOT_DECADES[0]
    upper_bound = _PIVOT_DECADES[-1] + 10
    year_buckets = {
        f"before_{lower_bound}": year < lower_bound,
        **{f"in_{start}s": year.between(start, start + 9) for start in _PIVOT_DECADES},
        f"from_{upper_bound}": year >= upper_bound,
        "year_unknown": year.isNull(),
        "all_years": F.lit(True),
    }
    links = star_from_exports(spark, input_dir).detail(
        ["start_year", "average_rating"], ["genre_name"]
    )
    means = [
        F.avg(F.when(in_bucket, F.col("average_rating"))).alias(name)
        for name, in_bucket in year_buckets.items()
    ]
    return links.groupBy("genre_name").agg(*means)


def runtime_rating_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each genre's Pearson correlation between runtime and rating, and the regression slope per minute."""
    runtime = F.col("runtime_minutes")
    rating = F.col("average_rating")
    links = star_from_exports(spark, input_dir).detail(
        ["runtime_minutes", "average_rating"], ["genre_name"]
    )
    has_variance = (F.min(runtime) < F.max(runtime)) & (F.min(rating) < F.max(rating))
    covariance = F.covar_pop(runtime, rating)
    return (
        links.filter(runtime.isNotNull() & rating.isNotNull())
        .groupBy("genre_name")
        .agg(
            F.count("*").alias("link_count"),
            F.when(
                has_variance,
                covariance / F.sqrt(F.var_pop(runtime) * F.var_pop(rating)),
            ).alias("correlation"),
            F.when(has_variance, covariance / F.var_pop(runtime)).alias("slope"),
        )
    )


def weighted_genre_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute additive measures by allocating each title evenly across its genres, plus a vote-weighted rating."""
    rating = F.col("average_rating")
    votes = F.col("num_votes")
    allocation_factor = 1 / F.size("genres")
    weight = F.when((votes > 0) & rating.isNotNull(), votes)
    return (
        titles_by_genre(star_from_exports(spark, input_dir))
        .groupBy("genre_name")
        .agg(
            F.count("*").alias("title_count"),
            F.sum(allocation_factor).alias("title_share"),
            F.sum(allocation_factor * F.coalesce(votes, F.lit(0))).alias(
                "allocated_votes"
            ),
            (F.sum(rating * weight) / F.sum(weight)).alias("vote_weighted_rating"),
        )
    )


def genre_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the title count, `lift` and average rating for each pair of co-occurring genres.

    Titles are pre-aggregated by their full genre set. Pairs are generated only from those few sets, so the windows
    process at most one row per genre pair.
    """
    star = star_from_exports(spark, input_dir)
    measures = (TITLE_COUNT, AVERAGE_RATING)
    titles = (
        star.table("titles")
        .join(genre_sets(star), "movie_id")
        .select("genres", *row_parts(measures))
    )
    genre_a = F.col("genre_a")
    genre_b = F.col("genre_b")
    # Null acts as a wildcard, so the same pass also computes per-genre totals and the grand total.
    genres_with_wildcard = F.array_append("genres", F.lit(None).cast("string"))
    combinations = (
        roll_up(titles, ["genres"], measures)
        .withColumn("genre_a", F.explode(genres_with_wildcard))
        .withColumn("genre_b", F.explode(genres_with_wildcard))
        .filter(genre_a.isNull() | genre_b.isNull() | (genre_a < genre_b))
    )
    cells = roll_up(combinations, ["genre_a", "genre_b"], measures).select(
        genre_a, genre_b, *values(measures)
    )

    def count_titles(*partition_cols: Column) -> Column:
        return (
            F.max("title_count")
            .over(Window.partitionBy(*partition_cols))
            .cast("double")
        )

    lift = (
        F.col("title_count")
        * count_titles()
        / (count_titles(genre_a) * count_titles(genre_b))
    )
    return cells.select(
        genre_a, genre_b, "title_count", lift.alias("lift"), "average_rating"
    ).filter(genre_a < genre_b)


def top_titles_per_genre(
    spark: SparkSession, input_dir: str, limit: int = 250, min_votes: int = 100
) -> DataFrame:
    """Return each genre's top-rated titles with at least `min_votes` votes. Ties go to the title with more votes."""
    eligible_titles = titles_by_genre(star_from_exports(spark, input_dir)).filter(
        (F.col("num_votes") >= min_votes) & F.col("average_rating").isNotNull()
    )
    sort_order = [F.desc("average_rating"), F.desc("num_votes"), F.asc("movie_id")]
    top_titles = top_per_group(eligible_titles, "genre_name", sort_order, limit)
    return top_titles.select(
        "genre_name",
        "position",
        "movie_id",
        "primary_title",
        "average_rating",
        "num_votes",
    )


def approx_genre_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of runtime, rating and votes per genre using mergeable sketches."""
    measures = ["runtime_minutes", "average_rating", "num_votes"]
    titles = titles_by_genre(star_from_exports(spark, input_dir))
    quantile_array = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = [
        quantile_array[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        titles.unpivot("genre_name", measures, "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("genre_name", "measure")
        .agg(F.count("*").alias("value_count"), *quantiles)
    )


def approx_people_per_genre_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct person count per genre and year. Rows with a null year hold the genre total.

    The total is computed by merging the yearly HyperLogLog sketches, so the credits are scanned only once.
    """
    star = star_from_exports(spark, input_dir)
    title_years = (
        star.table("titles")
        .select("movie_id", F.col("start_year").alias("year"))
        .filter(F.col("year").isNotNull())
    )
    credits = splittable_join(
        credited_pairs(star), title_years.join(genre_sets(star), "movie_id"), "movie_id"
    )
    return (
        credits.withColumn("genre_name", F.explode("genres"))
        .groupBy("genre_name", "year")
        .agg(
            F.hll_sketch_agg(F.xxhash64("person_id"), _PEOPLE_SKETCH_BITS).alias(
                "persons"
            )
        )
        .select(
            "genre_name",
            F.explode(F.array("year", F.lit(None))).alias("year"),
            "persons",
        )
        .groupBy("genre_name", "year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("persons")).alias("person_estimate"))
    )
