"""Genre prediction, so that titles without a genre can be included in the genre cubes."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.movies.links import credited_pairs, titles_with_genres
from starwright.movies.star import star_from_exports
from starwright.operators.cube import Star
from starwright.operators.joins import splittable_join
from starwright.sources.parquet import store
from starwright.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Smoothing pseudo-count added to each feature's occurrences to down-weight rare features.
_PRIOR_TITLES = 3

# A title has several times as many credits as words in its name; this weight balances the two feature types.
_WORD_WEIGHT = 4

_WORD_PATTERN = r"([\p{L}\p{M}]+)"


def suggest_genre(
    spark: SparkSession,
    input_dir: str,
    cutoff_year: int = 2015,
    metrics: str | None = None,
    min_share: float = 0.15,
) -> DataFrame:
    """Train on labelled titles released before `cutoff_year` and predict a genre for all other titles.

    A title's features are its credits and the words in its name. Each feature votes for a genre with the square of
    their co-occurrence rate in the training set, so one strong feature outweighs several weak ones. Rates below
    `min_share` are ignored, since many weak votes would add up to the majority genre; set it to 0 to keep them all.
    Accuracy is logged alongside a majority-class baseline, and written to the `metrics` path if one is given.
    """
    star = star_from_exports(spark, input_dir)
    has_genre = F.size("genres") > 0
    is_training = F.coalesce(
        has_genre & (F.col("start_year") < cutoff_year), F.lit(False)
    )
    titles = materialize(
        titles_with_genres(star).select(
            "movie_id", "primary_title", "start_year", "genres"
        ),
        "titles",
    )
    training_df = titles.filter(is_training)
    scoring_df = titles.filter(~is_training)

    genre_counts = (
        training_df.select(F.explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(F.count("*").alias("votes"))
    )
    majority_genre = F.lit(genre_counts.agg(_top_voted_genre()).first()[0]).cast(
        "string"
    )
    predictions = (
        splittable_join(
            _extract_features(star, scoring_df),
            _compute_genre_votes(_extract_features(star, training_df), min_share),
            "clue",
        )
        .groupBy("movie_id", "genre")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("movie_id")
        .agg(_top_voted_genre().alias("genre"))
    )
    suggested_genre = F.coalesce("genre", majority_genre).alias("suggested_genre")
    suggestions = materialize(
        scoring_df.join(predictions, "movie_id", "left").select(
            "movie_id", "genres", suggested_genre
        )
    )
    _report_accuracy(suggestions.filter(has_genre), majority_genre, metrics)
    return suggestions.select(
        "movie_id", has_genre.alias("has_genre"), "suggested_genre"
    )


def _report_accuracy(eval_df: DataFrame, baseline: Column, path: str | None) -> None:
    def compute_hit_rate(prediction: Column) -> Column:
        return F.avg(F.array_contains("genres", prediction).cast("int"))

    hit_rates = eval_df.agg(
        F.count("*").alias("judged_titles"),
        compute_hit_rate(F.col("suggested_genre")).alias("model_hit_rate"),
        compute_hit_rate(baseline).alias("baseline_hit_rate"),
    )
    logger.info(
        "Genre suggestion: %s",
        (store(hit_rates, path) if path else hit_rates).first().asDict(),
    )


def _top_voted_genre() -> Column:
    return F.min_by("genre", F.struct(-F.col("votes"), "genre"))


def _extract_features(star: Star, titles: DataFrame) -> DataFrame:
    """Return hashed word and credit features, each with its `weight` and the title's `genres`."""

    def hash_features(df: DataFrame, column: str, weight: int) -> DataFrame:
        feature_hash = F.xxhash64(F.lit(column), column)
        return df.select(
            "movie_id",
            "genres",
            feature_hash.alias("clue"),
            F.lit(weight).alias("weight"),
        )

    words = titles.withColumn(
        "word",
        F.explode(F.regexp_extract_all(F.lower("primary_title"), F.lit(_WORD_PATTERN))),
    )
    credits = splittable_join(credited_pairs(star), titles, "movie_id")
    return hash_features(words, "word", _WORD_WEIGHT).unionByName(
        hash_features(credits, "person_id", 1)
    )


def _compute_genre_votes(training_features: DataFrame, min_share: float) -> DataFrame:
    """Compute `votes` per feature (`clue`) and `genre`, as integers so that their sums do not depend on row order.

    Each feature occurrence has exactly one genre at position 0, so counting those rows gives the feature's total
    occurrences in the same pass.
    """
    share = F.col("with_genre") / (F.col("occurrences") + _PRIOR_TITLES)
    return (
        training_features.select(
            "clue", "weight", F.posexplode("genres").alias("place", "genre")
        )
        .groupBy("clue", "weight", "genre")
        .agg(
            F.count("*").alias("with_genre"),
            F.count_if(F.col("place") == 0).alias("with_genre_first"),
        )
        .withColumn(
            "occurrences", F.sum("with_genre_first").over(Window.partitionBy("clue"))
        )
        .filter(share >= min_share)
        .select(
            "clue",
            "genre",
            F.ceil(1e6 * F.col("weight") * share * share).alias("votes"),
        )
    )
