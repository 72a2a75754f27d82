"""Linear regression models that estimate feature effects on ratings and predict the ratings of recent titles."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.movies.links import credited_pairs, join_by_person, titles_with_genres
from starwright.movies.star import star_from_exports
from starwright.operators.cube import Star
from starwright.operators.frames import from_records
from starwright.operators.joins import broadcast_if_small
from starwright.operators.regression import fit_ridge, hash_feature_indices
from starwright.session import run_concurrently
from starwright.sources.parquet import store
from starwright.sources.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

_LOWEST_RATING, _HIGHEST_RATING = 1.0, 10.0

# Smoothing prior: shrink a person's mean residual toward zero as if they had this many extra average-rated titles.
_PRIOR_TITLES = 3


def rating_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a ridge regression of rating on genre, release year and runtime, and return the coefficients."""
    numeric = _year_and_runtime_features()
    titles = titles_with_genres(star_from_exports(spark, input_dir)).withColumns(
        numeric
    )
    model = fit_ridge(
        titles.dropna(subset=["average_rating", *numeric]),
        "average_rating",
        list(numeric),
        "genres",
    )
    coefficients = {}
    if model is not None:
        genre_effects = {
            f"genre:{genre}": effect for genre, effect in model.tag_effects.items()
        }
        coefficients = {"intercept": model.intercept, **model.slopes, **genre_effects}
    records = [
        {"term": term, "coefficient": coefficient}
        for term, coefficient in coefficients.items()
    ]
    return from_records(spark, records, "term string, coefficient double")


def predict_rating(
    spark: SparkSession,
    input_dir: str,
    cutoff_year: int = 2015,
    metrics: str | None = None,
) -> DataFrame:
    """Train on titles released before `cutoff_year` and predict ratings for all titles from then on, rated or not.

    The model is linear in title type, genres, year, runtime and the historical ratings of the cast and crew. Its
    holdout RMSE is logged with that of a mean baseline, and written to the `metrics` path if one is given.
    """
    star = star_from_exports(spark, input_dir)
    is_train = F.col("start_year") < cutoff_year
    titles = star.table("titles").filter(F.col("start_year").isNotNull())
    titles = titles.withColumn(
        "known_rating", F.when(is_train, F.col("average_rating"))
    )
    tags, crew_features = run_concurrently(
        spark,
        lambda: _build_categorical_features(star, titles),
        lambda: _build_crew_rating_features(star, titles),
    )
    numeric_cols = [*_year_and_runtime_features(), "length_unknown", "track_record"]
    features = (
        titles.join(tags, "movie_id", "left")
        .join(crew_features, "movie_id", "left")
        .withColumns(
            {**_year_and_runtime_features(), "tags": F.coalesce("tags", F.array())}
        )
        .withColumn("length_unknown", F.isnull("log_hours").cast("double"))
        .fillna(0.0, numeric_cols)
        .select(
            "movie_id",
            "start_year",
            "average_rating",
            "known_rating",
            "tags",
            *numeric_cols,
        )
    )
    features, train_stats = materialize_with_metrics(
        features, "features", mean=F.avg("known_rating")
    )
    baseline = F.lit(
        (_LOWEST_RATING + _HIGHEST_RATING) / 2
        if train_stats["mean"] is None
        else train_stats["mean"]
    )

    model = fit_ridge(
        features.filter(F.col("known_rating").isNotNull()),
        "known_rating",
        numeric_cols,
        "tags",
    )
    estimate = baseline if model is None else model.predict("tags")
    predictions = features.filter(~is_train).select(
        "movie_id",
        F.col("average_rating").alias("actual_rating"),
        F.least(
            F.greatest(estimate, F.lit(_LOWEST_RATING)), F.lit(_HIGHEST_RATING)
        ).alias("predicted_rating"),
    )
    _report_errors(predictions, baseline, metrics)
    return predictions


def _report_errors(predictions: DataFrame, baseline: Column, path: str | None) -> None:
    def compute_rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((F.col("actual_rating") - prediction) ** 2))

    metrics_df = predictions.agg(
        F.count("actual_rating").alias("judged_titles"),
        compute_rmse(F.col("predicted_rating")).alias("model_rmse"),
        compute_rmse(baseline).alias("baseline_rmse"),
    )
    logger.info(
        "Rating prediction: %s",
        (store(metrics_df, path) if path else metrics_df).first().asDict(),
    )


def _year_and_runtime_features() -> dict[str, Column]:
    """Return scaled year and log runtime features. Missing inputs and non-positive runtimes yield null."""
    minutes = F.col("runtime_minutes")
    return {
        "decades_since_2000": (F.col("start_year") - 2000) / 10,
        "log_hours": F.when(minutes > 0, F.log(minutes / 60)),
    }


def _build_categorical_features(star: Star, titles: DataFrame) -> DataFrame:
    """Hash each title's type and genre IDs into `tags`, keeping the model size fixed regardless of cardinality."""
    title_types = titles.select(
        "movie_id", F.concat(F.lit("kind:"), "title_type").alias("tag")
    )
    genres = star.table("bridge_movie_genres").select(
        "movie_id", F.concat(F.lit("genre:"), "genre_id").alias("tag")
    )
    terms = (
        title_types.unionByName(genres)
        .dropna()
        .withColumn("term", F.explode(hash_feature_indices(F.col("tag"))))
    )
    return terms.groupBy("movie_id").agg(
        F.sort_array(F.collect_set("term")).alias("tags")
    )


def _build_crew_rating_features(star: Star, titles: DataFrame) -> DataFrame:
    """Average the smoothed leave-one-out rating residuals of each title's cast and crew.

    A residual is a training title's rating minus the mean for its title type. Excluding the title itself prevents
    target leakage.
    """
    titles = titles.fillna("", ["title_type"])
    type_means = titles.groupBy("title_type").agg(
        F.avg("known_rating").alias("usual_rating")
    )
    residual = (F.col("known_rating") - F.col("usual_rating")).alias("surplus")
    residuals = titles.join(broadcast_if_small(type_means), "title_type").select(
        "movie_id", residual
    )
    credits = materialize(
        credited_pairs(star).distinct().join(materialize(residuals), "movie_id"),
        "credits",
    )
    per_person = credits.groupBy("person_id").agg(
        F.sum("surplus").alias("total"), F.count("surplus").alias("titles")
    )
    own_residual = F.coalesce("surplus", F.lit(0.0))
    own_count = F.isnotnull("surplus").cast("int")
    loo_mean = F.coalesce(
        (F.col("total") - own_residual) / (F.col("titles") - own_count + _PRIOR_TITLES),
        F.lit(0.0),
    )
    return (
        join_by_person(star, credits, per_person)
        .groupBy("movie_id")
        .agg(F.avg(loo_mean).alias("track_record"))
    )
