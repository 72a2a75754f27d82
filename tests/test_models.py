import numpy as np
import pyarrow.parquet as pq
import pytest

from starwright.plans import genre_model, rating_models
from tests.catalogs import title, write_exports
from tests.comparing import assert_same_rows, query_rows

_MODEL_INPUTS = ("movies", "genres", "movie_genres", "movie_principals")


def read_model_inputs(input_dir):
    return {
        table: pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()
        for table in _MODEL_INPUTS
    }


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_rating_coefficients_match_reference_ridge_fit(spark, request, data):
    input_dir = request.getfixturevalue(data)
    titles = query_rows(
        input_dir,
        """
        SELECT average_rating, (start_year - 2000) / 10, ln(runtime_minutes / 60),
               (SELECT list(genre_name) FROM title_genres WHERE title_genres.movie_id = titles.movie_id)
        FROM titles
        WHERE average_rating IS NOT NULL AND start_year IS NOT NULL AND runtime_minutes > 0
        """,
    )
    genres = sorted(
        {genre for *_, title_genres in titles for genre in title_genres or []}
    )
    design_matrix = [
        [1, decades, log_hours, *(genre in (title_genres or []) for genre in genres)]
        for _, decades, log_hours, title_genres in titles
    ]
    penalty_rows = np.eye(3 + len(genres))[1:]
    targets = [row[0] for row in titles] + [0] * len(penalty_rows)
    coefficients = np.linalg.lstsq(np.vstack([design_matrix, penalty_rows]), targets)[0]

    terms = [
        "intercept",
        "decades_since_2000",
        "log_hours",
        *(f"genre:{genre}" for genre in genres),
    ]
    fitted = dict(rating_models.rating_drivers(spark, input_dir).collect())
    assert fitted == pytest.approx(dict(zip(terms, coefficients)), abs=1e-9)


def test_rating_prediction_beats_mean_baseline_on_held_out_titles(
    spark, larger_sample_dir, tmp_path
):
    predictions = rating_models.predict_rating(
        spark, larger_sample_dir, metrics=str(tmp_path)
    ).collect()
    held_out = query_rows(
        larger_sample_dir,
        "SELECT movie_id, average_rating FROM titles WHERE start_year >= 2015",
    )
    assert_same_rows([row[:2] for row in predictions], held_out)
    assert all(1 <= row.predicted_rating <= 10 for row in predictions)

    [(train_mean,)] = query_rows(
        larger_sample_dir,
        "SELECT avg(average_rating) FROM titles WHERE start_year < 2015",
    )
    actual, predicted = np.array(
        [row[1:] for row in predictions if row.actual_rating is not None]
    ).T
    rmse, baseline_rmse = (
        np.sqrt(np.mean((actual - estimate) ** 2))
        for estimate in (predicted, train_mean)
    )
    assert rmse <= 0.9 * baseline_rmse
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).collect(),
        [(len(actual), float(rmse), float(baseline_rmse))],
    )


def test_held_out_ratings_and_votes_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path
):
    before = {
        row.movie_id: row.predicted_rating
        for row in rating_models.predict_rating(spark, sample_dir).collect()
    }
    tables = read_model_inputs(sample_dir)
    for movie in tables["movies"]:
        if movie["tconst"] in before:
            movie |= {"average_rating": 1.0, "num_votes": 7}
    after = rating_models.predict_rating(
        spark, write_exports(tmp_path, **tables)
    ).collect()
    assert {row.movie_id: row.predicted_rating for row in after} == pytest.approx(
        before, abs=1e-9
    )


def test_rare_title_type_affects_prediction_at_high_cardinality(spark, tmp_path):
    movies = [
        title(f"m{n}", n, "2000", 5.0, title_type=f"kind{n % 600}") for n in range(1200)
    ]
    movies += [title("rare", 1200, "2000", 9.0, title_type="rarest")]
    movies += [
        title(category, 1201 + n, "2020", None, title_type=category)
        for n, category in enumerate(["rarest", "kind0"])
    ]
    predictions_df = rating_models.predict_rating(
        spark, write_exports(tmp_path, movies=movies)
    )
    predicted = dict(predictions_df.drop("actual_rating").collect())
    assert predicted["rarest"] > predicted["kind0"] + 1


def test_genre_suggestion_beats_most_frequent_baseline_on_held_out_titles(
    spark, larger_sample_dir, tmp_path
):
    suggestions = genre_model.suggest_genre(
        spark, larger_sample_dir, metrics=str(tmp_path)
    ).collect()
    genres_by_movie = dict(
        query_rows(
            larger_sample_dir,
            "SELECT movie_id, list(genre_name) FROM title_genres GROUP BY ALL",
        )
    )
    years = query_rows(larger_sample_dir, "SELECT movie_id, start_year FROM titles")
    held_out = [
        movie
        for movie, year in years
        if movie not in genres_by_movie or year is None or year >= 2015
    ]
    assert_same_rows(
        [row[:2] for row in suggestions],
        [(movie, movie in genres_by_movie) for movie in held_out],
    )

    [(most_frequent_genre,)] = query_rows(
        larger_sample_dir,
        "SELECT mode(genre_name) FROM title_genres WHERE start_year < 2015",
    )
    eval_pairs = [
        (row.suggested_genre, genres_by_movie[row.movie_id])
        for row in suggestions
        if row.has_genre
    ]
    hit_rate = sum(suggestion in genres for suggestion, genres in eval_pairs) / len(
        eval_pairs
    )
    baseline_hit_rate = sum(
        most_frequent_genre in genres for _, genres in eval_pairs
    ) / len(eval_pairs)
    assert hit_rate >= baseline_hit_rate + 0.15
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).collect(),
        [(len(eval_pairs), hit_rate, baseline_hit_rate)],
    )


def test_held_out_genres_do_not_leak_into_suggestions(spark, sample_dir, tmp_path):
    before = {
        row.movie_id: row.suggested_genre
        for row in genre_model.suggest_genre(spark, sample_dir).collect()
    }
    tables = read_model_inputs(sample_dir)
    tables["movie_genres"] = [
        link for link in tables["movie_genres"] if link["tconst"] not in before
    ]
    after = genre_model.suggest_genre(
        spark, write_exports(tmp_path, **tables)
    ).collect()
    assert {row.movie_id: row.suggested_genre for row in after} == before


def test_models_handle_edge_case_titles(spark, awkward_dir):
    assert all(
        1 <= row.predicted_rating <= 10
        for row in rating_models.predict_rating(spark, awkward_dir).collect()
    )
    train_genres = query_rows(
        awkward_dir,
        "SELECT DISTINCT genre_name FROM title_genres WHERE start_year < 2015",
    )
    assert set(
        genre_model.suggest_genre(spark, awkward_dir)
        .select("suggested_genre")
        .collect()
    ) <= set(train_genres)


def test_models_handle_empty_training_set(spark, tmp_path):
    input_dir = write_exports(tmp_path, movies=[title("m1", 1, "2020", None)])
    assert rating_models.rating_drivers(spark, input_dir).collect() == []
    assert rating_models.predict_rating(spark, input_dir).collect() == [
        ("m1", None, 5.5)
    ]
    assert genre_model.suggest_genre(spark, input_dir).collect() == [
        ("m1", False, None)
    ]
