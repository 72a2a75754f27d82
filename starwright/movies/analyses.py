"""The five predefined analyses of the movie warehouse.

In the SQL, `titles` has one row per title, including its measures. Ratings are scaled by 10 so that sums are exact,
and the mean runtime is truncated toward zero to whole minutes.
"""

from starwright.operators.reports import Analysis, Chart, CubeQuery

_MEAN_RATING = "try_divide(sum(average_rating * 10), count(average_rating) * 10)"
_MEAN_RUNTIME = "sum(runtime_minutes) div nullif(count(runtime_minutes), 0)"

RATING_BY_GENRE = Analysis(
    number=1,
    question="Which genres are rated best?",
    query=CubeQuery(dimensions=("genre_name",), measures=("average_rating",)),
    group="genre_name",
    rank_by="average_rating",
    chart=Chart(
        "bar",
        "Mean rating by genre",
        x="genre_name",
        y="average_rating",
        x_name="Genre",
        y_name="Mean rating",
    ),
)

RATING_BY_RELEASE_YEAR = Analysis(
    number=2,
    question="Which release years are rated best?",
    query=CubeQuery(dimensions=("start_year",), measures=("average_rating",)),
    group="start_year",
    rank_by="average_rating",
    chart=Chart(
        "scatter",
        "Mean rating by release year",
        x="start_year",
        y="average_rating",
        x_name="Release year",
        y_name="Mean rating",
    ),
)

RUNTIME_RATING_BY_GENRE = Analysis(
    number=3,
    question="Are the genres with longer titles rated higher?",
    query=f"""
        SELECT genre_name, {_MEAN_RATING} AS average_rating, {_MEAN_RUNTIME} AS average_runtime
        FROM titles
        JOIN bridge_movie_genres USING (movie_id)
        JOIN dim_genre USING (genre_id)
        GROUP BY genre_name
    """,
    group="genre_name",
    chart=Chart(
        "scatter",
        "Mean rating against mean length, by genre",
        x="average_runtime",
        y="average_rating",
        x_name="Mean length in minutes",
        y_name="Mean rating",
        label="genre_name",
    ),
)

RATING_BY_BIRTH_YEAR = Analysis(
    number=4,
    question="Does a title's rating go with the birth year of the people who made it?",
    # Pre-aggregate credits per person so that hot keys do not skew the second join.
    query="""
        WITH per_person AS (
            SELECT person_id, sum(average_rating * 10) AS tenths, count(average_rating) AS rated
            FROM titles
            JOIN bridge_movie_principals USING (movie_id)
            GROUP BY person_id
        )
        SELECT birth_year, try_divide(sum(tenths), sum(rated) * 10) AS average_rating
        FROM per_person
        JOIN dim_person USING (person_id)
        WHERE birth_year IS NOT NULL
        GROUP BY birth_year
    """,
    group="birth_year",
    chart=Chart(
        "scatter",
        "Mean rating by birth year of cast and crew",
        x="birth_year",
        y="average_rating",
        x_name="Birth year",
        y_name="Mean rating",
    ),
)

RUNTIME_TREND = Analysis(
    number=5,
    question="How have length and rating moved over the release years?",
    query=f"""
        SELECT start_year, {_MEAN_RATING} AS average_rating, {_MEAN_RUNTIME} AS average_runtime
        FROM titles
        WHERE start_year IS NOT NULL AND runtime_minutes IS NOT NULL
        GROUP BY start_year
    """,
    group="start_year",
    chart=Chart(
        "scatter",
        "Mean length by release year, labelled with the mean rating",
        x="start_year",
        y="average_runtime",
        x_name="Release year",
        y_name="Mean length in minutes",
        label="average_rating",
    ),
)

ANALYSES = {
    analysis.number: analysis
    for analysis in (
        RATING_BY_GENRE,
        RATING_BY_RELEASE_YEAR,
        RUNTIME_RATING_BY_GENRE,
        RATING_BY_BIRTH_YEAR,
        RUNTIME_TREND,
    )
}
