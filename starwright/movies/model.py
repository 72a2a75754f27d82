"""Measures, dimensions and join paths for the movie cubes.

    dim_date ── fact_movie_data ── dim_movie
                  ├─ bridge_movie_genres ── dim_genre
                  └─ bridge_movie_principals ── dim_person
                       └─ bridge_principal_professions ── dim_profession

`profession` covers all professions of the credited person, not their role on a specific credit.
"""

from starwright.functions.measures import Measure
from starwright.model import Dimension, Join, StarModel

AVERAGE_RATING = Measure("average_rating", "mean", scale=10)
NUM_VOTES = Measure("num_votes", "sum")
AVERAGE_RUNTIME = Measure("average_runtime", "whole_mean", column="runtime_minutes")
LINK_COUNT = Measure("link_count", "count")
TITLE_COUNT = Measure("title_count", "count")

LINK_MEASURES = (LINK_COUNT, AVERAGE_RATING, NUM_VOTES)
TITLE_MEASURES = (TITLE_COUNT, AVERAGE_RATING, NUM_VOTES)

_TITLE_ATTRIBUTES = (
    "title_type",
    "primary_title",
    "original_title",
    "is_adult",
    "start_year",
    "end_year",
    "runtime_minutes",
)


def _build_movie_model(
    fact: str, title_table: str, year: Dimension, direct_joins: tuple[Join, ...] = ()
) -> StarModel:
    return StarModel(
        fact=fact,
        joins=(
            *direct_joins,
            Join("bridge_movie_genres", parent=fact, key="movie_id", kind="bridge"),
            Join(
                "dim_genre", parent="bridge_movie_genres", key="genre_id", kind="lookup"
            ),
            Join("bridge_movie_principals", parent=fact, key="movie_id", kind="bridge"),
            Join("dim_person", parent="bridge_movie_principals", key="person_id"),
            Join(
                "bridge_principal_professions",
                parent="bridge_movie_principals",
                key="person_id",
                kind="bridge",
            ),
            Join(
                "dim_profession",
                parent="bridge_principal_professions",
                key="profession_id",
                kind="lookup",
            ),
        ),
        dimensions=(
            year,
            *(Dimension(attribute, title_table) for attribute in _TITLE_ATTRIBUTES),
            Dimension("genre_name", "dim_genre"),
            Dimension("name", "dim_person"),
            Dimension("birth_year", "dim_person"),
            Dimension("death_year", "dim_person"),
            Dimension("profession", "dim_profession"),
        ),
        measures=(AVERAGE_RATING, NUM_VOTES),
    )


WAREHOUSE_MODEL = _build_movie_model(
    fact="fact_movie_data",
    title_table="dim_movie",
    year=Dimension("year", "dim_date"),
    direct_joins=(
        Join("dim_date", parent="fact_movie_data", key="date_key"),
        Join("dim_movie", parent="fact_movie_data", key="movie_id"),
    ),
)

# The exports hold a title and its measures in one row, and the date dimension covers every year by construction,
# so cubes over the exports can skip the joins to dim_movie and dim_date.
EXPORT_MODEL = _build_movie_model(
    fact="titles",
    title_table="titles",
    year=Dimension("year", "titles", column="start_year", required=True),
)
