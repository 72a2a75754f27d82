"""Definitions of the nine tables in the movie star schema.

Bridge tables are not bucketed: a hot title or person key would skew one bucket, and Spark cannot split a bucket.
"""

from starwright.movies.exports import VOTES
from starwright.schema import FLAG, ID, INTEGER, NOTE, REAL, TEXT, ForeignKey, Table

DIM_MOVIE = Table(
    "dim_movie",
    {
        "movie_id": TEXT,
        "title_type": TEXT,
        "primary_title": TEXT,
        "original_title": TEXT,
        "is_adult": FLAG,
        "start_year": INTEGER,
        "end_year": INTEGER,
        "runtime_minutes": INTEGER,
    },
    key=("movie_id",),
    bucketed=True,
)
DIM_PERSON = Table(
    "dim_person",
    {"person_id": TEXT, "name": TEXT, "birth_year": INTEGER, "death_year": INTEGER},
    key=("person_id",),
    bucketed=True,
)
DIM_DATE = Table("dim_date", {"year": INTEGER, "date_key": INTEGER}, key=("date_key",))
DIM_GENRE = Table("dim_genre", {"genre_id": ID, "genre_name": TEXT}, key=("genre_id",))
DIM_PROFESSION = Table(
    "dim_profession", {"profession_id": ID, "profession": TEXT}, key=("profession_id",)
)

_TITLE_FK = ForeignKey("movie_id", DIM_MOVIE, "unknown_title")
_PERSON_FK = ForeignKey("person_id", DIM_PERSON, "unknown_person")
_YEAR_FK = ForeignKey("date_key", DIM_DATE, "unknown_year")
_GENRE_FK = ForeignKey("genre_id", DIM_GENRE, "unknown_genre")
_PROFESSION_FK = ForeignKey("profession_id", DIM_PROFESSION, "unknown_profession")

BRIDGE_MOVIE_GENRES = Table(
    "bridge_movie_genres",
    {"movie_id": TEXT, "genre_id": ID},
    key=("movie_id", "genre_id"),
    foreign_keys=(_TITLE_FK, _GENRE_FK),
)
BRIDGE_MOVIE_PRINCIPALS = Table(
    "bridge_movie_principals",
    {
        "principal_id": ID,
        "movie_id": TEXT,
        "ordering": INTEGER,
        "person_id": TEXT,
        "job": NOTE,
        "characters": NOTE,
        "profession_id": ID,
    },
    key=("principal_id",),
    foreign_keys=(_TITLE_FK, _PERSON_FK, _PROFESSION_FK),
)
BRIDGE_PRINCIPAL_PROFESSIONS = Table(
    "bridge_principal_professions",
    {"person_id": TEXT, "profession_id": ID},
    key=("person_id", "profession_id"),
    foreign_keys=(_PERSON_FK, _PROFESSION_FK),
)
FACT_MOVIE_DATA = Table(
    "fact_movie_data",
    {
        "fact_id": ID,
        "movie_id": TEXT,
        "date_key": INTEGER,
        "average_rating": REAL,
        "num_votes": VOTES,
    },
    key=("movie_id",),
    foreign_keys=(_TITLE_FK, _YEAR_FK),
    other_keys=(("fact_id",),),
    bucketed=True,
)

STAR_TABLES = (
    DIM_MOVIE,
    DIM_PERSON,
    DIM_DATE,
    DIM_GENRE,
    DIM_PROFESSION,
    BRIDGE_MOVIE_PRINCIPALS,
    BRIDGE_MOVIE_GENRES,
    BRIDGE_PRINCIPAL_PROFESSIONS,
    FACT_MOVIE_DATA,
)

# Tables derived from STAR_TABLES, persisted only on request.
DIM_CHARACTER = Table(
    "dim_character", {"character_id": ID, "character_name": TEXT}, key=("character_id",)
)
BRIDGE_PRINCIPAL_CHARACTERS = Table(
    "bridge_principal_characters",
    {"principal_id": ID, "position": INTEGER, "character_id": ID},
    key=("principal_id", "position"),
)
DIM_COMMUNITY = Table(
    "dim_community",
    {"person_id": TEXT, "community_id": TEXT, "community_size": ID},
    key=("person_id",),
)

# Tombstones for the changes that were current when their titles were deleted. Later merges must not reapply them.
REVOKED_CHANGES = Table("revoked_changes", {"update_id": ID}, key=("update_id",))

# A denormalized view of each title with its measures; not persisted.
TITLES = Table(
    "titles",
    {**DIM_MOVIE.columns, "average_rating": REAL, "num_votes": VOTES},
    key=("movie_id",),
)

_TABLES_BY_NAME = {table.name: table for table in (*STAR_TABLES, TITLES)}
TABLE_NAMES = tuple(_TABLES_BY_NAME)


def get_table(name: str) -> Table:
    if name not in _TABLES_BY_NAME:
        raise ValueError(
            f"Unknown table {name}; choose from {', '.join(_TABLES_BY_NAME)}"
        )
    return _TABLES_BY_NAME[name]
