"""Parse the role lists of the credits into a character dimension and its bridge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.movies.tables import BRIDGE_PRINCIPAL_CHARACTERS, DIM_CHARACTER
from starwright.operators.cube import Star
from starwright.operators.joins import splittable_join
from starwright.operators.numbering import number_in_order
from starwright.schema import Table
from starwright.sources.scratch import materialize

# Match a strict JSON array of strings. Spark's parser also accepts single quotes, numbers and trailing text.
_JSON_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_JSON_STRING_PATTERN = rf'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"{_JSON_WHITESPACE_PATTERN}'
_ROLE_LIST_PATTERN = rf"\A{_JSON_WHITESPACE_PATTERN}\[{_JSON_WHITESPACE_PATTERN}(?:{_JSON_STRING_PATTERN}(?:,{_JSON_WHITESPACE_PATTERN}{_JSON_STRING_PATTERN})*+)?\]{_JSON_WHITESPACE_PATTERN}\z"


def character_tables(star: Star) -> dict[Table, DataFrame]:
    """Build the character dimension and its bridge table.

    Distinct names get surrogate keys in code point order. The bridge has one row per non-empty entry in each
    credit's role list.
    """
    credits = star.table("bridge_movie_principals").filter(
        F.col("characters").rlike(_ROLE_LIST_PATTERN)
    )
    names = F.posexplode(F.from_json("characters", "array<string>")).alias(
        "place", "character_name"
    )
    roles = (
        credits.select("principal_id", "characters")
        .distinct()
        .select("principal_id", names)
    )
    roles = materialize(roles.filter(F.col("character_name") != ""), "roles")
    characters = number_in_order(
        roles.select("character_name").distinct(), ["character_name"], "character_id"
    )
    bridge_df = splittable_join(roles, characters, "character_name").withColumn(
        "position", F.col("place") + 1
    )
    return {DIM_CHARACTER: characters, BRIDGE_PRINCIPAL_CHARACTERS: bridge_df}


def find_malformed_role_lists(star: Star) -> DataFrame:
    """Return quarantine rows for credits with a non-null but malformed role list."""
    credits = star.table("bridge_movie_principals")
    malformed = credits.filter(~F.col("characters").rlike(_ROLE_LIST_PATTERN))
    return malformed.groupBy(*credits.columns).agg(
        F.count("*").alias("copies"), F.lit("broken_list").alias("status")
    )
