"""Drill-through from aggregates to the underlying detail rows and raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.movies.model import WAREHOUSE_MODEL
from starwright.movies.star import StarBuilder, star_from_exports, open_star
from starwright.movies.tables import get_table

_FACT_COLUMNS = ("movie_id", "average_rating", "num_votes")


def drill_through(
    spark: SparkSession,
    input_dir: str | None,
    dimensions: Sequence[str],
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Return the detail rows that a cube over `dimensions` aggregates, one per title and join match."""
    return open_star(spark, input_dir, database, location).detail(
        _FACT_COLUMNS, dimensions
    )


def rows_behind_year_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each fact row with its year from the date dimension, excluding rows without a date."""
    return star_from_exports(spark, input_dir, WAREHOUSE_MODEL).detail(
        _FACT_COLUMNS, ["year"]
    )


def drill_through_genre_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per title-genre link."""
    return drill_through(spark, input_dir, ["genre_name"])


def drill_through_profession_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per title, credit and profession of the credited person."""
    return drill_through(spark, input_dir, ["profession"])


def rows_behind_runtime_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each fact row with its runtime from the title dimension, once per genre link."""
    return star_from_exports(spark, input_dir, WAREHOUSE_MODEL).detail(
        _FACT_COLUMNS, ["runtime_minutes", "genre_name"]
    )


def compare_raw_and_parsed(
    spark: SparkSession, input_dir: str, table: str, columns: Sequence[str]
) -> DataFrame:
    """Return a star table's key, followed by each column's raw value (`exported_<column>`) and parsed value."""
    target = get_table(table)
    raw_df = StarBuilder(spark, input_dir).draft(target)
    column_pairs = [
        (F.col(name).alias(f"exported_{name}"), target.typed(raw_df, name).alias(name))
        for name in columns
    ]
    return raw_df.select(
        *target.key, *(column for pair in column_pairs for column in pair)
    )


def audit_credit_note_parsing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show which `job` and `characters` values in the credits are null markers."""
    return compare_raw_and_parsed(
        spark, input_dir, "bridge_movie_principals", ["job", "characters"]
    )


def audit_adult_flag_parsing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show how each title's adult flag is parsed as a boolean."""
    return compare_raw_and_parsed(spark, input_dir, "dim_movie", ["is_adult"])


def audit_title_number_parsing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show how each title's years and runtime are parsed as integers."""
    return compare_raw_and_parsed(
        spark, input_dir, "dim_movie", ["start_year", "end_year", "runtime_minutes"]
    )


def audit_title_null_parsing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show where empty titles and NaN ratings are converted to null."""
    return compare_raw_and_parsed(
        spark, input_dir, "titles", ["primary_title", "average_rating"]
    )
