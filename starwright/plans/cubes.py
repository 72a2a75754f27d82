"""Average rating and total votes by warehouse dimension, in descending order.

Rows are grouped by display value, so entities with the same name are merged, and null forms its own group. A title is
counted once per bridge row, so totals over a many-to-many dimension may exceed the catalog total.
"""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.model import StarModel
from starwright.movies.extensions import open_star_with_dimensions
from starwright.movies.model import WAREHOUSE_MODEL
from starwright.movies.staged import open_batch
from starwright.movies.star import star_from_exports, open_star, star_from_warehouse
from starwright.movies.tables import FACT_MOVIE_DATA, get_table
from starwright.operators.cube import Star
from starwright.operators.frames import union_labelled
from starwright.operators.loading import load_tables
from starwright.session import map_concurrently
from starwright.sources import files
from starwright.sources.csv import publish_csv
from starwright.sources.scratch import scratch_path
from starwright.sources.warehouse import Warehouse

_ORDER_STAR_PATH = Path(__file__).with_name("order_star.json")


def export_cube(
    spark: SparkSession,
    input_dir: str | None,
    dimensions: Sequence[str],
    measure: str = "both",
    output: str | None = None,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Write a cube as sorted CSV, then read it back and return it with each row's `position` in the output.

    `measure` is `average_rating`, `num_votes` or `both`. If `database` is set, the cube is built from that warehouse.
    `character_name` and `community_id` are supported in addition to the 13 base dimensions.
    """
    star = open_star_with_dimensions(spark, input_dir, dimensions, database, location)
    cube = star.cube(dimensions, None if measure == "both" else [measure])
    return publish_csv(cube, output or scratch_path(spark, "cube"), position="position")


def export_votes_by_name(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Write person names ranked by the total votes of their titles."""
    return export_cube(spark, input_dir, ["name"], "num_votes", output)


def export_all_cubes(
    spark: SparkSession,
    input_dir: str | None,
    output_dir: str | None = None,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Write both measures by each of the 13 dimensions to `<dimension>.csv`, and return the union of the cubes."""
    output_dir = output_dir or scratch_path(spark, "cubes")
    cubes = open_star(spark, input_dir, database, location).cube_per_dimension()

    def publish_cube(dimension: str) -> DataFrame:
        published = publish_csv(cubes[dimension], f"{output_dir}/{dimension}.csv")
        return published.select(
            F.col(dimension).cast("string").alias("member"),
            "average_rating",
            "num_votes",
        )

    return union_labelled(
        map_concurrently(spark, publish_cube, reversed(cubes)), "dimension"
    )


def warehouse_cube(
    spark: SparkSession,
    input_dir: str | None,
    dimensions: Sequence[str] = ("year", "title_type", "genre_name"),
    measures: Sequence[str] = (),
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build a cube from stored warehouse tables, so it includes only rows that passed the constraints.

    If `input_dir` is set, the required tables are loaded from it first, unless they are already loaded.
    """
    if input_dir is None:
        return open_star(spark, None, database, location).cube(
            dimensions, measures or None
        )
    join_path = WAREHOUSE_MODEL.route_to(WAREHOUSE_MODEL.pick_dimensions(dimensions))
    cube_tables = [FACT_MOVIE_DATA, *(get_table(join.table) for join in join_path)]
    batch = open_batch(
        spark,
        input_dir,
        tables=[dep for table in cube_tables for dep in (table, *table.parents)],
    )
    warehouse = Warehouse.open(spark, database, location)
    load_tables(warehouse, batch.tables, batch.load_id)
    return star_from_warehouse(warehouse).cube(dimensions, measures or None)


def cube_from_model(
    spark: SparkSession,
    input_dir: str,
    model: str,
    dimensions: Sequence[str],
    measures: Sequence[str] = (),
) -> DataFrame:
    """Build a cube from the Parquet star schema defined in the JSON file `model`, using all measures by default."""
    star = Star.from_parquet(
        spark, StarModel.from_json(files.read_text(spark, model)), input_dir
    )
    return star.cube(dimensions, measures or None)


def cube_on_order_star(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the average discount and total quantity of order lines by customer nation and part brand.

    The star schema is defined entirely in JSON.
    """
    star = Star.from_parquet(
        spark, StarModel.from_json(_ORDER_STAR_PATH.read_text()), input_dir
    )
    return star.cube(["n_name", "p_brand"])


def cube_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by calendar year, excluding titles without a year."""
    return star_from_exports(spark, input_dir).cube(["year"])


def cube_by_title_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by title type."""
    return star_from_exports(spark, input_dir).cube(["title_type"])


def cube_by_primary_title(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by primary title."""
    return star_from_exports(spark, input_dir).cube(["primary_title"])


def cube_by_original_title(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by original-language title."""
    return star_from_exports(spark, input_dir).cube(["original_title"])


def cube_by_is_adult(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by adult flag."""
    return star_from_exports(spark, input_dir).cube(["is_adult"])


def cube_by_start_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by release year. Unlike `cube_by_year`, this includes titles with a null year."""
    return star_from_exports(spark, input_dir).cube(["start_year"])


def cube_by_end_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by series end year."""
    return star_from_exports(spark, input_dir).cube(["end_year"])


def cube_by_runtime(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by runtime in whole minutes."""
    return star_from_exports(spark, input_dir).cube(["runtime_minutes"])


def cube_by_genre(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by genre. A title counts in full toward each of its genres."""
    return star_from_exports(spark, input_dir).cube(["genre_name"])


def cube_by_person_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by the credited person's name."""
    return star_from_exports(spark, input_dir).cube(["name"])


def cube_by_birth_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by the credited person's birth year."""
    return star_from_exports(spark, input_dir).cube(["birth_year"])


def cube_by_death_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by the credited person's death year."""
    return star_from_exports(spark, input_dir).cube(["death_year"])


def cube_by_profession(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by each profession of each credited person."""
    return star_from_exports(spark, input_dir).cube(["profession"])


def cube_type_by_adult_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by title type, adult flag and calendar year."""
    return star_from_exports(spark, input_dir).cube(["title_type", "is_adult", "year"])


def cube_year_by_genre(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by calendar year and genre."""
    return star_from_exports(spark, input_dir).cube(["year", "genre_name"])


def cube_type_by_birth_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by title type and the credited person's birth year."""
    return star_from_exports(spark, input_dir).cube(["title_type", "birth_year"])


def cube_genre_by_profession(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by genre and the credited person's professions, joining all three bridge tables."""
    return star_from_exports(spark, input_dir).cube(["genre_name", "profession"])


def cube_birth_year_by_profession(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate rating and votes by the birth year and professions of the same credited person."""
    return star_from_exports(spark, input_dir).cube(["birth_year", "profession"])
