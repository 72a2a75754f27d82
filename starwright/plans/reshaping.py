"""Jobs that reshape a stored star schema: add the character dimension, delete titles and extract a data mart.

A `condition` is a Spark SQL predicate over a title's columns and measures.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.movies.characters import find_malformed_role_lists, character_tables
from starwright.movies.maintenance import seed_tables
from starwright.movies.star import star_from_exports, open_star
from starwright.movies.subsets import (
    PERSON_TABLES,
    TITLE_TABLES,
    build_mart_tables,
    remove_titles,
)
from starwright.movies.tables import (
    BRIDGE_MOVIE_PRINCIPALS,
    BRIDGE_PRINCIPAL_CHARACTERS,
    DIM_CHARACTER,
    STAR_TABLES,
)
from starwright.operators.frames import from_records, union_labelled
from starwright.operators.joins import splittable_join
from starwright.schema import Table
from starwright.session import map_concurrently
from starwright.sources.warehouse import Warehouse


def build_character_dimension(
    spark: SparkSession,
    input_dir: str | None,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Write the character dimension and its bridge table to the credits, and return each credit's characters.

    Existing tables are overwritten, and credits whose role list is not a JSON array of strings are quarantined. Credits
    are read from the exports, or from the warehouse if `input_dir` is not given. Cubes group by `character_name`.
    """
    star = (
        star_from_exports(spark, input_dir)
        if input_dir
        else open_star(spark, None, database, location)
    )
    warehouse = Warehouse.open(spark, database, location)
    warehouse.set_aside(
        BRIDGE_MOVIE_PRINCIPALS, find_malformed_role_lists(star), "characters"
    )
    warehouse.replace(character_tables(star))
    roles = splittable_join(
        warehouse.read(BRIDGE_PRINCIPAL_CHARACTERS),
        warehouse.read(DIM_CHARACTER),
        "character_id",
    )
    credits = (
        star.table(BRIDGE_MOVIE_PRINCIPALS.name)
        .select("principal_id", "movie_id", "person_id")
        .distinct()
    )
    joined_df = roles.join(credits, "principal_id")
    return joined_df.select(
        "principal_id",
        "position",
        "movie_id",
        "person_id",
        "character_id",
        "character_name",
    )


def delete_titles(
    spark: SparkSession,
    input_dir: str | None,
    condition: str,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Delete matching titles from the warehouse, cascading to facts, links, credits and persons left with no credits.

    If `input_dir` is given, tables that were never written are first seeded from it without validation. Returns each
    table's initial, deleted and remaining row counts. A deleted title is reinserted only by a change newer than those
    already merged.
    """
    if input_dir is None and database is None:
        raise ValueError("Either an input folder or a database is needed")
    tables = (*TITLE_TABLES, *PERSON_TABLES)
    warehouse = (Warehouse.open if input_dir else Warehouse.existing)(
        spark, database, location
    )
    if input_dir:
        seed_tables(warehouse, input_dir, tables)

    def count_rows() -> dict[Table, int]:
        return map_concurrently(
            spark, lambda table: warehouse.read(table).count(), tables
        )

    before = count_rows()
    remove_titles(warehouse, condition)
    records = [
        {
            "table_name": table.name,
            "rows_before": before[table],
            "rows_deleted": before[table] - n,
            "rows_after": n,
        }
        for table, n in count_rows().items()
    ]
    return from_records(
        spark,
        records,
        "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint",
    )


def delete_adult_titles(
    spark: SparkSession,
    input_dir: str | None,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Delete titles flagged as adult. Titles with a null flag are retained."""
    return delete_titles(spark, input_dir, "is_adult", database, location)


def extract_data_mart(
    spark: SparkSession,
    input_dir: str,
    condition: str = "title_type = 'feature' AND num_votes >= 100",
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Write a self-contained star schema of the matching titles to `database`, and return its rows' primary keys.

    Values and IDs match the full star schema, so cubes and analyses can run on the mart alone. An existing mart is
    replaced atomically.
    """
    mart = Warehouse.open(spark, database, location)
    mart.replace(build_mart_tables(star_from_exports(spark, input_dir), condition))

    def read_keys(table: Table) -> DataFrame:
        key_cols = (
            F.col(column).cast("string").alias(f"key_{i}")
            for i, column in enumerate(table.key, start=1)
        )
        return mart.read(table).select(*key_cols)

    return union_labelled(
        {table.name: read_keys(table) for table in STAR_TABLES}, "table_name"
    )
