"""Jobs that build the star schema tables from the exports, without filtering or deduplicating rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.movies import tables
from starwright.movies.star import YEAR_PADDING, StarBuilder
from starwright.operators.frames import union_labelled
from starwright.schema import Table
from starwright.session import map_concurrently
from starwright.sources.csv import publish_csv
from starwright.sources.parquet import store
from starwright.sources.scratch import scratch_path


def build_star(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year_extension: int = YEAR_PADDING,
    keep_cells: bool = False,
) -> DataFrame:
    """Stage the nine star schema tables as `<table>.csv`, and return the row and null counts of each as read back.

    Unparseable years and runtimes become null. `keep_cells` preserves the raw values so that a load can reject them.
    """
    output_dir = output_dir or scratch_path(spark, "star")
    builder = StarBuilder(spark, input_dir, year_extension)
    table_dfs = {
        table: builder.draft(table) if keep_cells else builder.build(table)
        for table in tables.STAR_TABLES
    }

    def stage_table(table: Table) -> DataFrame:
        staged_df = publish_csv(table_dfs[table], f"{output_dir}/{table.name}.csv")
        null_count = F.count("*") * len(table.columns) - sum(
            F.count(column) for column in table.columns
        )
        return staged_df.agg(
            F.count("*").alias("row_count"), null_count.alias("null_cells")
        )

    table_stats = map_concurrently(spark, stage_table, table_dfs)
    return union_labelled(
        {table.name: stats for table, stats in table_stats.items()}, "table_name"
    )


def dim_movie(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the title dimension, with a boolean adult flag and integer years and runtimes."""
    return StarBuilder(spark, input_dir).build(tables.DIM_MOVIE)


def dim_person(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the person dimension, with integer birth and death years. Persons are not deduplicated by name."""
    return StarBuilder(spark, input_dir).build(tables.DIM_PERSON)


def dim_date(
    spark: SparkSession, input_dir: str, year_extension: int = YEAR_PADDING
) -> DataFrame:
    """Build a contiguous date dimension covering all release years, padded by `year_extension` years on each side."""
    return StarBuilder(spark, input_dir, year_extension).build(tables.DIM_DATE)


def lookup_dimensions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `dim_genre.parquet` and `dim_profession.parquet`, preserving source IDs, and return their members."""
    output_dir, builder = output_dir or scratch_path(spark, "lookups"), StarBuilder(
        spark, input_dir
    )
    members = {
        table.name: store(
            builder.build(table), f"{output_dir}/{table.name}.parquet"
        ).toDF("member_id", "member_name")
        for table in (tables.DIM_GENRE, tables.DIM_PROFESSION)
    }
    return union_labelled(members, "table_name")


def bridge_movie_genres(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the bridge table between titles and genres."""
    return StarBuilder(spark, input_dir).build(tables.BRIDGE_MOVIE_GENRES)


def bridge_movie_principals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the credits bridge table between titles and persons, converting missing-value markers to null."""
    return StarBuilder(spark, input_dir).build(tables.BRIDGE_MOVIE_PRINCIPALS)


def bridge_principal_professions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the bridge table between persons and professions."""
    return StarBuilder(spark, input_dir).build(tables.BRIDGE_PRINCIPAL_PROFESSIONS)


def fact_movie_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the fact table of ratings and votes, with surrogate keys 1..N assigned in export order."""
    return StarBuilder(spark, input_dir).build(tables.FACT_MOVIE_DATA)
