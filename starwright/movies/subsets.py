"""Data mart extraction and cascading deletes for a subset of titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.movies import tables
from starwright.movies.maintenance import title_journal
from starwright.movies.star import build_date_dimension
from starwright.operators.cube import Star
from starwright.operators.frames import union_all
from starwright.operators.joins import splittable_join
from starwright.schema import Table
from starwright.session import run_concurrently
from starwright.sources.scratch import materialize
from starwright.sources.warehouse import Warehouse

TITLE_TABLES = (
    tables.DIM_MOVIE,
    tables.FACT_MOVIE_DATA,
    tables.BRIDGE_MOVIE_GENRES,
    tables.BRIDGE_MOVIE_PRINCIPALS,
)
PERSON_TABLES = (tables.DIM_PERSON, tables.BRIDGE_PRINCIPAL_PROFESSIONS)


def build_mart_tables(star: Star, condition: str) -> dict[Table, DataFrame]:
    """Build the nine tables for titles matching a SQL `condition`, without duplicate keys or dangling foreign keys."""
    titles = materialize(star.table("titles").filter(condition), "titles")

    def filter_referenced(
        table: Table, key: str, *referencing_dfs: DataFrame
    ) -> DataFrame:
        referenced_keys = union_all(df.select(key) for df in referencing_dfs).distinct()
        return splittable_join(
            star.table(table.name), referenced_keys, key, "left_semi"
        )

    def filter_bridge(bridge: Table, key: str, parent_df: DataFrame) -> DataFrame:
        bridge_df = filter_referenced(bridge, key, parent_df).dropna(
            subset=list(bridge.key)
        )
        for foreign_key in (fk for fk in bridge.foreign_keys if fk.column != key):
            valid_keys = star.table(foreign_key.parent.name).select(
                foreign_key.column, F.lit(True).alias("known")
            )
            joined = splittable_join(bridge_df, valid_keys, foreign_key.column, "left")
            bridge_df = joined.filter(
                F.col("known") | F.isnull(foreign_key.column)
            ).drop("known")
        return materialize(bridge_df.distinct(), bridge.name)

    genres, credits = run_concurrently(
        titles.sparkSession,
        lambda: filter_bridge(tables.BRIDGE_MOVIE_GENRES, "movie_id", titles),
        lambda: filter_bridge(tables.BRIDGE_MOVIE_PRINCIPALS, "movie_id", titles),
    )
    professions = filter_bridge(
        tables.BRIDGE_PRINCIPAL_PROFESSIONS, "person_id", credits
    )
    return {
        tables.DIM_MOVIE: titles,
        tables.FACT_MOVIE_DATA: filter_referenced(
            tables.FACT_MOVIE_DATA, "movie_id", titles
        ),
        tables.DIM_DATE: build_date_dimension(
            titles.select(F.col("start_year").alias("year"))
        ),
        tables.BRIDGE_MOVIE_GENRES: genres,
        tables.BRIDGE_MOVIE_PRINCIPALS: credits,
        tables.BRIDGE_PRINCIPAL_PROFESSIONS: professions,
        tables.DIM_PERSON: filter_referenced(tables.DIM_PERSON, "person_id", credits),
        tables.DIM_GENRE: filter_referenced(tables.DIM_GENRE, "genre_id", genres),
        tables.DIM_PROFESSION: filter_referenced(
            tables.DIM_PROFESSION, "profession_id", credits, professions
        ),
    }


def remove_titles(warehouse: Warehouse, condition: str) -> None:
    """Delete titles matching a SQL `condition`, cascading to dependent rows and to persons left without credits.

    All tables are updated atomically. Nothing is written if no title matches.
    """
    stored_titles = warehouse.read(tables.DIM_MOVIE).join(
        warehouse.read(tables.FACT_MOVIE_DATA), "movie_id", "left"
    )
    title_ids = materialize(
        stored_titles.filter(condition).select("movie_id"), "removed"
    )
    if title_ids.isEmpty():
        return
    delete_flags = title_ids.withColumn("goes", F.lit(True))
    credits = splittable_join(
        warehouse.read(tables.BRIDGE_MOVIE_PRINCIPALS), delete_flags, "movie_id", "left"
    )
    orphaned = (
        credits.groupBy("person_id")
        .agg(F.every(F.isnotnull("goes")).alias("goes"))
        .filter("goes")
        .drop("goes")
    )
    person_ids = materialize(
        orphaned.join(warehouse.read(tables.DIM_PERSON), "person_id", "left_semi"),
        "removed",
    )
    credit_ids = credits.filter("goes").select("principal_id")
    derived_deletes = {
        tables.DIM_COMMUNITY: person_ids,
        tables.BRIDGE_PRINCIPAL_CHARACTERS: credit_ids,
    }
    deletes = dict.fromkeys(TITLE_TABLES, title_ids) | dict.fromkeys(
        PERSON_TABLES, person_ids
    )
    deletes |= {
        table: ids
        for table, ids in derived_deletes.items()
        if warehouse.was_written(table)
    }
    replacements = {
        table: splittable_join(warehouse.read(table), ids, ids.columns[0], "left_anti")
        for table, ids in deletes.items()
    }
    if (journal := title_journal(warehouse)).was_written():
        revoked = (
            journal.read().join(title_ids, "movie_id", "left_semi").select("update_id")
        )
        replacements[tables.REVOKED_CHANGES] = warehouse.read(
            tables.REVOKED_CHANGES
        ).union(revoked)
    warehouse.replace(replacements)
