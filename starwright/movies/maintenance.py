"""Incremental loads of new and changed titles into the title dimension, fact table and date dimension."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.movies.star import (
    WAREHOUSE_COLUMN_NAMES,
    YEAR_PADDING,
    StarBuilder,
    build_date_dimension,
    parse_title_updates,
)
from starwright.movies.tables import (
    DIM_DATE,
    DIM_MOVIE,
    FACT_MOVIE_DATA,
    REVOKED_CHANGES,
    TITLES,
)
from starwright.operators.changes import LatestChangesTable, earliest_per_key, upsert
from starwright.operators.constraints import BAD_VALUE, NULL_KEY
from starwright.operators.joins import splittable_join
from starwright.operators.numbering import number_in_order
from starwright.schema import Table
from starwright.session import run_concurrently
from starwright.sources.scratch import materialize_with_metrics
from starwright.sources.warehouse import Warehouse

_ARRIVAL_ORDER = ("received_at", "update_id")


def seed_titles(warehouse: Warehouse, input_dir: str) -> None:
    """Seed the date dimension, title dimension and fact table using `seed_tables`."""
    seed_tables(warehouse, input_dir, (DIM_DATE, DIM_MOVIE, FACT_MOVIE_DATA))


def seed_tables(warehouse: Warehouse, input_dir: str, tables: Iterable[Table]) -> None:
    """Populate tables from the exports without validation, skipping any that have already been written."""
    builder = StarBuilder(warehouse.spark, input_dir)
    warehouse.replace(
        {
            table: builder.build(table)
            for table in tables
            if not warehouse.was_written(table)
        }
    )


def append_late_titles(
    warehouse: Warehouse, updates: DataFrame, staged_titles: DataFrame, delivery_id: str
) -> None:
    """Append late-arriving titles absent from `staged_titles`, quarantining rows that fail the load's value checks."""
    incoming = updates.withColumnRenamed("tconst", "movie_id")
    late = splittable_join(
        incoming, staged_titles.select("movie_id"), "movie_id", "left_anti"
    )
    is_invalid = TITLES.has_bad_value(late)
    rejected = late.filter(is_invalid).withColumns(
        {"status": F.lit(BAD_VALUE), "copies": F.lit(1)}
    )
    warehouse.set_aside(TITLES, rejected, f"{delivery_id}_values")
    append_titles(
        warehouse,
        late.filter(~is_invalid).withColumnRenamed("movie_id", "tconst"),
        f"{delivery_id}_late",
    )


def append_titles(
    warehouse: Warehouse, updates: DataFrame, delivery_id: str
) -> DataFrame:
    """Append the first update received for each new title and return the inserted fact rows.

    All other rows go to the `titles` quarantine, once per delivery. The fact table determines which titles already
    exist and is written last, so a retry completes an interrupted run.
    """
    max_fact_id = _get_max_fact_id(warehouse)
    earliest_updates = earliest_per_key(
        parse_title_updates(updates), "movie_id", _ARRIVAL_ORDER
    )
    unmatched = earliest_updates.join(
        warehouse.read(FACT_MOVIE_DATA).select("movie_id"), "movie_id", "left_anti"
    )
    new_titles = number_in_order(
        unmatched, _ARRIVAL_ORDER, "fact_id", after=max_fact_id
    )

    def append_missing(table: Table, df: DataFrame) -> None:
        warehouse.append(
            table,
            df.join(
                warehouse.read(table).select(*table.key), list(table.key), "left_anti"
            ),
        )

    def quarantine_rejected() -> None:
        if not warehouse.has_set_aside(TITLES, delivery_id):
            warehouse.set_aside(
                TITLES, _find_rejected_updates(updates, new_titles), delivery_id
            )

    run_concurrently(
        warehouse.spark,
        quarantine_rejected,
        lambda: append_missing(DIM_DATE, _extend_date_dimension(warehouse, new_titles)),
        lambda: append_missing(DIM_MOVIE, new_titles),
    )
    warehouse.append(
        FACT_MOVIE_DATA, new_titles.withColumnRenamed("start_year", "date_key")
    )
    return warehouse.read(FACT_MOVIE_DATA).filter(F.col("fact_id") > max_fact_id)


def merge_titles(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert each title's latest change and return the latest change per title across all runs.

    Changes are merged into a journal first, so a late-arriving change cannot overwrite a newer one. Existing titles
    keep their `fact_id`; new titles continue the sequence. Tables that already match the journal are not rewritten,
    so rating and vote updates do not touch the title dimension. Only a newer change restores a deleted title.
    """
    journal = title_journal(warehouse)
    journal.merge(parse_title_updates(updates))
    changes = journal.read()
    if warehouse.was_written(REVOKED_CHANGES):
        changes = changes.join(
            warehouse.read(REVOKED_CHANGES), "update_id", "left_anti"
        )
    fact_changes = changes.select(
        "movie_id", F.col("start_year").alias("date_key"), "average_rating", "num_votes"
    )
    title_upserts, fact_upserts = run_concurrently(
        warehouse.spark,
        lambda: _find_unapplied_rows(
            warehouse, DIM_MOVIE, changes.select(*DIM_MOVIE.columns)
        ),
        lambda: _find_unapplied_rows(warehouse, FACT_MOVIE_DATA, fact_changes),
    )
    replacements = {}
    if title_upserts is not None:
        replacements[DIM_MOVIE] = upsert(
            warehouse.read(DIM_MOVIE), title_upserts, "movie_id"
        )
    if fact_upserts is not None:
        unmatched = fact_upserts.filter("fact_id IS NULL").drop("fact_id")
        inserts = number_in_order(
            unmatched, ["movie_id"], "fact_id", after=_get_max_fact_id(warehouse)
        )
        facts_with_ids = fact_upserts.filter("fact_id IS NOT NULL").unionByName(inserts)
        replacements[FACT_MOVIE_DATA] = upsert(
            warehouse.read(FACT_MOVIE_DATA), facts_with_ids, "movie_id"
        )
        replacements[DIM_DATE] = _extend_date_dimension(
            warehouse, fact_upserts.withColumnRenamed("date_key", "start_year")
        )
    warehouse.replace(replacements)
    return changes


def title_journal(warehouse: Warehouse) -> LatestChangesTable:
    """Return the journal that stores the latest merged change for each title."""
    return LatestChangesTable(
        warehouse.spark, warehouse.path("title_changes"), "movie_id"
    )


def _find_unapplied_rows(
    warehouse: Warehouse, table: Table, source: DataFrame
) -> DataFrame | None:
    """Return the `source` rows that are new or changed relative to `table`, or None if there are none.

    Columns that exist only in `table` are carried over for existing titles and are null for new ones.
    """
    row_struct = F.struct(*source.columns)
    extra_cols = [name for name in table.columns if name not in source.columns]
    target = warehouse.read(table).select(
        "movie_id", *extra_cols, row_struct.alias("stored")
    )
    unapplied = (
        source.join(target, "movie_id", "left")
        .filter(~row_struct.eqNullSafe(F.col("stored")))
        .drop("stored")
    )
    unapplied, metrics = materialize_with_metrics(
        unapplied, table.name, rows=F.count("*")
    )
    return unapplied if metrics["rows"] else None


def _find_rejected_updates(updates: DataFrame, appended: DataFrame) -> DataFrame:
    """Return the updates that were not appended, with the rejection reason in `status`."""
    update_counts = (
        updates.withColumnsRenamed(WAREHOUSE_COLUMN_NAMES)
        .groupBy("update_id", *TITLES.columns)
        .count()
    )
    appended_ids = appended.select("movie_id", F.col("update_id").alias("taken"))
    joined = splittable_join(update_counts, appended_ids, "movie_id", "left")
    was_appended = F.col("update_id").eqNullSafe(F.col("taken"))
    status = (
        F.when(TITLES.typed(update_counts, "movie_id").isNull(), NULL_KEY)
        .when(F.col("taken").isNull(), "known_title")
        .when(was_appended, "repeated_delivery")
        .otherwise("later_update")
    )
    rejected = joined.withColumns(
        {"status": status, "copies": F.col("count") - was_appended.cast("int")}
    )
    return rejected.filter(F.col("copies") > 0)


def _extend_date_dimension(warehouse: Warehouse, titles: DataFrame) -> DataFrame:
    """Return the date dimension, extended without gaps to cover `YEAR_PADDING` years around each title's year."""
    year = F.col("start_year")
    padded_years = titles.select(
        F.explode(F.array(year - YEAR_PADDING, year + YEAR_PADDING)).alias("year")
    )
    return build_date_dimension(
        warehouse.read(DIM_DATE).select("year").unionByName(padded_years), extension=0
    )


def _get_max_fact_id(warehouse: Warehouse) -> int:
    return warehouse.read(FACT_MOVIE_DATA).agg(F.max("fact_id")).first()[0] or 0
