"""Warehouse load jobs that enforce check, foreign key and primary key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.measures import values
from starwright.movies.analyses import ANALYSES, RATING_BY_BIRTH_YEAR, RATING_BY_GENRE
from starwright.movies.exports import (
    TITLE_RECORD,
    deliveries_path,
    has_line_archive,
    read_delivered_lines,
    read_updates,
    updates_path,
)
from starwright.movies.maintenance import append_late_titles
from starwright.movies.model import AVERAGE_RATING, LINK_COUNT
from starwright.movies.staged import open_batch, stage_exports
from starwright.movies.star import (
    WAREHOUSE_COLUMN_NAMES,
    StarBuilder,
    star_from_warehouse,
)
from starwright.movies.tables import (
    BRIDGE_MOVIE_GENRES,
    BRIDGE_MOVIE_PRINCIPALS,
    DIM_MOVIE,
)
from starwright.operators.constraints import LOADED
from starwright.operators.frames import from_records, union_all, union_labelled
from starwright.operators.loading import (
    validate_batch,
    load_tables,
    load_tables_strictly,
    retry_orphans,
)
from starwright.operators.reports import write_report
from starwright.session import map_concurrently, run_concurrently
from starwright.sources import files
from starwright.sources.csv_lines import MALFORMED, RECORD, SKIPPED, parse_lines
from starwright.sources.scratch import materialize, scratch_path
from starwright.sources.warehouse import Warehouse


def load_warehouse(
    spark: SparkSession,
    input_dir: str,
    database: str | None = None,
    location: str | None = None,
    rebuild: bool = False,
    partial: bool = False,
) -> DataFrame:
    """Load staged star tables or raw exports, quarantine invalid rows, and return a row count reconciliation.

    Rerunning on the same files loads only the unfinished tables. `rebuild` drops the database first.
    With `partial`, the input directory does not need to contain all nine tables.
    """
    batch = open_batch(spark, input_dir, partial)
    warehouse = Warehouse.open(spark, database, location)
    if rebuild:
        warehouse.drop()
    return load_tables(warehouse, batch.tables, batch.load_id)


def load_warehouse_strict(
    spark: SparkSession,
    input_dir: str,
    database: str | None = None,
    location: str | None = None,
    partial: bool = False,
) -> DataFrame:
    """Load each star table all-or-nothing, like a database with enforced constraints, and report failure reasons."""
    return load_tables_strictly(
        Warehouse.open(spark, database, location),
        open_batch(spark, input_dir, partial).tables,
    )


def load_table(
    spark: SparkSession,
    input_dir: str,
    database: str | None = None,
    location: str | None = None,
    deliveries_dir: str | None = None,
) -> DataFrame:
    """Append delivered CSV files to the title dimension and return the load status of each line.

    An empty dimension is first seeded with all exported titles. New titles are deduplicated, keeping the first line by
    file name and line number; all other lines are quarantined. Files are read from `deliveries_dir`, falling back to
    the line archive next to the exports.
    """
    if deliveries_dir is None and not has_line_archive(spark, input_dir):
        raise FileNotFoundError(
            f"{input_dir} has no archive of delivered lines; name the folder of the deliveries"
        )
    warehouse = Warehouse.open(spark, database, location)
    deliveries_dir = deliveries_dir or input_dir

    def seed_dimension() -> int:
        if warehouse.is_empty(DIM_MOVIE):
            warehouse.replace(
                {DIM_MOVIE: StarBuilder(spark, input_dir).build(DIM_MOVIE)}
            )
        return warehouse.read(DIM_MOVIE).count()

    def parse_deliveries() -> DataFrame:
        parsed = parse_lines(
            read_delivered_lines(spark, deliveries_dir), TITLE_RECORD.columns
        )
        return materialize(
            parsed.filter(F.col("line_kind") != SKIPPED).withColumnsRenamed(
                WAREHOUSE_COLUMN_NAMES
            ),
            "lines",
        )

    initial_title_count, lines, delivery_id = run_concurrently(
        spark,
        seed_dimension,
        parse_deliveries,
        lambda: files.fingerprint(spark, [deliveries_path(spark, deliveries_dir)]),
    )
    validation = validate_batch(
        warehouse, DIM_MOVIE, lines.filter(F.col("line_kind") == RECORD)
    )
    malformed = lines.filter(F.col("line_kind") == MALFORMED).selectExpr(
        "*", "line_kind AS status", "1 AS copies"
    )
    status_df = materialize(
        union_all(
            [validation.verdicts(precedence=("file_name", "line_no")), malformed]
        ),
        "verdicts",
    )
    is_loaded = F.col("status") == LOADED
    warehouse.set_aside(
        DIM_MOVIE,
        status_df.filter(~is_loaded),
        f"{delivery_id}_after_{initial_title_count}",
    )
    warehouse.append(DIM_MOVIE, DIM_MOVIE.conform(status_df.filter(is_loaded)))
    return status_df.select("file_name", "line_no", "movie_id", "status")


def load_late_titles(
    spark: SparkSession,
    input_dir: str,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Append late-arriving titles and recover their orphaned genre links and credits from quarantine.

    The exports are loaded first, unless already loaded. A title is late if it is missing from the exports; its first
    update that passes the check constraints is used. Returns the number of rows recovered per bridge table.
    """
    warehouse = Warehouse.open(spark, database, location)
    batch = open_batch(spark, input_dir)
    load_tables(warehouse, batch.tables, batch.load_id)
    delivery_id = files.fingerprint(spark, [updates_path(input_dir)])
    append_late_titles(
        warehouse, read_updates(spark, input_dir), batch.tables[DIM_MOVIE], delivery_id
    )
    bridge_tables = (BRIDGE_MOVIE_GENRES, BRIDGE_MOVIE_PRINCIPALS)
    recovered_counts = map_concurrently(
        spark, lambda table: retry_orphans(warehouse, table), bridge_tables
    )
    records = [
        {"table_name": table.name, "rows_recovered": row_count}
        for table, row_count in recovered_counts.items()
    ]
    return from_records(spark, records, "table_name string, rows_recovered bigint")


def raw_to_reports(
    spark: SparkSession,
    input_dir: str,
    database: str | None = None,
    output_dir: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Stage the exports, load them, and write all five reports from the rows that passed validation.

    Every stage is idempotent, so an interrupted run can be restarted. Returns analyses 1 and 4, including the link
    count for each average.
    """
    output_dir = output_dir or scratch_path(spark, "reports")
    warehouse = Warehouse.open(spark, database, location)
    batch = stage_exports(spark, input_dir, f"{output_dir}/staged")
    load_tables(warehouse, batch.tables, batch.load_id)
    star = star_from_warehouse(warehouse)
    measures = (LINK_COUNT, AVERAGE_RATING)
    cells = {
        RATING_BY_GENRE: star.cells(["genre_name"], measures),
        RATING_BY_BIRTH_YEAR: star.cells(["birth_year"], measures).filter(
            F.col("birth_year").isNotNull()
        ),
    }
    # The reports and the result share these small aggregates; materialize them to avoid repeating the bridge joins.
    materialized = map_concurrently(
        spark, lambda analysis: materialize(cells[analysis], "cells"), cells
    )
    (rating,) = values([AVERAGE_RATING])
    report_data = {
        RATING_BY_GENRE: materialized[RATING_BY_GENRE].select(rating, "genre_name"),
        RATING_BY_BIRTH_YEAR: materialized[RATING_BY_BIRTH_YEAR].select(
            "birth_year", rating
        ),
    }
    map_concurrently(
        spark,
        lambda analysis: write_report(
            star, analysis, output_dir, report_data.get(analysis)
        ),
        ANALYSES.values(),
    )
    results = {
        analysis.number: df.select(
            F.col(analysis.group).cast("string").alias("group_value"), *values(measures)
        )
        for analysis, df in materialized.items()
    }
    return union_labelled(results, "task")
