"""Jobs that apply the title change log to the warehouse and its cubes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.measures import values
from starwright.functions.periods import utc_month
from starwright.model import Dimension
from starwright.movies.exports import read_updates, updates_path
from starwright.movies.maintenance import append_titles, merge_titles, seed_titles
from starwright.movies.model import LINK_MEASURES, TITLE_MEASURES
from starwright.movies.star import (
    star_from_exports,
    parse_title_updates,
    star_from_warehouse,
)
from starwright.operators.changes import CHANGE_ORDER, IncrementalCube, latest_per_key
from starwright.operators.cube import roll_up
from starwright.operators.frames import union_all
from starwright.operators.history import build_version_history
from starwright.sources import files
from starwright.sources.parquet import store
from starwright.sources.scratch import scratch_path
from starwright.sources.warehouse import Warehouse

_TRACKED_COLUMNS = (
    "title_type",
    "primary_title",
    "start_year",
    "end_year",
    "runtime_minutes",
)


def append_new_titles(
    spark: SparkSession,
    input_dir: str,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Append titles found only in the updates, continuing the fact key sequence without gaps; return their facts."""
    warehouse = Warehouse.open(spark, database, location)
    seed_titles(warehouse, input_dir)
    return append_titles(
        warehouse,
        read_updates(spark, input_dir),
        files.fingerprint(spark, [updates_path(input_dir)]),
    )


def upsert_titles(
    spark: SparkSession,
    input_dir: str,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Upsert the updates and return all stored titles, marked as inserted, updated or kept relative to the export."""
    warehouse = Warehouse.open(spark, database, location)
    seed_titles(warehouse, input_dir)
    changed = merge_titles(warehouse, read_updates(spark, input_dir)).select(
        "movie_id", F.lit(True).alias("changed")
    )
    exported = (
        star_from_exports(spark, input_dir)
        .table("titles")
        .select("movie_id", F.lit(True).alias("exported"))
    )
    outcome = (
        F.when(F.isnull("exported"), "inserted")
        .when(F.col("changed"), "updated")
        .otherwise("kept")
    )
    stored_titles = star_from_warehouse(warehouse).table("titles")
    joined_df = stored_titles.join(changed, "movie_id", "left").join(
        exported, "movie_id", "left"
    )
    return joined_df.select(
        "movie_id",
        "title_type",
        "primary_title",
        "start_year",
        "runtime_minutes",
        "average_rating",
        "num_votes",
        outcome.alias("outcome"),
    )


def title_history(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 title history, with one version and validity interval per change to the tracked columns.

    A late-arriving update can fall between two stored versions, so the history is rebuilt from the full log each run.
    """
    updates = parse_title_updates(read_updates(spark, input_dir)).select(
        "movie_id", *CHANGE_ORDER, *_TRACKED_COLUMNS
    )
    snapshot = (
        star_from_exports(spark, input_dir)
        .table("titles")
        .select("movie_id", *_TRACKED_COLUMNS)
    )
    versions = union_all(
        [snapshot, latest_per_key(updates, ["movie_id", "changed_at"])]
    )
    return store(
        build_version_history(versions, "movie_id", "changed_at", _TRACKED_COLUMNS),
        output,
    )


def refresh_year_cube(
    spark: SparkSession, input_dir: str, cube_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored release-year cube from the updates, and return its measures before and after."""
    cube_path = cube_dir or scratch_path(spark, "year-cube")
    cube = IncrementalCube(
        star_from_exports(spark, input_dir),
        cube_path,
        "movie_id",
        ["start_year"],
        TITLE_MEASURES,
    )
    before = cube.read().toDF("start_year", "old_titles", "old_rating", "old_votes")
    cube.apply(parse_title_updates(read_updates(spark, input_dir)))
    after = cube.read().toDF("start_year", "new_titles", "new_rating", "new_votes")
    agg_exprs = [
        F.max(column).alias(column) for column in before.columns[1:] + after.columns[1:]
    ]
    return (
        union_all([before, after])
        .groupBy("start_year")
        .agg(*agg_exprs)
        .fillna(0, ["old_titles", "new_titles"])
    )


def genre_cube_by_month_end(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a month-end snapshot of the genre cube for each month with at least one change.

    Each title version is joined to its genres once, along with its validity interval. Only the small aggregated
    result is then exploded into the months in that interval.
    """
    star = star_from_exports(spark, input_dir)
    raw_updates = read_updates(spark, input_dir)
    month = utc_month(F.col("changed_at"))
    fact_cols = ["movie_id", "average_rating", "num_votes"]
    changes = parse_title_updates(raw_updates).select(
        *fact_cols, *CHANGE_ORDER, month.alias("from_month")
    )
    versions = union_all(
        [
            star.table("titles").select(*fact_cols),
            latest_per_key(changes, ["movie_id", "from_month"]),
        ]
    )
    # Each title has at most one version per month here, so window partitions stay small even for hot keys.
    title_window = Window.partitionBy("movie_id").orderBy("from_month")
    intervals = versions.withColumn("to_month", F.lead("from_month").over(title_window))
    dimensions = [
        "genre_name",
        Dimension("from_month", star.model.fact),
        Dimension("to_month", star.model.fact),
    ]

    month_start = F.col("month_start")
    valid_from = F.col("from_month")
    valid_to = F.col("to_month")
    monthly_df = (
        star.with_fact(intervals)
        .cells(dimensions, LINK_MEASURES)
        .withColumn("months", raw_updates.agg(F.collect_set(month)).scalar())
        .withColumn("month_start", F.explode("months"))
        .filter(
            (valid_from.isNull() | (valid_from <= month_start))
            & (valid_to.isNull() | (month_start < valid_to))
        )
    )
    cube_df = roll_up(monthly_df, ["month_start", "genre_name"], LINK_MEASURES)
    return cube_df.select("month_start", "genre_name", *values(LINK_MEASURES))
