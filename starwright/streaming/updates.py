"""Streaming jobs over the title change log. No watermarks are used, because late updates must not be dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import empty_to_null
from starwright.functions.periods import SECONDS_PER_DAY, utc_day
from starwright.movies.exports import UPDATE_SCHEMA, UPDATES_NAME
from starwright.movies.model import LINK_MEASURES
from starwright.movies.star import star_from_exports, parse_title_updates
from starwright.operators.changes import LatestChangesTable, IncrementalCube
from starwright.sources import files
from starwright.sources.scratch import materialize_with_metrics, scratch_path
from starwright.streaming.running import Pace, read_parquet_stream, run_stream

_LATE_AFTER_MICROSECONDS = SECONDS_PER_DAY * 1_000_000


def stream_title_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest rating and vote count of each updated title, and return the resulting table."""
    output_dir = output_dir or scratch_path(spark, "current-ratings")
    ratings_table = LatestChangesTable(spark, f"{output_dir}/table", "movie_id")
    changes = parse_title_updates(_read_update_stream(spark, input_dir, pace))
    ratings = changes.select(
        "movie_id", "update_id", "changed_at", "average_rating", "num_votes"
    )
    run_stream(
        ratings,
        lambda batch, _: ratings_table.merge(batch),
        f"{output_dir}/checkpoint",
        pace,
    )
    return ratings_table.read()


def stream_genre_cube(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Initialize the genre cube from the exports, republish it after each micro-batch, and return it."""
    output_dir = output_dir or scratch_path(spark, "genre-cube")
    cube = IncrementalCube(
        star_from_exports(spark, input_dir),
        output_dir,
        "movie_id",
        ["genre_name"],
        LINK_MEASURES,
    )
    changes = parse_title_updates(_read_update_stream(spark, input_dir, pace))
    run_stream(
        changes, lambda batch, _: cube.apply(batch), f"{output_dir}/checkpoint", pace
    )
    return cube.read()


def stream_daily_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain counts of updates, distinct titles and late arrivals per UTC change day and title type.

    The streaming query is stateless. Deduplicated updates are stored in a table partitioned by day, and each
    micro-batch reads and re-aggregates only the affected partitions.
    """
    output_dir = output_dir or scratch_path(spark, "daily-updates")
    history_dir = f"{output_dir}/seen"
    # A day's update count never decreases, so it can serve as the version column for the upsert.
    daily_counts = LatestChangesTable(
        spark,
        f"{output_dir}/table",
        ["change_day", "title_type"],
        order=["update_count"],
    )

    def upsert_daily_counts(batch: DataFrame, _: int) -> None:
        events, metrics = materialize_with_metrics(
            _prepare_update_events(batch), "sightings", days=F.collect_set("change_day")
        )

        def read_affected_partitions() -> DataFrame:
            history = spark.read.schema(events.schema).parquet(history_dir)
            return history.filter(F.col("change_day").isin(metrics["days"]))

        new_events = events.join(
            read_affected_partitions(), "update_id", "left_anti"
        ).hint("rebalance", "change_day")
        new_events.write.mode("append").partitionBy("change_day").parquet(history_dir)
        daily_counts.merge(
            read_affected_partitions()
            .groupBy("change_day", "title_type")
            .agg(
                F.count("*").alias("update_count"),
                F.count_distinct("movie_id").alias("title_count"),
                F.count_if("is_late").alias("late_count"),
            )
        )

    files.make_directory(spark, history_dir)
    run_stream(
        _read_update_stream(spark, input_dir, pace),
        upsert_daily_counts,
        f"{output_dir}/checkpoint",
        pace,
    )
    return daily_counts.read()


def _prepare_update_events(updates: DataFrame) -> DataFrame:
    """Select the columns needed for the daily counts and deduplicate the updates."""
    return updates.select(
        "update_id",
        empty_to_null(F.col("tconst")).alias("movie_id"),
        empty_to_null(F.col("title_type")).alias("title_type"),
        (
            F.unix_micros("received_at") - F.unix_micros("changed_at")
            > _LATE_AFTER_MICROSECONDS
        ).alias("is_late"),
        utc_day(F.col("changed_at")).alias("change_day"),
    ).distinct()


def _read_update_stream(spark: SparkSession, input_dir: str, pace: Pace) -> DataFrame:
    return read_parquet_stream(spark, input_dir, UPDATES_NAME, UPDATE_SCHEMA, pace)
