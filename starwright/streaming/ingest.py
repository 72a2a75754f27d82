"""Taking in title files and credits as they arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.movies import exports
from starwright.movies.exports import MOVIE_PRINCIPALS, TITLE_RECORD
from starwright.movies.star import (
    WAREHOUSE_COLUMN_NAMES,
    star_from_exports,
    star_from_warehouse,
)
from starwright.movies.tables import BRIDGE_MOVIE_PRINCIPALS
from starwright.operators.constraints import DUPLICATE_KEY, LOADED, inspect
from starwright.operators.cube import Star
from starwright.operators.sizing import sized_for_files
from starwright.session import run_concurrently
from starwright.sources import files
from starwright.sources.csv_lines import (
    LINE_SCHEMA,
    MALFORMED,
    RECORD,
    with_line_source,
    number_lines,
    parse_lines,
)
from starwright.sources.scratch import materialize_with_metrics, scratch_path
from starwright.sources.warehouse import Warehouse
from starwright.streaming.running import Pace, read_parquet_stream, run_stream

_TOTALS_SCHEMA = "file_name string, ingested_rows bigint, malformed_lines bigint, average_rating double, num_votes bigint"


def stream_csv_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest delivered title files as they arrive, and return the control totals of each file.

    Typed rows go to `staging`, malformed lines to `quarantine` and the totals to `totals`, each in one partition per
    batch. The input is a folder of CSV files, or archive tables of their lines that each hold whole files.
    """
    output_dir = output_dir or scratch_path(spark, "ingest")
    from_files = not exports.has_line_archive(spark, input_dir)
    if from_files:
        stream = with_line_source(pace.reader(spark).text(input_dir))
    else:
        stream = read_parquet_stream(
            spark, input_dir, exports.DELIVERED_LINES_NAME, LINE_SCHEMA, pace
        )

    def ingest(batch: DataFrame, number: int) -> None:
        _ingest_lines(number_lines(batch) if from_files else batch, output_dir, number)

    files.make_directory(spark, f"{output_dir}/totals")
    run_stream(stream, ingest, f"{output_dir}/checkpoint", pace)
    return (
        spark.read.schema(_TOTALS_SCHEMA).parquet(f"{output_dir}/totals").drop("batch")
    )


def stream_credit_load(
    spark: SparkSession,
    input_dir: str,
    database: str | None = None,
    location: str | None = None,
    pace: Pace = Pace(),
    against_warehouse: bool = False,
) -> DataFrame:
    """Load arriving credits into their bridge table under its constraints, and return the status of each credit.

    References are checked against the exports, or with `against_warehouse` against the dimensions as loaded. A credit
    that is delivered again is ignored, however much later: the table and its quarantine remember the ids, so the
    stream keeps no state that would grow without bound.
    """
    warehouse = Warehouse.open(spark, database, location)
    table = BRIDGE_MOVIE_PRINCIPALS
    star = (
        star_from_warehouse(warehouse)
        if against_warehouse
        else star_from_exports(spark, input_dir)
    )

    def load(batch: DataFrame, number: int) -> None:
        _load_credits(warehouse, batch, star, f"stream_{number}")

    credits = read_parquet_stream(
        spark,
        input_dir,
        MOVIE_PRINCIPALS.name,
        exports.parquet_schema(MOVIE_PRINCIPALS),
        pace,
    )
    run_stream(credits, load, warehouse.path("checkpoints", table.name), pace)
    loaded = warehouse.read(table).withColumn("status", F.lit(LOADED))
    return loaded.unionByName(_read_stream_rejects(warehouse).drop("load_id")).select(
        "principal_id", "movie_id", "person_id", "status"
    )


def _read_stream_rejects(warehouse: Warehouse) -> DataFrame:
    """What other loads refused is left out, because they may have checked it against other parents."""
    refused = warehouse.quarantine(BRIDGE_MOVIE_PRINCIPALS).filter(
        F.col("load_id").startswith("stream_")
    )
    return BRIDGE_MOVIE_PRINCIPALS.conform(refused, keep=["status", "load_id"])


def _load_credits(
    warehouse: Warehouse, batch: DataFrame, star: Star, load_id: str
) -> None:
    """Load one batch. Repeating it appends only what is missing, and writes the same quarantine again."""
    table = BRIDGE_MOVIE_PRINCIPALS
    id_columns = [
        *table.key,
        *(foreign_key.column for foreign_key in table.foreign_keys),
    ]
    bounds = {
        f"{end.__name__}_{column}": end(column)
        for column in id_columns
        for end in (F.min, F.max)
    }
    with sized_for_files(batch):
        credits, seen = materialize_with_metrics(
            batch.withColumnsRenamed(WAREHOUSE_COLUMN_NAMES), "credits", **bounds
        )

    # Ids mostly rise, so the batch's ranges let Parquet skip much of what is stored.
    def nearby(column: str) -> Column:
        return F.col(column).between(seen[f"min_{column}"], seen[f"max_{column}"])

    parents = {
        key.parent: star.table_where(key.parent.name, nearby(key.column))
        for key in table.foreign_keys
    }
    stored = (
        None
        if warehouse.is_empty(table)
        else warehouse.read(table).filter(nearby("principal_id"))
    )
    verdicts = inspect(credits, table, parents.get, stored).verdicts()
    refused_before = _read_stream_rejects(warehouse).filter(
        (F.col("load_id") != load_id) & nearby("principal_id")
    )
    refused = verdicts.filter(~F.col("status").isin(LOADED, DUPLICATE_KEY))
    with sized_for_files(credits):
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.set_aside(
                table,
                refused.join(refused_before, "principal_id", "left_anti"),
                load_id,
            ),
            lambda: warehouse.append(
                table, table.conform(verdicts.filter(F.col("status") == LOADED))
            ),
        )


def _ingest_lines(lines: DataFrame, output_dir: str, batch: int) -> None:
    """Write one batch of whole files. Each output replaces its own partition, so the batch can be repeated."""
    kept = ("file_name", "line_no", "line_text", "line_kind")
    parsed = TITLE_RECORD.conform(
        parse_lines(lines, TITLE_RECORD.columns), keep=kept
    ).persist()
    is_record = F.col("line_kind") == RECORD
    is_malformed = F.col("line_kind") == MALFORMED
    outputs = {
        "staging": parsed.filter(is_record).drop("line_text", "line_kind"),
        "quarantine": parsed.filter(is_malformed).select(
            "file_name", "line_no", "line_text"
        ),
        "totals": parsed.groupBy("file_name").agg(
            F.count_if(is_record).alias("ingested_rows"),
            F.count_if(is_malformed).alias("malformed_lines"),
            F.avg("average_rating").alias("average_rating"),
            F.sum("num_votes").alias("num_votes"),
        ),
    }
    try:
        for name, rows in outputs.items():
            rows.write.mode("overwrite").parquet(f"{output_dir}/{name}/batch={batch}")
    finally:
        parsed.unpersist()
