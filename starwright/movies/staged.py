"""The staging layer between the star builder and the warehouse load.

A load scans each table several times, a few columns at a time. Parsing text and assigning fact ids are too expensive
to repeat for every scan, so the affected tables are materialized to scratch storage first.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starwright.movies.exports import EXPORTS, export_path
from starwright.movies.star import StarBuilder
from starwright.movies.tables import FACT_MOVIE_DATA, STAR_TABLES
from starwright.schema import Table
from starwright.session import map_concurrently
from starwright.sources import files
from starwright.sources.csv import normalize_name, read_csv_text
from starwright.sources.parquet import store
from starwright.sources.scratch import materialize


@dataclass(frozen=True)
class StagedBatch:
    """Star schema tables staged for loading. The same input files always produce the same `load_id`."""

    tables: Mapping[Table, DataFrame]
    load_id: str


class _LazyStagedTables(Mapping):
    """A mapping that stages each table on first access, so staging one does not block loading the others."""

    def __init__(
        self, stage_table: Callable[[Table], DataFrame], tables: Sequence[Table]
    ) -> None:
        self._stages = {
            table: cache(lambda table=table: stage_table(table)) for table in tables
        }

    def __getitem__(self, table: Table) -> DataFrame:
        return self._stages[table]()

    def __iter__(self) -> Iterator[Table]:
        return iter(self._stages)

    def __len__(self) -> int:
        return len(self._stages)


def open_batch(
    spark: SparkSession,
    input_dir: str,
    allow_partial: bool = False,
    tables: Sequence[Table] = STAR_TABLES,
) -> StagedBatch:
    """Read staged `tables` from files named like `dim_movie.csv`, `DimMovie.csv` or `dim_movie.parquet`.

    If `input_dir` has no staged tables, it is assumed to contain raw exports, which are transformed on the fly.
    If only some tables are present, `FileNotFoundError` is raised unless `allow_partial` is set.
    """
    available_paths = {
        normalize_name(name): f"{input_dir}/{name}"
        for name in files.list_names(spark, input_dir)
    }
    paths = {
        table: available_paths[name]
        for table in tables
        for name in (
            normalize_name(f"{table.name}.csv"),
            normalize_name(f"{table.name}.parquet"),
        )
        if name in available_paths
    }
    if not paths:
        return stage_exports(spark, input_dir, tables=tables)
    missing = [table.name for table in tables if table not in paths]
    if missing and not allow_partial:
        raise FileNotFoundError(
            f"{input_dir} lacks {', '.join(missing)}; ask for a partial load to go on without"
        )

    def read_table(table: Table) -> DataFrame:
        if paths[table].endswith(".parquet"):
            return spark.read.parquet(paths[table]).select(*table.columns)
        return materialize(
            read_csv_text(spark, paths[table], table.columns), table.name
        )

    return StagedBatch(
        map_concurrently(spark, read_table, paths),
        files.fingerprint(spark, paths.values()),
    )


def stage_exports(
    spark: SparkSession,
    input_dir: str,
    staging_dir: str | None = None,
    tables: Sequence[Table] = STAR_TABLES,
) -> StagedBatch:
    """Transform the exports into star schema tables, preserving malformed values for load validation.

    If `staging_dir` is given, the tables are written there as Parquet.
    """
    builder = StarBuilder(spark, input_dir)
    paths = [export_path(spark, input_dir, export) for export in EXPORTS]
    has_csv = any(path.endswith(".csv") for path in paths)

    def stage(table: Table) -> DataFrame:
        raw_df = builder.draft(table)
        if staging_dir is not None:
            return store(raw_df, f"{staging_dir}/{table.name}.parquet")
        return (
            materialize(raw_df, table.name)
            if has_csv or table is FACT_MOVIE_DATA
            else raw_df
        )

    staged = (
        map_concurrently(spark, stage, tables)
        if staging_dir or has_csv
        else _LazyStagedTables(stage, tables)
    )
    return StagedBatch(staged, files.fingerprint(spark, paths))
