"""Build the movie star schema from a directory of exports, or read it from a loaded warehouse."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.model import StarModel
from starwright.movies import exports, tables
from starwright.movies.model import EXPORT_MODEL, WAREHOUSE_MODEL
from starwright.operators.cube import Star
from starwright.operators.numbering import number_by_position
from starwright.schema import Table
from starwright.sources.warehouse import Warehouse

# Number of extra years at each end of the date dimension.
YEAR_PADDING = 5

WAREHOUSE_COLUMN_NAMES = {
    "tconst": "movie_id",
    "nconst": "person_id",
    "primary_name": "name",
}

_EXPORT_BY_TABLE = {
    tables.TITLES: exports.MOVIES,
    tables.DIM_MOVIE: exports.MOVIES,
    tables.DIM_DATE: exports.MOVIES,
    tables.FACT_MOVIE_DATA: exports.MOVIES,
    tables.DIM_PERSON: exports.PERSON_NAMES,
    tables.DIM_GENRE: exports.GENRES,
    tables.DIM_PROFESSION: exports.PROFESSIONS,
    tables.BRIDGE_MOVIE_GENRES: exports.MOVIE_GENRES,
    tables.BRIDGE_MOVIE_PRINCIPALS: exports.MOVIE_PRINCIPALS,
    tables.BRIDGE_PRINCIPAL_PROFESSIONS: exports.NAME_PROFESSIONS,
}


class StarBuilder:
    """Transforms exports into star schema tables without dropping or merging rows. Validation happens at load time."""

    def __init__(
        self, spark: SparkSession, input_dir: str, year_extension: int = YEAR_PADDING
    ) -> None:
        self._read = cache(lambda export: exports.read_export(spark, input_dir, export))
        self._year_extension = year_extension

    def draft(self, table: Table) -> DataFrame:
        """Return the table with raw values, so that a load can distinguish malformed values from missing ones."""
        df = self._read(_EXPORT_BY_TABLE[table]).withColumnsRenamed(
            WAREHOUSE_COLUMN_NAMES
        )
        if table is tables.DIM_DATE:
            return build_date_dimension(
                df.select(exports.MOVIES.typed(df, "start_year").alias("year")),
                self._year_extension,
            )
        if table is tables.FACT_MOVIE_DATA:
            with_date_key = df.withColumnRenamed("start_year", "date_key")
            df = number_by_position(with_date_key, exports.SOURCE_POSITION, "fact_id")
        return df.select(*table.columns)

    def build(self, table: Table, prefilter: Column | None = None) -> DataFrame:
        """Return the table cast to its declared types, with missing and malformed values as null.

        `prefilter` is applied to the raw values before casting.
        """
        raw_df = self.draft(table)
        return table.conform(raw_df if prefilter is None else raw_df.filter(prefilter))


def star_from_exports(
    spark: SparkSession, input_dir: str, model: StarModel = EXPORT_MODEL
) -> Star:
    """Return a `Star` over all exported rows, computed on demand without a warehouse load."""
    builder = StarBuilder(spark, input_dir)

    def build_table(name: str, prefilter: Column | None = None) -> DataFrame:
        return builder.build(tables.get_table(name), prefilter)

    return Star(model, cache(build_table), tables.TABLE_NAMES, prefiltered=build_table)


def star_from_warehouse(warehouse: Warehouse) -> Star:
    """Return a `Star` over the rows loaded into the warehouse."""

    def read_table(name: str) -> DataFrame:
        if name != tables.TITLES.name:
            return warehouse.read(tables.get_table(name))
        joined = warehouse.read(tables.DIM_MOVIE).join(
            warehouse.read(tables.FACT_MOVIE_DATA), "movie_id"
        )
        return joined.select(*tables.TITLES.columns)

    is_bucketed = warehouse.was_written(tables.FACT_MOVIE_DATA) and warehouse.buckets(
        tables.FACT_MOVIE_DATA
    )
    return Star(
        WAREHOUSE_MODEL,
        read_table,
        tables.TABLE_NAMES,
        bucket_key="movie_id" if is_bucketed else None,
    )


def open_star(
    spark: SparkSession,
    input_dir: str | None,
    database: str | None,
    location: str | None = None,
) -> Star:
    """Open the star schema from the warehouse `database` if given, otherwise from the exports in `input_dir`."""
    if database is not None:
        return star_from_warehouse(Warehouse.existing(spark, database, location))
    if input_dir is None:
        raise ValueError("Either an input folder or a database is needed")
    return star_from_exports(spark, input_dir)


def year_span(years: DataFrame, extension: int = 0) -> DataFrame:
    """Return one row with the min and max `year`, padded by `extension`. Both are null if there are no years."""
    if extension < 0:
        raise ValueError(f"The year extension must not be negative, but is {extension}")
    return years.agg(
        (F.min("year") - extension).alias("first_year"),
        (F.max("year") + extension).alias("last_year"),
    )


def build_date_dimension(years: DataFrame, extension: int = YEAR_PADDING) -> DataFrame:
    """Build the date dimension with one row per year in the padded range, including years without titles."""
    year_col = F.explode(F.sequence("first_year", "last_year")).alias("year")
    return (
        year_span(years, extension)
        .select(year_col)
        .withColumn("date_key", F.col("year"))
    )


def parse_title_updates(updates: DataFrame) -> DataFrame:
    """Cast batch or streaming updates to the `titles` schema, dropping rows with a null or empty `tconst`."""
    keyed_updates = updates.filter(F.col("tconst") != "").withColumnsRenamed(
        WAREHOUSE_COLUMN_NAMES
    )
    return tables.TITLES.conform(
        keyed_updates, keep=("update_id", "changed_at", "received_at")
    )
