"""Schemas, path resolution and readers for the raw exports of the title catalog.

An export is `<name>.parquet` or `<name>.csv`, either of which may be a single file or a directory of part files.
"""

from pyspark.sql import DataFrame, SparkSession

from starwright.schema import (
    FLAG,
    ID,
    INTEGER,
    NOTE,
    REAL,
    TEXT,
    ForeignKey,
    Table,
    WholeNumber,
)
from starwright.sources import files
from starwright.sources.csv import read_csv_text
from starwright.sources.csv_lines import LINE_SCHEMA, read_lines

# Vote counts that overflow 32 bits are corrupt. Using bigint preserves them until load validation rejects them.
VOTES = WholeNumber(sql_type="bigint", must_fit="int")

TITLE_RECORD = Table(
    "title_record",
    {
        "tconst": TEXT,
        "title_type": TEXT,
        "primary_title": TEXT,
        "original_title": TEXT,
        "is_adult": FLAG,
        "start_year": INTEGER,
        "end_year": INTEGER,
        "runtime_minutes": INTEGER,
        "average_rating": REAL,
        "num_votes": VOTES,
    },
    key=("tconst",),
)

# A record's offset in the export. For CSV it is derived from the source files.
SOURCE_POSITION = "src_pos"

MOVIES = Table("movies", {**TITLE_RECORD.columns, SOURCE_POSITION: ID}, key=("tconst",))
GENRES = Table("genres", {"genre_id": ID, "genre_name": TEXT}, key=("genre_id",))
PROFESSIONS = Table(
    "professions", {"profession_id": ID, "profession": TEXT}, key=("profession_id",)
)
PERSON_NAMES = Table(
    "person_names",
    {
        "nconst": TEXT,
        "primary_name": TEXT,
        "birth_year": INTEGER,
        "death_year": INTEGER,
    },
    key=("nconst",),
)
MOVIE_GENRES = Table(
    "movie_genres",
    {"tconst": TEXT, "genre_id": ID},
    key=("tconst", "genre_id"),
    foreign_keys=(ForeignKey("tconst", MOVIES), ForeignKey("genre_id", GENRES)),
)
NAME_PROFESSIONS = Table(
    "name_professions",
    {"nconst": TEXT, "profession_id": ID},
    key=("nconst", "profession_id"),
    foreign_keys=(
        ForeignKey("nconst", PERSON_NAMES),
        ForeignKey("profession_id", PROFESSIONS),
    ),
)
MOVIE_PRINCIPALS = Table(
    "movie_principals",
    {
        "principal_id": ID,
        "tconst": TEXT,
        "ordering": INTEGER,
        "nconst": TEXT,
        "job": NOTE,
        "characters": NOTE,
        "profession_id": ID,
    },
    key=("principal_id",),
    foreign_keys=(
        ForeignKey("tconst", MOVIES),
        ForeignKey("nconst", PERSON_NAMES),
        ForeignKey("profession_id", PROFESSIONS),
    ),
)

EXPORTS = (
    MOVIES,
    GENRES,
    MOVIE_GENRES,
    PERSON_NAMES,
    PROFESSIONS,
    MOVIE_PRINCIPALS,
    NAME_PROFESSIONS,
)

UPDATES_NAME = "movie_updates"
DELIVERED_LINES_NAME = "movie_csv_lines"

# Columns whose Parquet type differs from the declared type. Years and minutes contain sentinel values and free text.
_EXPORTED_TYPES = {
    "is_adult": "int",
    "start_year": "string",
    "end_year": "string",
    "runtime_minutes": "string",
    "birth_year": "string",
    "death_year": "string",
}

# Alternative file names accepted for two of the CSV exports.
_SHORT_FILE_NAMES = {"person_names": "names", "movie_principals": "principals"}


def parquet_schema(export: Table) -> str:
    return ", ".join(
        f"{name} {_EXPORTED_TYPES.get(name, domain.sql_type)}"
        for name, domain in export.columns.items()
    )


UPDATE_SCHEMA = f"update_id bigint, changed_at timestamp, received_at timestamp, {parquet_schema(TITLE_RECORD)}"


def export_path(spark: SparkSession, input_dir: str, export: Table) -> str:
    short_name = _SHORT_FILE_NAMES.get(export.name, export.name)
    for file_name in (
        f"{export.name}.parquet",
        f"{export.name}.csv",
        f"{short_name}.csv",
    ):
        if files.exists(spark, f"{input_dir}/{file_name}"):
            return f"{input_dir}/{file_name}"
    raise FileNotFoundError(
        f"{input_dir} holds neither {export.name}.parquet nor {export.name}.csv"
    )


def read_export(spark: SparkSession, input_dir: str, export: Table) -> DataFrame:
    """Read an export from Parquet or CSV, preserving its raw values."""
    path = export_path(spark, input_dir, export)
    if path.endswith(".parquet"):
        return spark.read.schema(parquet_schema(export)).parquet(path)
    columns = [column for column in export.columns if column != SOURCE_POSITION]
    return read_csv_text(
        spark,
        path,
        columns,
        SOURCE_POSITION if SOURCE_POSITION in export.columns else None,
    )


def updates_path(input_dir: str) -> str:
    return f"{input_dir}/{UPDATES_NAME}.parquet"


def read_updates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the title change log. Each row holds the full state of one title after a change."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(updates_path(input_dir))


def has_line_archive(spark: SparkSession, input_dir: str) -> bool:
    """Return whether incremental title deliveries come as a table of archived CSV lines rather than as CSV files."""
    return files.exists(spark, f"{input_dir}/{DELIVERED_LINES_NAME}.parquet")


def deliveries_path(spark: SparkSession, input_dir: str) -> str:
    return (
        f"{input_dir}/{DELIVERED_LINES_NAME}.parquet"
        if has_line_archive(spark, input_dir)
        else input_dir
    )


def read_delivered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    if has_line_archive(spark, input_dir):
        return spark.read.schema(LINE_SCHEMA).parquet(deliveries_path(spark, input_dir))
    return read_lines(spark, input_dir)
