"""CSV I/O: header row, UTF-8, comma delimiter, doubled inner quotes, literal backslashes and True/False booleans."""

import logging
from collections.abc import Collection, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from starwright.operators.joins import broadcast_if_small
from starwright.operators.numbering import (
    FILE_PATH,
    number_by_position,
    number_file_rows,
    with_file_split,
)
from starwright.sources import files
from starwright.sources.csv_records import has_odd_quotes, read_records
from starwright.sources.scratch import materialize

logger = logging.getLogger(__name__)

_DIALECT = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NATIVE_CSV_TYPES = (StringType, NumericType, DateType, TimestampType, TimestampNTZType)
_JSON_ENCODED_TYPES = (ArrayType, MapType, StructType, VariantType)
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, overwriting previous output. Sort order is preserved across part files.

    Duplicate column names get a numeric suffix, such as `id_2`. Nested values are serialized as JSON, binary values
    as Base64, and other types that CSV does not support as strings.
    """
    files.check_safe_to_overwrite(df.sparkSession, path)
    df = df.toDF(*_deduplicate_column_names(df.columns))
    output_cols = [_serialize_field(field) for field in df.schema]
    if len(output_cols) == 1:
        # A single null would produce a blank line, which readers skip; an empty string is written quoted.
        output_cols = [F.coalesce(output_cols[0].cast("string"), F.lit(""))]
    writer = df.select(*output_cols).toDF(*df.columns).write.mode("overwrite")
    writer.options(**_DIALECT, timestampFormat=_TIMESTAMP_FORMAT).csv(path)


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: Collection[str],
    position: str | None = None,
) -> DataFrame:
    """Read `columns` from an external CSV file or directory as strings, treating empty fields as null.

    Other columns are ignored, and a `startYear` header matches `start_year`. All files must have the same header;
    use `starwright.sources.csv_lines` if they do not. `position` names an extra column that numbers the rows
    1..N in file order.

    Spark's reader can split a file across tasks only if no field contains a line break. Multiline fields produce
    lines with an odd number of quotes, so a quick scan checks for those first. If it finds any, the records are
    reassembled from their lines.
    """
    if spark.read.text(path).filter(has_odd_quotes(F.col("value"))).isEmpty():
        return _read_cells(spark, path, columns, position, multi_line=False)
    if (records_df := read_records(spark, path)) is None:
        logger.warning(
            "%s is not standard CSV, so each of its files is read by one task", path
        )
        return _read_cells(spark, path, columns, position, multi_line=True)
    header = _scan(spark, path, multi_line=True).columns
    parsed_df = _parse_records(records_df, header, path)
    select_cols = [
        F.col("cells")[source].alias(name)
        for name, source in _resolve_header_columns(columns, header, path).items()
    ]
    return (
        number_by_position(parsed_df, "line", position).select(*select_cols, position)
        if position
        else parsed_df.select(*select_cols)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, position: str | None = None
) -> DataFrame:
    """Read `write_csv` output, matching columns by name and casting to `schema`. Each part file is read by one task."""
    raw_df = _read_cells(spark, path, schema.names, position, multi_line=True)
    typed_cols = [_deserialize_field(field).alias(field.name) for field in schema]
    return raw_df.select(*typed_cols, *([position] if position else []))


def publish_csv(df: DataFrame, path: str, position: str | None = None) -> DataFrame:
    """Write `df` as CSV and return the data read back from the written files."""
    write_csv(df, path)
    return read_csv(
        df.sparkSession,
        path,
        df.toDF(*_deduplicate_column_names(df.columns)).schema,
        position,
    )


def normalize_name(name: str) -> str:
    """Normalize a column or file name so that its snake_case and camelCase forms match."""
    return name.replace("_", "").lower()


def _read_cells(
    spark: SparkSession,
    path: str,
    columns: Collection[str],
    position: str | None,
    multi_line: bool,
) -> DataFrame:
    raw_df = _scan(spark, path, multi_line)
    select_cols = [
        _quoted_column(source).alias(name)
        for name, source in _resolve_header_columns(
            columns, raw_df.columns, path
        ).items()
    ]
    if position is None:
        return raw_df.select(*select_cols)
    return number_file_rows(with_file_split(raw_df, select_cols), position).select(
        *map(_quoted_column, columns), position
    )


def _scan(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    return spark.read.options(
        **_DIALECT, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    ).csv(path)


def _resolve_header_columns(
    columns: Collection[str], header: Sequence[str], path: str
) -> dict[str, str]:
    """Map each requested column to its name in the header."""
    by_normalized_name = {normalize_name(name): name for name in header}
    missing = [
        column for column in columns if normalize_name(column) not in by_normalized_name
    ]
    if missing:
        raise ValueError(
            f"{path} has no column {', '.join(missing)}; its header is {', '.join(header)}"
        )
    return {
        column: (
            column if column in header else by_normalized_name[normalize_name(column)]
        )
        for column in columns
    }


def _parse_records(
    records_df: DataFrame, header: Sequence[str], path: str
) -> DataFrame:
    """Parse records into `line` and `cells`, dropping each file's header. Raise if the headers differ."""
    schema = StructType([StructField(name, StringType()) for name in header]).toDDL()
    parsed_df = records_df.withColumn(
        "cells", F.from_csv("record", schema, {**_DIALECT, "mode": "FAILFAST"})
    )
    header_lines_df = broadcast_if_small(
        materialize(records_df.groupBy(FILE_PATH).agg(F.min("line").alias("line")))
    )
    if (
        parsed_df.join(header_lines_df, "line", "left_semi")
        .select("cells")
        .distinct()
        .count()
        > 1
    ):
        raise ValueError(f"The files in {path} have different headers")
    return parsed_df.join(header_lines_df, "line", "left_anti").select("line", "cells")


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to duplicate column names, comparing case-insensitively as Spark does."""
    original_names = {name.lower() for name in names}
    unique_names = {}
    for name in names:
        if name.lower() in unique_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in original_names | unique_names.keys()
            )
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _serialize_field(field: StructField) -> Column:
    value = _quoted_column(field.name)
    data_type = field.dataType
    if isinstance(data_type, _NATIVE_CSV_TYPES):
        return value
    if isinstance(data_type, BooleanType):
        return F.when(value, "True").when(~value, "False")
    if isinstance(data_type, BinaryType):
        return F.replace(F.base64(value), F.lit("\r\n"))
    return (
        F.to_json(value)
        if isinstance(data_type, _JSON_ENCODED_TYPES)
        else value.cast("string")
    )


def _deserialize_field(field: StructField) -> Column:
    value = _quoted_column(field.name)
    data_type = field.dataType
    if isinstance(data_type, (*_NATIVE_CSV_TYPES, BooleanType)):
        return value.cast(data_type)
    if isinstance(data_type, BinaryType):
        return F.unbase64(value)
    return (
        F.from_json(value, data_type)
        if isinstance(data_type, _JSON_ENCODED_TYPES)
        else value
    )


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, since names in headers and query results may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")
