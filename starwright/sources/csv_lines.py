"""Line-based parsing of untrusted CSV files.

Spark's CSV reader applies one header to a whole directory, silently repairs invalid quoting and does not expose line
numbers. Ingestion needs per-file headers, strict quoting and line numbers, so files are read as lines (`file_name`,
`line_no`, `line_text`) and split with regular expressions. Records never span lines, so large files remain splittable.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import empty_to_null
from starwright.operators.joins import broadcast_if_small
from starwright.operators.numbering import FILE_PATH, number_file_rows, with_file_split

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

RECORD = "record"
MALFORMED = "malformed"
SKIPPED = "skipped"

# Possessive quantifiers keep matching linear-time, even on long or malformed lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
VALID_RECORD_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read every file in `directory` as numbered lines."""
    return number_lines(with_line_source(spark.read.text(directory)))


def with_line_source(text_df: DataFrame) -> DataFrame:
    """Add source file metadata to each line of a batch or streaming text scan."""
    return with_file_split(text_df, [F.col("value").alias("line_text")])


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add line numbers, starting at 1 in each file, to the output of `with_line_source`."""
    encoded_name = F.substring_index(FILE_PATH, "/", -1)
    file_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    numbered_df = number_file_rows(lines_df, "line_no", per_file=True)
    return numbered_df.select(file_name.alias("file_name"), "line_no", "line_text")


def parse_lines(lines_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Classify each line in `line_kind` and extract the requested columns from valid records as strings.

    Headers and empty lines are `skipped`. A line is `malformed` if its quoting is invalid, its file has no valid
    header, or its field count differs from the header's. Columns are matched per file by exact header name; missing
    columns and empty fields are null.
    """
    columns = list(columns)
    fields = F.col("fields")
    is_header = F.col("line_no") == 1
    split_df = lines_df.withColumn("fields", _split_fields(F.col("line_text")))
    field_indices = F.array(
        *(F.array_position(fields, column).cast("int") - 1 for column in columns)
    )
    headers_df = split_df.filter(is_header).select(
        "file_name", F.array_size(fields).alias("width"), field_indices.alias("places")
    )
    line_kind = (
        F.when(is_header | empty_to_null(F.col("line_text")).isNull(), SKIPPED)
        .when(F.array_size(fields) == F.col("width"), RECORD)
        .otherwise(MALFORMED)
    )
    select_cols = [
        empty_to_null(F.get(fields, F.col("places")[index])).alias(name)
        for index, name in enumerate(columns)
    ]
    return (
        split_df.join(broadcast_if_small(headers_df), "file_name", "left")
        .withColumn("line_kind", line_kind)
        .withColumn("fields", F.when(F.col("line_kind") == RECORD, fields))
        .select(*lines_df.columns, "line_kind", *select_cols)
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if the line is empty or its quoting is invalid."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(VALID_RECORD_PATTERN), F.transform(quoted_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
