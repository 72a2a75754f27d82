"""Reassembly of multiline CSV records, so that files with quoted line breaks can be read in parallel.

In standard CSV, a line with an odd number of quotes either starts or ends a multiline record. Ranking those lines
pairs each start with its end. Only the lines in these ranges are shuffled; every other line is a complete record.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.joins import broadcast_if_small
from starwright.operators.numbering import (
    FILE_PATH,
    number_by_position,
    number_file_rows,
    with_file_split,
)
from starwright.sources.csv_lines import VALID_RECORD_PATTERN
from starwright.sources.scratch import materialize_with_metrics

# A longer line range is more likely to be two unmatched quotes than a single record.
_MAX_LINES_PER_RECORD = 100_000


def has_odd_quotes(line: Column) -> Column:
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def read_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Return each non-empty `record` with its file path and starting `line`, numbered across all files.

    Return None if the files are not standard CSV, for example with an unmatched quote or bare carriage returns between
    records. In that case, record boundaries can only be found by reading each file sequentially.
    """
    raw_df = with_file_split(spark.read.text(path, lineSep="\n"), [F.col("value")])
    lines_df = number_file_rows(raw_df, "line").select(FILE_PATH, "line", "value")
    boundaries_df = number_by_position(
        lines_df.filter(has_odd_quotes(F.col("value"))).drop("value"), "line", "rank"
    )
    ranges_df = boundaries_df.groupBy(
        F.shiftright(F.col("rank") + 1, 1).alias("pair")
    ).agg(
        F.min("line").alias("first"),
        F.max("line").alias("last"),
        (F.min(FILE_PATH) == F.max(FILE_PATH)).alias("local"),
    )
    is_valid_range = F.col("local") & (F.col("last") - F.col("first")).between(
        1, _MAX_LINES_PER_RECORD
    )
    ranges_df, metrics = materialize_with_metrics(
        ranges_df, "pairs", stray=F.count_if(~is_valid_range)
    )
    if metrics["stray"]:
        return None

    range_lines_df = broadcast_if_small(
        ranges_df.select("first", F.explode(F.sequence("first", "last")).alias("line"))
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line", "value")))["value"], "\n"
    )
    multiline_df = (
        lines_df.join(range_lines_df, "line")
        .groupBy(FILE_PATH, "first")
        .agg(_strip_carriage_returns(record_text).alias("record"))
    )
    is_malformed = ~F.col("record").rlike(VALID_RECORD_PATTERN)
    multiline_df, metrics = materialize_with_metrics(
        multiline_df, "records", stray=F.count_if(is_malformed)
    )
    single_line_df = lines_df.join(range_lines_df, "line", "left_anti").withColumn(
        "record", _strip_carriage_returns(F.col("value"))
    )
    if (
        metrics["stray"]
        or not single_line_df.filter(
            F.col("record").contains("\r") & is_malformed
        ).isEmpty()
    ):
        return None
    return (
        single_line_df.drop("value")
        .unionByName(multiline_df.withColumnRenamed("first", "line"))
        .filter(F.trim("record") != "")
    )


def _strip_carriage_returns(text: Column) -> Column:
    return F.rtrim(text, F.lit("\r"))
