"""Consecutive row numbers without shuffling all rows into a single partition.

Rows are split into ordered blocks and numbered within each block. Only the per-block row counts are combined, to
compute each block's starting offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starwright.operators.joins import broadcast_if_small
from starwright.sources.scratch import materialize

FILE_PATH = "_file_path"
_SPLIT_START = "_split_start"

_BLOCK_BITS = 16
_SECTION_BITS = 24


def number_by_position(df: DataFrame, position_col: str, output_col: str) -> DataFrame:
    """Add row numbers 1..N by ascending `position_col`, which must hold unique, non-null integers and may have gaps.

    A block is 2^16 consecutive positions and a section is 2^24 blocks, so no window exceeds 2^24 rows regardless of
    how positions are distributed. Blocks depend only on the values, so numbering is deterministic when a task is
    recomputed, and nothing is evaluated unless `output_col` is used.
    """
    blocked_df = df.withColumn("_block", F.shiftright(position_col, _BLOCK_BITS))
    block_counts = (
        blocked_df.groupBy("_block")
        .count()
        .withColumn("_section", F.shiftright("_block", _SECTION_BITS))
    )
    section_offsets = (
        block_counts.groupBy("_section")
        .agg(F.sum("count").alias("count"))
        .select(
            "_section",
            _preceding_row_count(Window.orderBy("_section")).alias("_before_section"),
        )
    )
    block_offset = F.col("_before_section") + _preceding_row_count(
        Window.partitionBy("_section").orderBy("_block")
    )
    offsets = block_counts.join(section_offsets, "_section", "left").select(
        "_block", block_offset.alias("_offset")
    )
    row_num = F.row_number().over(Window.partitionBy("_block").orderBy(position_col))
    return blocked_df.join(offsets, "_block", "left").select(
        *df.columns, (F.col("_offset") + row_num).alias(output_col)
    )


def number_in_order(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, after: int = 0
) -> DataFrame:
    """Add row numbers from `after` + 1 in any sort order. Sorted rows are materialized once to keep blocks stable."""
    blocked_df = df.orderBy(*order_by).withColumn("_block", F.spark_partition_id())
    numbered_df = _number_blocks(
        blocked_df, ["_block"], Window.orderBy("_block"), output_col
    )
    return numbered_df.select(
        *df.columns, (F.col(output_col) + after).alias(output_col)
    )


def with_file_split(scan_df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Select `columns` from a file scan, along with each row's source file path and split offset."""
    meta = F.col("_metadata")
    return scan_df.select(
        *columns,
        meta["file_path"].alias(FILE_PATH),
        meta["file_block_start"].alias(_SPLIT_START)
    )


def number_file_rows(
    df: DataFrame, output_col: str, per_file: bool = False
) -> DataFrame:
    """Add row numbers 1..N in file order to the result of `with_file_split`, either globally or per file.

    Shorter file names sort first, so that `part-9` precedes `part-10`.
    """
    if per_file:
        split_window = Window.partitionBy(FILE_PATH).orderBy(_SPLIT_START)
    else:
        split_window = Window.orderBy(F.length(FILE_PATH), FILE_PATH, _SPLIT_START)
    return _number_blocks(df, [FILE_PATH, _SPLIT_START], split_window, output_col)


def _number_blocks(
    df: DataFrame, block_cols: list[str], block_window: WindowSpec, output_col: str
) -> DataFrame:
    """Number already ordered rows, where each block is a contiguous range of rows within one partition."""
    indexed = materialize(
        df.withColumn("_row", F.monotonically_increasing_id()), "numbering"
    )
    blocks = indexed.groupBy(*block_cols).agg(
        F.count("*").alias("count"), F.min("_row").alias("_first_row")
    )
    offsets = blocks.select(
        *block_cols,
        (_preceding_row_count(block_window) + 1 - F.col("_first_row")).alias("_shift")
    )
    return indexed.join(broadcast_if_small(offsets), block_cols).withColumn(
        output_col, F.col("_row") + F.col("_shift")
    )


def _preceding_row_count(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - F.col("count")
