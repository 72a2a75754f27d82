"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALTS = 64


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with their 1-based `position`. `order_by` must leave no ties.

    Spark applies the limit within each task before the shuffle. The remaining rows are then ranked per group and
    salt, so the final ranking sees a bounded number of rows regardless of group or cluster size.
    """
    if limit < 1:
        raise ValueError(f"The limit must be positive, not {limit}")

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).filter(
            F.col("position") <= limit
        )

    top_per_salt = rank_and_limit(
        df.withColumn("_lane", F.spark_partition_id() % _NUM_SALTS), group_col, "_lane"
    )
    return rank_and_limit(top_per_salt.drop("_lane", "position"), group_col)
