"""Skew-resistant joins for data where one key holds a large share of the rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from starwright.session import shuffle_partitions

MAX_BROADCAST_BYTES = 16 << 20

_HOT_KEYS = 32
_HOT_KEY_SAMPLE = 0.002


class HotKeys(list):
    """The keys worth salting, with estimates of the skew that remains after salting.

    Attributes:
        largest_group: The largest number of rows that share a hot key and a `spread_by` value, and therefore a salt.
        runner_up: The row count of the most frequent key that is not in the list.
    """

    def __init__(self, keys: Sequence, largest_group: float, runner_up: float) -> None:
        super().__init__(keys)
        self.largest_group = largest_group
        self.runner_up = runner_up


def splittable_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, key, how)`, with a plan that lets adaptive execution (AQE) split skewed partitions.

    Spark splits a skewed partition only if both sides come straight from a shuffle and no later step relies on the
    join's partitioning, so never next to an aggregation or join on the same key. Rewriting the join condition in an
    equivalent form gives the join its own shuffles. Null keys still never match. Except in an inner join, the skewed
    side must be `left`.
    """
    left_key = F.col(key)
    right_key = F.col("_right_key")
    if isinstance(left.schema[key].dataType, IntegralType):
        condition = F.bitwise_not(left_key) == F.bitwise_not(right_key)
    else:
        condition = (
            left_key.eqNullSafe(right_key)
            & left_key.isNotNull()
            & right_key.isNotNull()
        )
    return left.join(right.withColumnRenamed(key, "_right_key"), condition, how).drop(
        "_right_key"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: Sequence,
    spread_by: str,
    distinct: bool = False,
    how: Literal["inner", "left"] = "inner",
    least: bool = False,
) -> DataFrame:
    """Join on `key`, salting the left rows of `hot_keys` by `spread_by` and replicating the right rows for each salt.

    AQE handles skew only once a partition is several times the median size. Salting also evens out milder skew, for
    keys that are known to be hot. The choice of `hot_keys` does not affect the result.
    Identical rows land in the same task, so `distinct` deduplicates without another shuffle. Similarly, `least` keeps
    only the minimum left row per `key` and `spread_by`, but prevents Spark from splitting any task of the join.
    """
    num_salts = F.when(
        F.col(key).isin(list(hot_keys)), 4 * shuffle_partitions(left.sparkSession)
    ).otherwise(1)
    salted = left.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    if least:
        salted = min_row_per_group(
            salted.repartition(key, "_salt"), [key, "_salt", spread_by]
        )
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = salted.join(replicated, [key, "_salt"], how)
    return (joined.distinct() if distinct else joined).drop("_salt")


def min_row_per_group(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the minimum row of each group, comparing the non-grouping columns from left to right."""
    value_struct = F.struct(*(column for column in rows.columns if column not in group))
    return (
        rows.groupBy(*group)
        .agg(F.min(value_struct).alias("_least"))
        .select(*group, "_least.*")
    )


def join_bucketed(bucketed: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join a table that is bucketed by its unique `key` to `other`, without reshuffling the buckets.

    Spark cannot split a bucket, so rows with likely hot keys are filtered from both sides and joined separately.
    """
    is_hot = F.col(key).isin(estimate_hot_keys(other, key))
    hot_joined = splittable_join(bucketed.filter(is_hot), other.filter(is_hot), key)
    return bucketed.join(other.filter(~is_hot), key).unionByName(hot_joined)


def estimate_hot_keys(
    rows: DataFrame, key: str, spread_by: str | None = None
) -> HotKeys:
    """Return the most frequent values of `key` in a sample, as a hint for a `salted_join` that salts by `spread_by`."""
    columns = [key, spread_by] if spread_by else [key]
    group_counts = (
        rows.select(*columns)
        .sample(_HOT_KEY_SAMPLE, seed=0)
        .dropna()
        .groupBy(*columns)
        .count()
    )
    key_counts = group_counts.groupBy(key).agg(
        F.sum("count").alias("count"), F.max("count").alias("largest")
    )
    top_rows = (
        key_counts.filter(F.col("count") > 1)
        .orderBy(F.desc("count"))
        .take(_HOT_KEYS + 1)
    )
    hot_rows = top_rows[:_HOT_KEYS]
    other_rows = top_rows[_HOT_KEYS:]
    return HotKeys(
        [row[key] for row in hot_rows],
        largest_group=max((row["largest"] for row in hot_rows), default=0)
        / _HOT_KEY_SAMPLE,
        runner_up=max((row["count"] for row in other_rows), default=0)
        / _HOT_KEY_SAMPLE,
    )


def join_by_size(
    left: DataFrame, right: DataFrame, right_bytes: int, key: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `right_bytes` (from `estimate_total_bytes`) is small, and a splittable join otherwise."""
    if right_bytes <= MAX_BROADCAST_BYTES:
        return left.join(F.broadcast(right), key, how)
    return splittable_join(left, right, key, how)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure `rows` and add a broadcast hint if they are small; otherwise leave them to a shuffle join."""
    return (
        F.broadcast(rows)
        if rows.agg(estimate_total_bytes(rows)).first()[0] <= MAX_BROADCAST_BYTES
        else rows
    )


def estimate_total_bytes(rows: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate that estimates the in-memory size of `rows`, optionally filtered by `condition`."""
    row_bytes = sum(
        (
            _estimate_value_bytes(rows[i], field.dataType)
            for i, field in enumerate(rows.schema)
        ),
        F.lit(8),
    )
    return F.coalesce(
        F.sum(row_bytes if condition is None else F.when(condition, row_bytes)),
        F.lit(0),
    )


def _estimate_value_bytes(cell: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_value_bytes(cell[field.name], field.dataType) for field in kind),
            F.lit(16),
        )
    if isinstance(kind, (ArrayType, MapType)):
        return _estimate_value_bytes(F.to_json(cell), StringType())
    return (
        8 + F.coalesce(F.octet_length(cell), F.lit(0))
        if isinstance(kind, (StringType, BinaryType))
        else F.lit(8)
    )
