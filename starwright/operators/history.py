"""Build SCD Type 2 history (numbered versions with validity intervals) from the successive states of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.joins import broadcast_if_small
from starwright.session import shuffle_partitions
from starwright.sources.scratch import materialize


def build_version_history(
    states: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per run of unchanged values: `key`, `version_no`, `valid_from`, `valid_to` and `tracked_columns`.

    Each key must have at most one state per `time_column` value; a null time marks its initial state. Hot keys are
    split into range slices processed by separate tasks, and merging them requires only one summary row per slice.
    """
    sliced = assign_range_slices(
        states.select(
            key,
            F.col(time_column).alias("valid_from"),
            F.struct(*tracked_columns).alias("state"),
        ),
        key,
    )
    slice_window = Window.partitionBy(key, "slice").orderBy("valid_from")
    runs = (
        sliced.withColumn("previous", F.lag("state").over(slice_window))
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .withColumns(
            {
                "run_no": F.row_number().over(slice_window),
                "next_from": F.lead("valid_from").over(slice_window),
            }
        )
    )
    boundary_keys = (
        sliced.groupBy("slice")
        .agg(F.explode(F.array(F.min(key), F.max(key))).alias(key))
        .select(key)
    )
    adjustments = _reconcile_slice_boundaries(
        runs.join(broadcast_if_small(boundary_keys), key, "left_semi"), key
    )
    is_continuation = (F.col("run_no") == 1) & F.coalesce("continues", F.lit(False))
    return (
        runs.join(adjustments, [key, "slice"], "left")
        .filter(~is_continuation)
        .select(
            key,
            (F.col("run_no") + F.coalesce("shift", F.lit(0)))
            .cast("int")
            .alias("version_no"),
            "valid_from",
            F.coalesce("next_from", "later_from").alias("valid_to"),
            "state.*",
        )
    )


def assign_range_slices(states: DataFrame, key: str) -> DataFrame:
    """Range-partition by `key` and `valid_from`, adding the partition ID as `slice`. Materializing pins the bounds."""
    partitioned = states.repartitionByRange(
        shuffle_partitions(states.sparkSession), key, "valid_from"
    )
    return materialize(
        partitioned.withColumn("slice", F.spark_partition_id()), "slices"
    )


def _reconcile_slice_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Compute the adjustments needed to merge each key's runs across slice boundaries.

    `continues` is true if the slice's first run extends the previous version, `shift` is the offset from run numbers
    to version numbers, and `later_from` is the start time of the first version after the slice.
    """
    summaries = runs.groupBy(key, "slice").agg(
        F.count("*").alias("runs"),
        F.min_by("state", "run_no").alias("first_state"),
        F.max_by("state", "run_no").alias("last_state"),
        F.min_by("valid_from", "run_no").alias("first_from"),
        F.min_by("next_from", "run_no").alias("second_from"),
    )
    key_window = Window.partitionBy(key).orderBy("slice")
    later_slices_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("continues")
    new_version_count = F.col("runs") - is_continuation.cast("int")
    first_version_start = F.when(is_continuation, F.col("second_from")).otherwise(
        F.col("first_from")
    )
    return summaries.withColumn(
        "continues",
        F.col("first_state").eqNullSafe(F.lag("last_state").over(key_window)),
    ).select(
        key,
        "slice",
        "continues",
        (F.sum(new_version_count).over(key_window) - F.col("runs")).alias("shift"),
        F.min(first_version_start).over(later_slices_window).alias("later_from"),
    )
