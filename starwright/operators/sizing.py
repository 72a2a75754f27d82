"""Partition sizing that scales the task count with the input, keeping each task's sorts and hash tables bounded."""

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from starwright.session import shuffle_partitions
from starwright.sources import files

ROWS_PER_TASK = 1_000_000

# Measured on compressed keys, which take up to 30 times as much memory in a hash table.
BYTES_PER_TASK = 8 << 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    # A Parquet row group cannot be split across tasks, so written row groups need the same size limit.
    "parquet.block.size",
)

_lock = threading.Lock()

# Per session: the number of active contexts, and the original config from before the first was entered.
_active_contexts: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}


def sized_for_rows(spark: SparkSession, row_count: int) -> AbstractContextManager[None]:
    """Return a context manager that configures enough tasks for `row_count` rows."""
    return _sized_for_tasks(spark, ceil(row_count / ROWS_PER_TASK))


def sized_for_files(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that configures enough tasks for the input files of `rows`, without scanning them."""
    spark = rows.sparkSession
    return _sized_for_tasks(
        spark, ceil(files.total_size(spark, rows.inputFiles()) / BYTES_PER_TASK)
    )


@contextmanager
def _sized_for_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily use at least `tasks` shuffle partitions and cap the bytes per task.

    Contexts may nest and overlap. They only ever make tasks smaller, and the last to exit restores the config.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _lock:
        current_conf = {
            key: spark.conf.get(key, None)
            for key in (_SHUFFLE_PARTITIONS_KEY, *_TASK_SIZE_KEYS)
        }
        ref_count, original_conf = _active_contexts.get(spark, (0, current_conf))
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, max(shuffle_partitions(spark), tasks))
        for key in _TASK_SIZE_KEYS:
            spark.conf.set(
                key,
                min(
                    parse_bytes(current_conf[key] or str(BYTES_PER_TASK)),
                    BYTES_PER_TASK,
                ),
            )
        _active_contexts[spark] = ref_count + 1, original_conf
    try:
        yield
    finally:
        with _lock:
            ref_count, original_conf = _active_contexts.pop(spark)
            if ref_count > 1:
                _active_contexts[spark] = ref_count - 1, original_conf
            else:
                for key, value in original_conf.items():
                    spark.conf.unset(key)
                    if value is not None:
                        spark.conf.set(key, value)
