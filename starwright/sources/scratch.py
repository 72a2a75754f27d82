"""Scratch space for intermediate tables, in the shared folder that `spark.checkpoint.dir` names.

What is written there outlives any executor. Each run makes a folder of its own, which is removed when the run ends.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starwright.sources import files

_RUN_FOLDER = f"starwright-{uuid.uuid4().hex}"

# The subdirectory of the enclosing `short_lived_scratch` block, if any.
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    run_dir = f"{_get_scratch_root(spark).rstrip('/')}/{_RUN_FOLDER}"
    fs, hadoop_path = files.get_fs_and_path(spark, run_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{_scoped_folder.get() or run_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope scratch tables to a new directory that is deleted when the block exits, e.g. after each micro-batch."""
    scoped_dir = scratch_path(spark, "block")
    files.make_directory(spark, scoped_dir)
    token = _scoped_folder.set(scoped_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        fs, hadoop_path = files.get_fs_and_path(spark, scoped_dir)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write `rows` to scratch storage and read it back, so that it is computed only once.

    This truncates the lineage, freezes non-deterministic columns, and gives the optimizer the actual size, so that it
    broadcasts the result only if it is small.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result with aggregate metrics collected in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with less overhead than `materialize`, for use in iterative algorithms."""
    sc = rows.sparkSession.sparkContext
    scratch_root = _get_scratch_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root)
    return rows.checkpoint()


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and return the result with its row count."""
    return checkpoint_with_metric(rows, F.count("*"))


def checkpoint_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, int | None]:
    """Checkpoint `rows` and return the result with the value of one aggregate metric."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    # Local mode runs on a single machine, so a local temporary directory is sufficient.
    temp_dir = Path(tempfile.mkdtemp(prefix="starwright-")).as_uri()
    fs, hadoop_path = files.get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
