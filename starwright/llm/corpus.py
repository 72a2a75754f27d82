"""Shared helpers for corpus operators: text sanitization, row keys and vectorized UDFs over text batches."""

import io
import os
import zipfile
from collections.abc import Callable, Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starwright.llm.words import slices
from starwright.operators.joins import broadcast_if_small
from starwright.sources import files
from starwright.sources.scratch import materialize, scratch_path

Values = np.ndarray | pa.Array

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def sanitized_text() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key(docs: DataFrame) -> Column:
    """Build a compact row key that works even if `doc_id` is null or not unique. Only duplicate rows share a key."""
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def semi_join_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is in the `row_key` column of `keys`."""
    return _filter_by_key(docs, keys, "left_semi")


def anti_join_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is not in the `row_key` column of `keys`."""
    return _filter_by_key(docs, keys, "left_anti")


def _filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    distinct_keys = broadcast_if_small(
        materialize(keys.select("row_key").distinct(), "keys")
    )
    return docs.join(distinct_keys, row_key(docs) == distinct_keys["row_key"], how)


def apply_text_udf(
    func: Callable[..., Values | Mapping[str, Values]],
    return_type: str,
    *extra_cols: Column,
) -> Column:
    """Apply `func` to slices of the text column and any `extra_cols`, as an Arrow UDF returning `return_type`.

    For a struct type, `func` returns a mapping from field name to values.
    """
    prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def to_arrow(result: Values | Mapping[str, Values]) -> pa.Array:
        if isinstance(result, Mapping):
            result = pa.StructArray.from_arrays(
                [result[name] for name in arrow_type.names], arrow_type.names
            )
        return pa.array(result).cast(arrow_type)

    def process_batch(*cols: pa.Array) -> pa.Array:
        output = pa.concat_arrays(
            [
                to_arrow(func(*(col[row_slice] for col in cols)))
                for row_slice in slices(cols[0])
            ]
        )
        pa.default_memory_pool().release_unused()
        return output

    # Mark the UDF nondeterministic, or the optimizer evaluates it once for a filter and again for the projection.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitized_text(), *extra_cols
    )


def broadcast_tokenizer(spark: SparkSession, tokenizer: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition, given a path, a URL, or a file name in `$TOKENIZER_DIR`."""
    if "://" in tokenizer:
        return spark.sparkContext.broadcast(files.read_text(spark, tokenizer))
    path = (
        Path(tokenizer)
        if os.path.dirname(tokenizer)
        else Path(os.environ["TOKENIZER_DIR"], tokenizer)
    )
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless the session already sets a limit.

    Each batch is held off-heap in several copies, and text batches quickly reach Spark's default limit of 64 MB.
    """
    _ship_package(spark.sparkContext)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


@cache
def _ship_package(context: SparkContext) -> None:
    """Zip and distribute this package so executors can import it without having it installed."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = files.qualify(spark, f"{scratch_path(spark, package_dir.name)}.zip")
    file_system, target = files.get_fs_and_path(spark, path)
    stream = file_system.create(target)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(path)
