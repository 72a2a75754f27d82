"""Helpers for reading file streams and processing them with a micro-batch handler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starwright.sources.scratch import short_lived_scratch


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger options. These do not affect results.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval, such as `"1 minute"`. If unset, the stream stops when caught up.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, name: str, schema: str, options: Pace
) -> DataFrame:
    """Stream rows from the files or directories matching `<name>*.parquet` as they arrive."""
    return options.reader(spark).schema(schema).parquet(f"{input_dir}/{name}*.parquet")


def run_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    options: Pace,
) -> None:
    """Run the streaming query, passing each micro-batch and its ID to `batch_handler`.

    After a restart, Spark replays the unfinished batch with the same ID, so `batch_handler` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(stream_df.sparkSession):
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
