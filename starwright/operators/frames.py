"""Helpers for creating and unioning DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(
    dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame], label_column: str
) -> DataFrame:
    """Union the DataFrames with `union_all`, prepending each one's mapping key as `label_column`."""
    return union_all(
        df.select(F.lit(key).alias(label_column), "*") for key, df in dfs.items()
    )


def from_records(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a few status records. Unlike `createDataFrame`, this does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>"))
    )
