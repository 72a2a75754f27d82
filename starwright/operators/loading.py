"""Warehouse loads that enforce table constraints by quarantining invalid rows or rejecting whole tables."""

import json
from collections.abc import Iterable, Mapping
from concurrent.futures import Future
from dataclasses import asdict, dataclass, replace
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starwright.operators.constraints import (
    BAD_VALUE,
    DUPLICATE_KEY,
    LOADED,
    NULL_KEY,
    Inspection,
    inspect,
)
from starwright.operators.frames import from_records, union_all
from starwright.operators.sizing import sized_for_files
from starwright.schema import Table
from starwright.session import map_concurrently
from starwright.sources import files
from starwright.sources.warehouse import Warehouse, validate_identifier

_LOAD_RESULT_SCHEMA = "table_name string, rows_read bigint, bad_value bigint, bad_reference bigint, bad_key bigint, rows_loaded bigint"
_STRICT_LOAD_RESULT_SCHEMA = "table_name string, rows_read bigint, violating_rows bigint, status string, rows_loaded bigint"


@dataclass(frozen=True)
class LoadResult:
    """Row counts for one load into one table."""

    table_name: str
    rows_before: int
    rows_read: int
    bad_value: int
    bad_reference: int
    bad_key: int
    rows_loaded: int | None = None


def load_tables(
    warehouse: Warehouse, batch: Mapping[Table, DataFrame], load_id: str
) -> DataFrame:
    """Load several tables in dependency order, quarantining invalid rows. Returns the load result of each table.

    All loads start concurrently, and each waits only for its own parent tables before its keys are checked.
    """
    futures = {
        table: Future()
        for level in _group_by_dependency_level(batch)
        for table in level
    }

    def load(table: Table) -> None:
        try:
            futures[table].set_result(
                load_rows(warehouse, table, batch[table], load_id, futures)
            )
        except BaseException as error:
            futures[table].set_exception(error)
            raise

    map_concurrently(warehouse.spark, load, futures)
    result_paths = [
        _load_result_path(warehouse, table, load_id, "finished") for table in batch
    ]
    return warehouse.spark.read.schema(_LOAD_RESULT_SCHEMA).json(result_paths)


def load_rows(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    load_id: str,
    futures: Mapping[Table, Future] | None = None,
) -> LoadResult:
    """Append the valid rows of a batch to one table and quarantine the rest.

    The load is idempotent: `load_id` identifies the batch, and a retry with the same id completes it without creating
    duplicates. The quarantine is written first and kept across retries, and the append skips existing keys.
    """
    checked_path, finished_path = (
        _load_result_path(warehouse, table, load_id, step)
        for step in ("checked", "finished")
    )
    warehouse.create(table)
    if result := _read_load_result(warehouse, finished_path):
        return result
    previous_attempt = _read_load_result(warehouse, checked_path)
    with sized_for_files(df):
        validation = validate_batch(warehouse, table, df, futures)
        validated_df = validation.verdicts()
        if not (result := previous_attempt):
            rows_before = (
                0 if warehouse.is_empty(table) else warehouse.read(table).count()
            )
            rejected_counts = _quarantine_rows(warehouse, table, validated_df, load_id)
            result = LoadResult(
                table.name, rows_before, validation.row_count, **rejected_counts
            )
            files.create_text_atomically(
                warehouse.spark, checked_path, json.dumps(asdict(result))
            )
        warehouse.append(
            table, table.conform(validated_df.filter(F.col("status") == LOADED))
        )
    if previous_attempt:
        # Recount the table, as nothing else records how many rows an interrupted attempt appended.
        rows_loaded = warehouse.read(table).count() - result.rows_before
    else:
        rows_loaded = (
            result.rows_read - result.bad_value - result.bad_reference - result.bad_key
        )
    result = replace(result, rows_loaded=rows_loaded)
    files.create_text_atomically(
        warehouse.spark, finished_path, json.dumps(asdict(result))
    )
    return result


def load_tables_strictly(
    warehouse: Warehouse, batch: Mapping[Table, DataFrame]
) -> DataFrame:
    """Validate every table, then append only those with no constraint violations.

    A table with violations is `refused`. A valid table is `blocked` if a parent from the same batch was not loaded.
    """

    def get_parent_keys(parent: Table) -> DataFrame:
        incoming = [parent.conform(batch[parent])] if parent in batch else []
        return union_all(
            df.select(*parent.key) for df in (warehouse.read(parent), *incoming)
        )

    def validate(table: Table) -> dict:
        validation = inspect(
            batch[table], table, get_parent_keys, _read_existing_rows(warehouse, table)
        )
        with sized_for_files(batch[table]):
            violating_rows = validation.violating().count()
        return {
            "table_name": table.name,
            "rows_read": validation.row_count,
            "violating_rows": violating_rows,
        }

    for table in batch:
        warehouse.create(table)
    results = map_concurrently(warehouse.spark, validate, batch)
    accepted: list[Table] = []
    for table in (
        table for level in _group_by_dependency_level(batch) for table in level
    ):
        if results[table]["violating_rows"]:
            results[table] |= {"status": "refused", "rows_loaded": 0}
        elif any(
            parent in batch and parent not in accepted for parent in table.parents
        ):
            results[table] |= {"status": "blocked", "rows_loaded": 0}
        else:
            results[table] |= {
                "status": LOADED,
                "rows_loaded": results[table]["rows_read"],
            }
            accepted.append(table)
    for level in _group_by_dependency_level(accepted):
        map_concurrently(
            warehouse.spark,
            lambda table: warehouse.append(table, table.conform(batch[table])),
            level,
        )
    return from_records(
        warehouse.spark, list(results.values()), _STRICT_LOAD_RESULT_SCHEMA
    )


def retry_orphans(warehouse: Warehouse, table: Table) -> int:
    """Append the quarantined rows whose missing parent rows have since been loaded, and return their count.

    The quarantine is append-only, so the rows stay in it. They are not loaded twice, because their keys then exist.
    """
    statuses = [foreign_key.status for foreign_key in table.foreign_keys]
    orphans_df = (
        warehouse.quarantine(table)
        .filter(F.col("status").isin(statuses))
        .select(*table.columns)
    )
    resolved_df = (
        validate_batch(warehouse, table, orphans_df)
        .verdicts()
        .filter(F.col("status") == LOADED)
    )
    warehouse.append(table, table.conform(resolved_df))
    return resolved_df.count()


def validate_batch(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    futures: Mapping[Table, Future] | None = None,
) -> Inspection:
    """Validate a batch against the warehouse, waiting for any parent loads in `futures` before reading those tables."""

    def read_parent(parent: Table) -> DataFrame:
        if futures and parent in futures:
            futures[parent].result()
        return warehouse.read(parent)

    return inspect(df, table, read_parent, _read_existing_rows(warehouse, table))


def _quarantine_rows(
    warehouse: Warehouse, table: Table, validated_df: DataFrame, load_id: str
) -> dict[str, int]:
    """Quarantine the rejected rows and return their counts by violation category."""
    statuses_by_category = {
        "bad_value": [BAD_VALUE],
        "bad_reference": [foreign_key.status for foreign_key in table.foreign_keys],
        "bad_key": [NULL_KEY, DUPLICATE_KEY],
    }
    metrics = [
        F.coalesce(
            F.sum(F.when(F.col("status").isin(statuses), F.col("copies"))), F.lit(0)
        ).alias(category)
        for category, statuses in statuses_by_category.items()
    ]
    observation = Observation()
    warehouse.set_aside(
        table,
        validated_df.filter(F.col("status") != LOADED).observe(observation, *metrics),
        load_id,
    )
    return observation.get


def _read_existing_rows(warehouse: Warehouse, table: Table) -> DataFrame | None:
    return None if warehouse.is_empty(table) else warehouse.read(table)


def _load_result_path(
    warehouse: Warehouse, table: Table, load_id: str, step: str
) -> str:
    return warehouse.path(
        "receipts", validate_identifier("load id", load_id), f"{table.name}.{step}.json"
    )


def _read_load_result(warehouse: Warehouse, path: str) -> LoadResult | None:
    if not files.exists(warehouse.spark, path):
        return None
    return LoadResult(**json.loads(files.read_text(warehouse.spark, path)))


def _group_by_dependency_level(tables: Iterable[Table]) -> list[list[Table]]:
    """Sort the tables topologically into levels, each of which depends only on earlier levels."""
    tables = list(tables)
    sorter = TopologicalSorter(
        {
            table: [parent for parent in table.parents if parent in tables]
            for table in tables
        }
    )
    sorter.prepare()
    levels = []
    while sorter.is_active():
        levels.append(list(sorter.get_ready()))
        sorter.done(*levels[-1])
    return levels
